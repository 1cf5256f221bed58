"""Model jobs over a folder of tables: what they return besides the predictions is fixed."""

import datetime as dt
import os

import pytest

from barworks.jobs import bars
from barworks.plans.inputs import Tables


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def mart(spark, sf):
    return Tables(spark, sf).mart().persist()


def test_sorted_history_is_in_order(spark, sf):
    keys = [(r.symbol, r.ts) for r in bars.sort_history(spark, sf).select("symbol", "ts").collect()]
    assert keys == sorted(keys)
