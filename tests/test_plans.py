"""Physical plan checks: shuffle count of the core-to-mart plan, partitioned windows, no Python."""

import re

import pytest

from barworks import schemas
from barworks.jobs import bars, features, reports
from barworks.operators.cleaning import keep_last_by
from barworks.operators.indicators import add_indicators, core_layer
from barworks.operators.merge import arrivals, dedup_by_date
from barworks.sources.landed import cast_bars
from barworks.streaming.refresh import logged_bars


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_to_mart_plan_shape(spark, sf001):
    text = plan(bars.mart(spark, sf001))
    # One exchange for the keyed deduplication, one for the per-symbol windows; the monthly
    # rollup reuses the symbol partitioning.
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 2
    assert text.count("Window [") == 2
    assert "partial_avg" in text


def test_core_of_merged_history_shuffles_and_sorts_once(spark):
    text = plan(core_layer(dedup_by_date(spark.createDataFrame([], schemas.BAR_HISTORY))))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert len(re.findall(r"\bSort \[", text)) == 1


def test_core_of_logged_lines_shuffles_once(spark):
    lines = arrivals(spark.createDataFrame([], schemas.BAR_HISTORY), cast_bars(spark.createDataFrame([], schemas.LANDED_BARS)))
    assert len(re.findall(r"Exchange hashpartitioning", plan(add_indicators(logged_bars(lines))))) == 1


def test_values_that_order_rows_are_sent_once(spark):
    rows = spark.createDataFrame([("k", 1, 5), ("k", 2, 3)], "key string, at int, value int")
    last = keep_last_by(rows, ["key"], ["at"], ["at", "value"])
    assert [tuple(r) for r in last.collect()] == [("k", 2, 3)]
    assert len(re.findall(r"struct\([^)]*\)", plan(last))[0].split(", ")) == 4


def test_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(reports.largest_opening_gaps(spark, sf001))
    assert "WindowGroupLimit" in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    text = plan(bars.mart(spark, sf001))
    history_scan = [line for line in text.splitlines() if "bar_history" in line][0]
    assert "adj_close" not in history_scan.split("ReadSchema")[-1]
    assert "PushedFilters: [IsNotNull(ts)]" in history_scan
