"""Correlated symbols on small series, split over blocks, against a plain computation."""

import datetime as dt
import random

import numpy as np

from barworks.operators.correlation import block_count, correlated_symbols


def test_every_pair_is_compared_whatever_its_block(spark):
    rng, days = random.Random(5), [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(40)]
    series = {f"S{i:02}": {d: rng.gauss(0, 0.02) for d in days if rng.random() < 0.8} for i in range(12)}
    series |= {
        "FLAT": dict.fromkeys(days, 0.1), "COPY": dict(series["S03"]), "copy": dict(series["S03"]),
        "NEAR": {d: 5 + r / 1000 for d, r in series["S04"].items()}, "FEW": {d: rng.random() for d in days[:9]},
    }
    rows = [(s, d, r) for s, own in series.items() for d, r in own.items()] + [("S00", dt.date(2023, 1, 1), None), (None, days[0], 0.1)]
    core = spark.createDataFrame(rows, "symbol string, trade_date date, log_return double")
    want = []
    for a, one in series.items():
        found = []
        for b, two in series.items():
            both = sorted(one.keys() & two.keys())
            x, y = [one[d] for d in both], [two[d] for d in both]
            if a != b and len(both) >= 10 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(float(np.corrcoef(x, y)[0, 1]), 8), b, len(both)))
        want += [(a, rank, b, n, -r) for rank, (r, b, n) in enumerate(sorted(found)[:3], 1)]
    for block in (3, 100):
        for returns in (40, 4_000_000):
            got = [(*r[:4], round(r[4], 8)) for r in correlated_symbols(core, 10, 3, block, returns).collect()]
            assert sorted(got) == sorted(want)
    assert correlated_symbols(core.limit(0)).count() == 0


def test_series_are_sent_for_few_blocks():
    """A series is sent once for each block, so their number follows the returns and not the symbols."""
    assert block_count(100_000, 20_000_000, 12) <= 10
    assert block_count(100_000, 400_000_000, 12) == 100
    assert block_count(17, 500, 12) == block_count(0, 0, 12) == 1
