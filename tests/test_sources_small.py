"""Topic decoding, wide downloads and trading-day arithmetic on small hand-built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from barworks import schemas
from barworks.operators.reports import history_coverage_gaps, trading_days_between
from barworks.sources.wide import flatten_quotes


def topic_rows(spark, values, keys=None):
    keys = keys or [None] * len(values)
    rows = [
        (k.encode() if k else None, v.encode() if v is not None else None, "daily-bars", 0, i,
         dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i))
        for i, (k, v) in enumerate(zip(keys, values))
    ]
    return spark.createDataFrame(rows, schemas.BAR_TOPIC)


def test_wide_quotes_become_long_bars(spark):
    nan = float("nan")
    row = {"batch_id": 1, "ts": dt.datetime(2024, 1, 2), "downloaded_at": dt.datetime(2024, 2, 1)}
    for root in ("kvr", "blq", "zmt"):
        for f in ("open", "high", "low", "close", "adj_close", "volume"):
            row[f"{f}_{root}"] = nan
    row.update(close_kvr=10.0, volume_kvr=100.0, close_blq=20.0, volume_blq=200.0)
    wide = spark.createDataFrame([row])
    got = {r.symbol: (r.close, r.volume, r.open) for r in flatten_quotes(wide).collect()}
    assert got == {"KVR.XA": (10.0, 100.0, None), "BLQ.XA": (20.0, 200.0, None)}


def test_trading_days_around_holidays_and_year_ends(spark):
    cases = [
        (dt.date(2024, 7, 1), dt.date(2024, 7, 5), 4),     # 4 July is a holiday
        (dt.date(2024, 12, 23), dt.date(2025, 1, 3), 8),   # Christmas and New Year's Day
        (dt.date(2024, 1, 6), dt.date(2024, 1, 7), 0),     # a weekend
        (dt.date(2020, 1, 1), dt.date(2023, 12, 31), None),  # counted by brute force below
        (dt.date(2024, 3, 5), dt.date(2024, 3, 4), 0),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a date, b date")
    got = [r.n for r in df.select(trading_days_between(F.col("a"), F.col("b")).alias("n")).collect()]
    brute = []
    for a, b, _ in cases:
        n, d = 0, a
        while d <= b:
            if d.weekday() < 5 and (d.month, d.day) not in ((1, 1), (7, 4), (12, 25)):
                n += 1
            d += dt.timedelta(days=1)
        brute.append(n)
    assert got == brute
    assert [n for n, c in zip(got, cases) if c[2] is not None] == [c[2] for c in cases if c[2] is not None]


def test_coverage_gap_ends_skip_weekends_and_holidays(spark):
    # Made-up kept bars: Tuesday 2 July 2024, then Monday 8 July 2024 (3 and 5 July missing).
    core = spark.createDataFrame(
        [("A", dt.date(2024, 7, 2)), ("A", dt.date(2024, 7, 8)), ("A", dt.date(2024, 7, 9))],
        "symbol string, trade_date date",
    )
    rows = history_coverage_gaps(core).collect()
    assert [(r.gap_start, r.gap_end, r.missing_days) for r in rows] == [
        (dt.date(2024, 7, 3), dt.date(2024, 7, 5), 2)
    ]
