"""Small hand-built bar sets with known answers: frame edges, zero prices, ISO weeks, upserts."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barworks import schemas
from barworks.operators.indicators import core_layer, business_layer
from barworks.operators.mart import monthly_mart
from barworks.operators.merge import daily_bars_from_sources, dedup_by_date, upsert_history
from barworks.sources.landed import cast_bars


def landed_rows(spark, rows):
    """rows: (symbol, ts, open, high, low, close, volume, batch_id, line_no, landed_at) as text."""
    full = [(s, ts, o, h, lo, c, None, v, b, n, la) for (s, ts, o, h, lo, c, v, b, n, la) in rows]
    return spark.createDataFrame(full, schemas.LANDED_BARS)


def history_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.BAR_HISTORY)


def core_from(spark, history, landed):
    return core_layer(daily_bars_from_sources(history, cast_bars(landed)))


def bars_df(spark, symbol, closes_opens_volumes, start=dt.date(2024, 1, 30)):
    rows = []
    day = start
    for o, c, v in closes_opens_volumes:
        rows.append((symbol, dt.datetime.combine(day, dt.time()), float(o), float(max(o, c)),
                     float(min(o, c)), float(c), None, float(v)))
        day += dt.timedelta(days=1)
    return history_rows(spark, rows)


def empty_landed(spark):
    return spark.createDataFrame([], schemas.LANDED_BARS)


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_four_bars_across_a_month_end(spark):
    hist = bars_df(spark, "A", [(10, 10, 100), (11, 12, 300), (12, 9, 100), (10, 15, 500)])
    core = core_from(spark, hist, empty_landed(spark)).orderBy("trade_date").collect()
    want = [
        (None, None, None, None, None, 10, 10, None),
        (1, 10, 20, 0.182322, 0.2, 11.5, 11, 1.414214),
        (0, 0, -25, -0.287682, -0.1, 11, 10.333333, 1.527525),
        (1, 11.1111, 66.6667, 0.510826, 0.5, 13, 11.5, 2.645751),
    ]
    for row, w in zip(core, want):
        got = (row.gap, row.gap_pct, row.return_pct, row.log_return, row.cum_return, row.vwap, row.ma20, row.std20)
        assert all(approx(g, x) for g, x in zip(got, w)), (got, w)
    mart = {(r.year, r.month): r for r in monthly_mart(business_layer(core_from(spark, hist, empty_landed(spark)))).collect()}
    jan, feb = mart[(2024, 1)], mart[(2024, 2)]
    assert approx(jan.avg_vwap, 10.75) and approx(feb.avg_ma20, 10.916667)
    assert approx(feb.avg_return_pct, 20.83335) and approx(feb.avg_gap_pct, 5.55555)
    assert approx(jan.max_upper_band, 13.828427) and approx(feb.min_lower_band, 6.208497)
    assert jan.total_volume == 400 and feb.last_date == dt.date(2024, 2, 2)


def test_zero_price_and_volume_never_raise(spark):
    zero = bars_df(spark, "Z", [(10, 10, 0), (10, 0, 0), (5, 5, 100), (5, 10, 100)], start=dt.date(2024, 1, 2))
    other = bars_df(spark, "A", [(10, 10, 100), (11, 12, 300)])
    core = core_from(spark, zero.unionByName(other), empty_landed(spark))
    z = core.where("symbol = 'Z'").orderBy("trade_date").collect()
    assert [r.return_pct for r in z] == [None, -100.0, None, 100.0]
    assert [r.log_return is None for r in z] == [True, True, True, False]
    assert [r.cum_return for r in z] == [None, None, None, 1.0]
    assert [r.vwap for r in z] == [None, None, 5.0, 7.5]
    assert z[2].gap_pct is None and z[2].gap == 5.0
    a = core.where("symbol = 'A'").orderBy("trade_date").collect()
    assert a[0].prev_close is None and a[1].prev_close == 10.0


def test_frame_edge_with_25_bars(spark):
    hist = bars_df(spark, "E", [(c, c, 1) for c in range(1, 26)], start=dt.date(2024, 1, 1))
    rows = core_from(spark, hist, empty_landed(spark)).orderBy("trade_date").collect()
    assert approx(rows[18].ma20, 10) and approx(rows[18].std20, 5.627314)
    assert approx(rows[19].ma20, 10.5) and approx(rows[19].std20, 5.916080)
    assert approx(rows[20].ma20, 11.5) and approx(rows[24].ma20, 15.5)
    assert approx(rows[24].std20, 5.916080)
    assert rows[0].std20 is None and rows[0].upper_band is None


def test_iso_weeks_keep_calendar_year(spark):
    hist = history_rows(spark, [
        ("W", dt.datetime(2021, 1, 1), 1.0, 1.0, 1.0, 1.0, None, 1.0),
        ("W", dt.datetime(2024, 12, 30), 1.0, 1.0, 1.0, 1.0, None, 1.0),
    ])
    rows = {r.trade_date: r for r in core_from(spark, hist, empty_landed(spark)).collect()}
    assert (rows[dt.date(2021, 1, 1)].year, rows[dt.date(2021, 1, 1)].week) == (2021, 53)
    assert (rows[dt.date(2024, 12, 30)].year, rows[dt.date(2024, 12, 30)].week) == (2024, 1)


def test_dirty_upsert_keeps_newest_whole_row(spark):
    t0 = dt.datetime(2024, 2, 1, 18, 0)
    hist = history_rows(spark, [
        ("A", dt.datetime(2024, 1, 2), 10.0, 10.0, 10.0, 10.0, None, 100.0),
        ("A", dt.datetime(2024, 1, 3), 11.0, 11.0, 11.0, 11.0, None, 100.0),
        ("A", dt.datetime(2024, 1, 8), 14.0, 14.0, 14.0, 14.0, None, 100.0),
    ])

    def line(n, ts, close, volume, symbol="A"):
        return (symbol, ts, close, close, close, close, volume, 7, n, t0)

    # Made-up landed lines, in arrival order, covering each cleaning rule.
    landed = landed_rows(spark, [
        line(1, "2024-01-04", "12", "100"),
        line(2, "2024-01-03", "11.5", "100"),
        line(3, "junk", "99", "100"),
        line(4, "2024-01-04", "12.5", "0", symbol=" a"),
        line(5, "2024-01-05", "-1", "100"),
        line(6, "2024-01-08", "14", None),
        line(7, "2024-01-09", "NaN", "100"),
        line(8, "2024-01-10", "x", "100"),
        line(9, "2024-01-11 09:00:00", "15", "100"),
        line(10, "2024-01-11T16:00:00", "16", "100"),
    ])
    merged = upsert_history(hist, cast_bars(landed))
    assert merged.count() == 9
    got = {(r.trade_date, r.close) for r in core_from(spark, hist, landed).collect()}
    assert got == {(dt.date(2024, 1, 2), 10.0), (dt.date(2024, 1, 3), 11.5),
                   (dt.date(2024, 1, 4), 12.5), (dt.date(2024, 1, 11), 16.0)}
    fused = daily_bars_from_sources(hist, cast_bars(landed))
    two_step = dedup_by_date(merged)
    assert fused.exceptAll(two_step.select(*fused.columns)).count() == 0
    assert two_step.exceptAll(fused.select(*two_step.columns)).count() == 0


def test_upsert_is_idempotent_and_symbols_stay_apart(spark, sf001):
    from barworks.plans.inputs import Tables

    t = Tables(spark, sf001)
    once = t.merged()
    twice = upsert_history(once, t.cast())
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    core = t.core()
    one = core.where(F.col("symbol") == "KVR.XA")
    alone = core_layer(daily_bars_from_sources(
        t.history().where(F.col("symbol") == "KVR.XA"), t.cast().where(F.col("symbol") == "KVR.XA")))
    assert one.exceptAll(alone).count() == 0 and alone.exceptAll(one).count() == 0


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05", dt.datetime(2024, 1, 5)),
    ("2024-01-05 00:00:00", dt.datetime(2024, 1, 5)),
    ("2024-01-05T16:00:00", dt.datetime(2024, 1, 5, 16)),
    ("2023-02-30", None), ("20240105", None), ("01/02/2024", None), ("", None), ("Date", None),
    ("2024-01-05 24:00:00", None), ("2024-01-05 23:59:60", None), (None, None),
])
def test_timestamp_text(spark, text, expected):
    row = landed_rows(spark, [("A", text, "1", "1", "1", "1", "1", 1, 1, dt.datetime(2024, 1, 1))])
    assert cast_bars(row).first().ts == expected


@pytest.mark.parametrize("text,expected", [
    ("182.83000000000101", 182.83000000000101), ("1234.0", 1234.0), ("-16.59", -16.59), ("1e3", 1000.0),
    ("NaN", None), ("nan", None), ("1,024.50", None), ("-", None), ("n/a", None), ("#N/A", None),
    ("", None), (None, None), ("null", None),
])
def test_number_text(spark, text, expected):
    row = landed_rows(spark, [("A", "2024-01-02", text, "1", "1", "1", "1", 1, 1, dt.datetime(2024, 1, 1))])
    assert cast_bars(row).first().open == expected


def test_business_layer_changes_nothing_on_core(spark, sf001):
    from barworks.plans.inputs import Tables

    core = Tables(spark, sf001).core()
    once = business_layer(core)
    twice = business_layer(once)
    assert core.exceptAll(once).count() == 0 and once.exceptAll(core).count() == 0
    assert once.exceptAll(twice).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    import os

    from barworks.plans.inputs import Tables

    sf = os.path.join(data_root, "sf0.001")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = Tables(spark, sf).mart().collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark.createDataFrame(one, Tables(spark, sf).mart().schema)
        again = Tables(spark, sf).mart()
        assert again.exceptAll(many).count() == 0 and many.exceptAll(again).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
