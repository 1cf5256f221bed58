"""Jobs across symbols, sources and publication dates against their expected SQL or a plain version."""

import math
import os

import pytest

from barworks.jobs import bars, market, market_sql
from barworks.operators.market import daily_market_summary, symbol_risk_profile
from barworks.operators.versions import known_at
from barworks.plans.inputs import Tables
from barworks.plans.layout import Layout
from barworks.streaming.alerts import stream_band_alerts
from compare import duckdb_result, mismatches

JOBS = ["daily_market_summary", "symbol_risk_profile", "mart_restatements", "consolidated_history", "stream_band_alerts",
        "price_candles", "bar_versions", "correlated_symbols"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    want = duckdb_result(folder, getattr(market_sql, name.upper() + "_SQL"))
    assert len(want) and mismatches(getattr(market, name)(spark, folder), want) == []


def plain_trades(rows):
    """The rule bar by bar, for one symbol's bars in order."""
    out, signal = [], None
    for i, r in enumerate(rows):
        if signal is None:
            signal = i if r.lower_band is not None and r.close < r.lower_band else None
        elif r.close >= r.ma20:
            out.append((signal, i))
            signal = None
    out += [(signal, None)] if signal is not None else []
    for start, end in out:
        if start + 1 < len(rows):
            entry, leave = rows[start + 1], rows[end + 1] if end is not None and end + 1 < len(rows) else None
            held = (len(rows) - 1 if end is None else end) - start
            result = leave.open / entry.open - 1 if leave and entry.open else None
            yield entry.symbol, entry.trade_date, entry.open, leave and leave.trade_date, leave and leave.open, held, result


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_trades_of_the_band_rule(spark, data_root, tables):
    folder, by_symbol = os.path.join(data_root, tables), {}
    for r in bars.core_bars(spark, folder).orderBy("symbol", "trade_date").collect():
        by_symbol.setdefault(r.symbol, []).append(r)
    want = [t for rows in by_symbol.values() for t in plain_trades(rows)]
    got = [tuple(r) for r in market.band_strategy_backtest(spark, folder).collect()]
    assert len(want) > 20 and sorted(got) == sorted(want)


def test_index_and_falls_on_a_few_days(spark):
    """Days without a mean keep the index; equal closes count from the earliest."""
    days = [(f"2024-01-0{i}", c, r) for i, c, r in
            [(1, 5.0, None), (2, 8.0, 0.01), (3, 4.0, None), (4, 8.0, -0.01), (5, 4.0, None), (6, 0.0, None), (7, 9.0, None)]]
    core = spark.createDataFrame([("A", d, c, None, 1.0, r) for d, c, r in days] + [("B", "2024-01-01", 0.0, None, 1.0, None)],
                                 "symbol string, trade_date string, close double, prev_close double, volume double, log_return double")
    core = core.withColumn("trade_date", core["trade_date"].cast("date"))
    summary = daily_market_summary(core)
    levels = [r.index_level for r in summary.orderBy("trade_date").collect()]
    assert all(math.isclose(a, b, rel_tol=1e-8) for a, b in zip(levels, [100, 101.00501671, 101.00501671, 100, 100, 100, 100]))
    got = {r.symbol: r for r in symbol_risk_profile(core, summary).collect()}
    assert [str(x) for x in got["A"][4:]] == ["0.5", "2024-01-02", "2024-01-03", "2024-01-04"]
    assert tuple(got["B"])[1:] == (0, None, None, None, None, None, None)


def test_restatements_end_with_the_last_landing(spark, sf001):
    assert market.mart_restatements(spark, sf001, cutoff="2100-01-01 00:00:00").count() == 0


def test_alerts_do_not_depend_on_batches(spark, sf001, scratch):
    t = Tables(spark, sf001)
    t.raw("bar_topic").repartition(6).write.parquet(f"{scratch}/topic")
    layout = Layout(f"{scratch}/run")
    stream = lambda **more: stream_band_alerts(spark, layout, t.core(), f"{scratch}/topic", **more)
    want = sorted(map(tuple, market.stream_band_alerts(spark, sf001).collect()))
    assert sorted(map(tuple, stream(max_files_per_trigger=1, bucket_bars=2000).collect())) == want
    t.raw("bar_topic").limit(50).write.mode("append").parquet(f"{scratch}/topic")
    assert sorted(map(tuple, stream().collect())) == want


def test_versions_give_any_past_state(spark, sf001):
    versions = market.bar_versions(spark, sf001).persist()
    for moment, want in (("2024-01-01 00:00:00", bars.history_as_of(spark, sf001)), ("2100-01-01 00:00:00", bars.upsert_history(spark, sf001))):
        known = known_at(versions, moment)
        assert known.count() == want.count() and known.exceptAll(want).isEmpty()
    versions.unpersist()


def plain_momentum(rows):
    """The averages bar by bar, for one symbol's bars in order."""
    fast = slow = signal = None
    gains, losses, ranges, before = [], [], [], None
    mean = lambda old, values: None if len(values) < 14 else sum(values) / 14 if len(values) == 14 else old + (values[-1] - old) / 14
    gain = loss = span = None
    for r in rows:
        fast = r.close if fast is None else fast + 2 / 13 * (r.close - fast)
        slow = r.close if slow is None else slow + 2 / 27 * (r.close - slow)
        signal = fast - slow if signal is None else signal + (fast - slow - signal) / 5
        ranges.append(max([abs(r.high - r.low)] + ([abs(r.high - before), abs(r.low - before)] if before is not None else [])))
        span = mean(span, ranges)
        if before is not None:
            gains.append(max(0, r.close - before))
            losses.append(max(0, before - r.close))
            gain, loss = mean(gain, gains), mean(loss, losses)
        before = r.close
        rsi = 100 * gain / (gain + loss) if gain is not None and gain + loss else None
        yield (r.symbol, r.trade_date), (fast, slow, fast - slow, signal, rsi, span)


def test_momentum(spark, sf001):
    by_symbol = {}
    for r in bars.core_bars(spark, sf001).orderBy("symbol", "trade_date").collect():
        by_symbol.setdefault(r.symbol, []).append(r)
    want = dict(pair for rows in by_symbol.values() for pair in plain_momentum(rows))
    got = {(r.symbol, r.trade_date): tuple(r)[2:] for r in market.momentum_indicators(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9 * values[1])), (key, got[key], values)
