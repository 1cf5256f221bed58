"""Streaming jobs over a landing folder split into several files: batches, restarts, equality."""

import datetime as dt
import os

from pyspark.sql import functions as F

from barworks import schemas
from barworks.jobs import bars_sql, streams_sql
from barworks.operators.indicators import core_layer
from barworks.operators.mart import monthly_mart
from barworks.operators.merge import daily_bars_from_sources
from barworks.plans.inputs import Tables
from barworks.plans.layout import Layout
from barworks.sources.landed import cast_bars
from barworks.streaming import monitors, refresh, topic_bars
from compare import duckdb_result, mismatches


def split_landing(spark, tables_dir, folder, parts=4):
    """Writes landed_bars as ``parts`` files, each holding whole landed files (by batch id)."""
    landed = spark.read.parquet(os.path.join(tables_dir, "landed_bars.parquet"))
    tagged = landed.withColumn("_part", F.pmod(F.hash("batch_id"), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(paths, landing):
    """Moves finished part folders' files into the landing folder, as files would land."""
    os.makedirs(landing, exist_ok=True)
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(landing, f"{os.path.basename(path)}-{name}"))


def test_refresh_equals_full_rebuild_across_batches_and_restart(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    parts = split_landing(spark, sf, os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    layout = Layout(os.path.join(scratch, "run"))
    history = Tables(spark, sf).history()
    stage(parts[:2], landing)
    refresh.incremental_refresh(spark, layout, history, landing, max_files_per_trigger=1)
    stage(parts[2:], landing)
    mart = refresh.incremental_refresh(spark, layout, history, landing, max_files_per_trigger=1)
    assert mismatches(mart, duckdb_result(sf, bars_sql.MONTHLY_MART_SQL)) == []
    again = refresh.incremental_refresh(spark, layout, history, landing, max_files_per_trigger=1)
    assert mismatches(again, duckdb_result(sf, bars_sql.MONTHLY_MART_SQL)) == []


def test_landing_monitor_counts_each_file_once(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    parts = split_landing(spark, sf, os.path.join(scratch, "parts"), parts=3)
    landing = os.path.join(scratch, "landing")
    layout = Layout(os.path.join(scratch, "run"))
    stage(parts[2:], landing)
    monitors.stream_landing_monitor(spark, layout, landing, max_files_per_trigger=1)
    stage(parts[:2], landing)
    got = monitors.stream_landing_monitor(spark, layout, landing, max_files_per_trigger=1)
    assert mismatches(got, duckdb_result(sf, streams_sql.STREAM_LANDING_MONITOR_SQL)) == []


def test_latest_bar_state_survives_restart(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    parts = split_landing(spark, sf, os.path.join(scratch, "parts"), parts=3)
    landing = os.path.join(scratch, "landing")
    layout = Layout(os.path.join(scratch, "run"))
    stage(parts[:1], landing)
    monitors.stream_latest_bar(spark, layout, landing)
    stage(parts[1:], landing)
    got = monitors.stream_latest_bar(spark, layout, landing, max_files_per_trigger=1)
    assert mismatches(got, duckdb_result(sf, streams_sql.STREAM_LATEST_BAR_SQL)) == []


def test_topic_stream_matches_batch_decode(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    layout = Layout(os.path.join(scratch, "run"))
    got = topic_bars.stream_topic_bars(spark, layout, os.path.join(sf, "bar_topic.parque[t]"))
    assert mismatches(got, duckdb_result(sf, streams_sql.STREAM_TOPIC_BARS_SQL)) == []


def test_published_messages_are_accepted_lines(spark, data_root, scratch):
    import json

    sf = os.path.join(data_root, "sf0.001")
    layout = Layout(os.path.join(scratch, "run"))
    got = monitors.stream_publish_bars(spark, layout, os.path.join(sf, "landed_bars.parque[t]")).collect()
    want = duckdb_result(sf, "WITH" + bars_sql.CAST_BARS_CTE + """
        SELECT DISTINCT symbol, CAST(ts AS DATE) AS d, open, high, low, close, volume FROM cast_bars
        WHERE ts IS NOT NULL AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND volume >= 0""")
    expected = {(r.symbol, str(r.d)[:10], r.open, r.high, r.low, r.close, r.volume) for r in want.itertuples()}
    seen = set()
    for m in got:
        v = json.loads(m.value)
        assert m.key == v["symbol"]
        seen.add((v["symbol"], v["trade_date"], v["open"], v["high"], v["low"], v["close"], v["volume"]))
    assert seen == expected


def test_refresh_after_compaction_equals_full_rebuild(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    parts = split_landing(spark, sf, os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    layout = Layout(os.path.join(scratch, "run"))
    history = Tables(spark, sf).history()
    stage(parts[:2], landing)
    before = refresh.incremental_refresh(spark, layout, history, landing, max_files_per_trigger=1)
    expected_before = before.collect()
    assert refresh.compact(spark, layout) == 1
    after_compaction = refresh.current(spark, refresh.RefreshTables(layout, spark), "mart",
                                       before.columns)
    assert sorted(map(tuple, after_compaction.collect())) == sorted(map(tuple, expected_before))
    stage(parts[2:], landing)
    mart = refresh.incremental_refresh(spark, layout, history, landing, max_files_per_trigger=1)
    assert mismatches(mart, duckdb_result(sf, bars_sql.MONTHLY_MART_SQL)) == []
    assert refresh.RefreshTables(layout, spark).generation == 1


def test_topic_stream_after_compaction(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    topic = spark.read.parquet(os.path.join(sf, "bar_topic.parquet"))
    parts = []
    for i, cond in enumerate([F.col("partition") < 6, F.col("partition") >= 6]):
        path = os.path.join(scratch, "parts", f"part{i}")
        topic.where(cond).coalesce(1).write.parquet(path)
        parts.append(path)
    landing = os.path.join(scratch, "topic")
    layout = Layout(os.path.join(scratch, "run"))
    stage(parts[:1], landing)
    topic_bars.stream_topic_bars(spark, layout, landing)
    assert topic_bars.compact(spark, layout) == 1
    stage(parts[1:], landing)
    got = topic_bars.stream_topic_bars(spark, layout, landing)
    assert mismatches(got, duckdb_result(sf, streams_sql.STREAM_TOPIC_BARS_SQL)) == []


def test_new_days_need_no_stored_core_rows(spark, scratch, monkeypatch):
    """Made-up bars: two symbols, then their next days, then a correction and a symbol of its own."""
    first = dt.date(2024, 1, 1)
    line = lambda symbol, day, close, batch: (
        symbol, str(first + dt.timedelta(day)), *[str(close)] * 4, None, "5", batch, day, dt.datetime(2025, 1, 1) + dt.timedelta(batch))
    price = lambda day: 50 + day * 7 % 11
    files = [
        [line(s, d, price(d), 0) for s in "AB" for d in range(70)],
        [line("A", d, price(d), 1) for d in range(70, 75)] + [line("B", 70, "x", 1)],
        [line("B", 71, 60, 2), line("C", 3, 9, 2)],
        [line("A", 20, 99, 3), line("B", 72, 61, 3), line("B", 71, "x", 3)],
    ]
    read, view = [], refresh._view
    monkeypatch.setattr(refresh, "_view", lambda *a, **k: read.append(a[2]) or view(*a, **k))
    layout, history = Layout(f"{scratch}/run"), spark.createDataFrame([], schemas.BAR_HISTORY)
    for number, lines in enumerate(files):
        spark.createDataFrame(lines, schemas.LANDED_BARS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        mart = refresh.incremental_refresh(spark, layout, history, f"{scratch}/landing")
        landed = cast_bars(spark.createDataFrame([r for f in files[: number + 1] for r in f], schemas.LANDED_BARS))
        want = monthly_mart(core_layer(daily_bars_from_sources(history, landed)))
        assert mismatches(mart, want.toPandas()) == []
        assert ("core" in read) == (number == 3)
