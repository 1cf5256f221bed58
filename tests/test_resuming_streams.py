"""Streaming jobs go on in a later session where they stopped, and lose no late file."""

import os

import pytest
from pyspark.sql import functions as F

from barworks.jobs import bars_sql, streams, streams_sql
from barworks.session import WORK_DIR_CONF
from compare import duckdb_result, mismatches

JOBS = [
    (streams.incremental_refresh, "landed_bars", bars_sql.MONTHLY_MART_SQL),
    (streams.stream_landing_monitor, "landed_bars", streams_sql.STREAM_LANDING_MONITOR_SQL),
    (streams.stream_latest_bar, "landed_bars", streams_sql.STREAM_LATEST_BAR_SQL),
    (streams.stream_publish_bars, "landed_bars", None),
    (streams.stream_topic_bars, "bar_topic", streams_sql.STREAM_TOPIC_BARS_SQL),
]


def read_rows(spark, folder):
    """Rows that each run of the job read, by the numbers of its finished batches."""
    return sorted(int(n) for top, _, names in os.walk(folder) if top.endswith("checkpoint/commits") for n in names if n.isdigit())


@pytest.mark.parametrize("job,table,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_a_new_session_reads_only_new_files(spark, data_root, scratch, job, table, sql):
    sf, tables = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "tables")
    whole = spark.read.parquet(f"{sf}/{table}.parquet")
    key = "batch_id" if table == "landed_bars" else "partition"
    if table == "landed_bars":
        spark.read.parquet(f"{sf}/bar_history.parquet").coalesce(1).write.parquet(f"{tables}/bar_history.parquet")
    results = []
    for part in (0, 1):
        # Every session has a checkpoint folder of its own below the configured one.
        session = spark.newSession()
        session.conf.set(WORK_DIR_CONF, os.path.join(scratch, "work"))
        whole.where(F.pmod(F.hash(key), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(f"{tables}/{table}.parquet")
        results.append(job(session, tables).toPandas())
        assert read_rows(session, os.path.join(scratch, "work")) == list(range(part + 1))
    if sql:
        assert mismatches(spark.createDataFrame(job(session, tables).collect(), job(session, tables).schema), duckdb_result(sf, sql)) == []
    else:
        assert len(results[1]) > len(results[0]) > 0


def test_late_lines_are_sent_once(spark, scratch):
    from barworks import schemas
    from barworks.plans.layout import Layout
    from barworks.streaming.monitors import stream_publish_bars

    # Made-up lines: one file per batch, the third a copy of the first, two of them months late.
    landed = ["2024-06-01", "2024-09-01", "2024-06-01", "2024-01-01", "2024-02-01", "2024-09-02"]
    batches, layout = [1, 2, 1, 3, 4, 5], Layout(os.path.join(scratch, "run"))
    for day, batch in zip(landed, batches):
        row = {"symbol": "AB", "ts": f"2023-01-0{batch}", "open": "1", "high": "1", "low": "1", "close": "1",
               "volume": "1", "batch_id": batch, "line_no": 1}
        one = spark.createDataFrame([tuple(row.get(f.name) for f in schemas.LANDED_BARS)], schemas.LANDED_BARS)
        one = one.withColumn("landed_at", F.lit(day).cast(schemas.LANDED_BARS["landed_at"].dataType))
        one.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        got = stream_publish_bars(spark, layout, f"{scratch}/landing")
    assert got.count() == 5
    assert spark.read.parquet(f"{scratch}/run/publish_bars/sent").count() == 5


def test_work_folder_is_the_same_in_every_session(spark, scratch):
    from barworks.session import work_dir

    session, before = spark.newSession(), spark.sparkContext.getCheckpointDir()
    session.conf.unset(WORK_DIR_CONF)
    folders = set()
    for _ in range(2):
        spark.sparkContext.setCheckpointDir(scratch)
        folders.add(work_dir(session))
    spark.sparkContext.setCheckpointDir(os.path.dirname(before))
    assert len(folders) == 1
