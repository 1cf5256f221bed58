"""Sinks (JDBC tables, CSV export, messages, staging) and model laws on small inputs."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from barworks import schemas
from barworks.operators import features as feat
from barworks.plans.inputs import Tables
from barworks.sinks.messages import json_messages, publish
from barworks.sources.csv_history import read_history_csv, write_history_csv


def derby(scratch):
    return f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"


def test_history_csv_round_trip_by_header(spark, data_root, scratch):
    merged = Tables(spark, os.path.join(data_root, "sf0.001")).merged()
    path = os.path.join(scratch, "csv")
    write_history_csv(merged, path)
    back = read_history_csv(spark, path)
    assert back.exceptAll(merged).count() == 0 and merged.exceptAll(back).count() == 0
    folder = sorted(n for n in os.listdir(path) if n.startswith("symbol="))[0]
    files = sorted(n for n in os.listdir(os.path.join(path, folder)) if n.endswith(".csv"))
    with open(os.path.join(path, folder, files[0])) as fh:
        assert fh.readline().strip() == "ts,open,high,low,close,adj_close,volume"
    assert folder.startswith("symbol=")
    reordered = os.path.join(scratch, "reordered", folder)
    os.makedirs(reordered)
    with open(os.path.join(reordered, "part.csv"), "w") as fh:
        # Made-up rows with the columns in another order.
        fh.write("volume,close,ts,open,high,low,adj_close\n100.0,12.5,2024-01-02 00:00:00,12.0,13.0,11.5,\n")
    row = read_history_csv(spark, os.path.join(scratch, "reordered")).first()
    assert (row.open, row.close, row.volume, row.adj_close) == (12.0, 12.5, 100.0, None)
    assert read_history_csv(spark, os.path.join(scratch, "missing")).count() == 0
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    open(os.path.join(empty, "part.csv"), "w").close()
    assert read_history_csv(spark, empty).count() == 0


def test_messages_carry_every_core_column_with_nulls(spark, data_root, scratch):
    core = Tables(spark, os.path.join(data_root, "sf0.001")).core()
    msgs = json_messages(core.select(*schemas.CORE_COLUMNS))
    first = msgs.where(F.col("value").contains('"prev_close":null')).first()
    value = json.loads(first.value)
    assert list(value) == schemas.CORE_COLUMNS
    assert value["prev_close"] is None and first.key == value["symbol"]
    assert len(value["trade_date"]) == 10
    sent = publish(msgs, "daily-bars", fmt="json", path=os.path.join(scratch, "out"))
    assert sent == core.count()
    assert all(f.endswith(".json.gz") for f in os.listdir(os.path.join(scratch, "out")) if f.startswith("part-"))
    assert publish(msgs.limit(0), "daily-bars", fmt="json", path=os.path.join(scratch, "none")) == 0


def test_split_sizes_and_metrics_example(spark):
    rows = spark.createDataFrame(
        [("A", 2024, m, 0.0) for m in range(1, 7)] + [("B", 2024, 1, 0.0)],
        "symbol string, year int, month int, target_return double")
    split = {(r.symbol, r.month): r.split for r in feat.chronological_split(rows).collect()}
    assert [split[("A", m)] for m in range(1, 7)] == ["train"] * 4 + ["test"] * 2
    assert split[("B", 1)] == "test"
    scored = spark.createDataFrame(
        [("A", 0.1, 0.1), ("A", -0.1, 0.0), ("A", 0.2, 0.1), ("A", 0.0, 0.0)],
        "symbol string, y double, p double")
    m = {r.scope: r for r in feat.error_metrics(scored, "y", "p").collect()}["ALL"]
    assert abs(m.mse - 0.005) < 1e-12 and abs(m.mae - 0.05) < 1e-12 and abs(m.r2 - 0.6) < 1e-12


def test_features_with_a_missing_month(spark):
    months = [1, 2, 3, 4, 5, 7, 8, 9, 10]
    closes = [100, 110, 120, 150, 120, 132, 99, 198, 99]
    cols = schemas.MART_COLUMNS
    base = {c: 1.0 for c in cols[3:]}
    data = []
    for m, c in zip(reversed(months), reversed(closes)):
        row = dict(base, symbol="A", year=2024, month=m, avg_adj_close=float(c), last_date=dt.date(2024, m, 1))
        data.append(tuple(row[c] for c in cols))
    ddl = ", ".join(f"{c} {'string' if c == 'symbol' else 'int' if c in ('year', 'month') else 'date' if c == 'last_date' else 'double'}" for c in cols)
    mart = spark.createDataFrame(data, ddl)
    rows = {r.month: r for r in feat.feature_matrix(mart).collect()}
    assert sorted(rows) == [4, 5, 7, 8, 9, 10]
    assert (rows[7].avg_adj_close_lag1, rows[7].avg_adj_close_lag2) == (120.0, 150.0)
    assert [round(rows[m].target_return, 6) for m in (4, 5, 7, 8, 9, 10)] == [0.25, -0.2, 0.1, -0.25, 1.0, -0.5]
    nxt = {r.month: r.target_return_next for r in feat.target_return(mart).collect()}
    assert round(nxt[9], 6) == -0.5 and nxt[10] is None
    later = feat.feature_matrix(mart, label="target_return_next", keep_unlabelled_latest=True)
    assert later.where("month = 10").first().target_return is None
    holed = mart.withColumn("max_upper_band", F.when(F.col("month") == 10, None).otherwise(F.col("max_upper_band")))
    assert feat.latest_features(feat.feature_matrix(holed)).first().month == 9
    assert feat.current_price(holed).first().current_price == 99.0


def test_history_missing_empty_or_unreadable(spark, scratch):
    from barworks.sources.history import read_history_file

    assert read_history_file(spark, os.path.join(scratch, "missing")).count() == 0
    empty = os.path.join(scratch, "empty.parquet")
    open(empty, "w").close()
    assert read_history_file(spark, empty).count() == 0
    broken = os.path.join(scratch, "broken.parquet")
    with open(broken, "w") as fh:
        # Made-up bytes that are not a Parquet file.
        fh.write("not a parquet file")
    with pytest.raises(ValueError, match="unreadable"):
        read_history_file(spark, broken)


def test_ingest_fails_naming_unknown_symbols(spark, data_root):
    from barworks.jobs.bars import ingest_bars

    sf = os.path.join(data_root, "sf0.001")
    got = ingest_bars(spark, sf, [" kvr.xa"])
    assert {r.symbol for r in got.select("symbol").distinct().collect()} == {"KVR.XA"}
    with pytest.raises(ValueError, match="NOPE.XX"):
        ingest_bars(spark, sf, ["nope.xx"])
