"""Text that nearly parses, and exports whose files differ. All rows are made up."""

import os
from datetime import datetime

import pytest

from barworks import schemas
from barworks.functions.parsing import parse_number_text, parse_timestamp_text
from barworks.sources.csv_history import read_history_csv, write_history_csv


def test_line_breaks_after_values(spark):
    texts = ["12.5", "12.5\n", "12.5\r", "12.5\r\n", "12.5 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number_text("t").alias("v")).collect()
    assert [r.v for r in rows] == [12.5, None, None, None, None]
    texts = ["2024-01-02", "2024-01-02\n", "2024-01-02 10:00:00", "2024-01-02 10:00:00\n", "2024-01-02\r"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp_text("t").alias("v")).collect()
    assert [r.v is not None for r in rows] == [True, False, True, False, False]


def write(folder, symbol, text):
    os.makedirs(os.path.join(folder, f"symbol={symbol}"))
    with open(os.path.join(folder, f"symbol={symbol}", "part.csv"), "w") as f:
        f.write(text)


def test_exports_with_numeric_symbols_and_several_column_orders(spark, scratch):
    write(scratch, "0700", "ts,open,high,low,close,adj_close,volume\n2024-01-02 00:00:00,1.0,2.0,0.5,1.5,,10.0\n")
    write(scratch, "0005", "volume,close,ts,open,high,low,adj_close\n20.0,2.5,2024-01-03 00:00:00,2.0,3.0,1.5,2.4\n")
    got = {r.symbol: (r.open, r.close, r.adj_close, r.volume) for r in read_history_csv(spark, scratch).collect()}
    assert got == {"0700": (1.0, 1.5, None, 10.0), "0005": (2.0, 2.5, 2.4, 20.0)}


def test_a_missing_column_is_named(spark, scratch):
    write(scratch, "A", "ts,open,high,low,close,volume\n2024-01-02 00:00:00,1.0,2.0,0.5,1.5,10.0\n")
    with pytest.raises(ValueError, match="adj_close"):
        read_history_csv(spark, scratch)


def test_downloads_with_other_header_names(spark, scratch):
    write(scratch, "A", "Date,Open,High,Low,Close,Adj Close,Volume,Dividends\n2024-01-02,1.0,2.0,0.5,1.5,1.4,10\n")
    write(scratch, "B", '\ufeff"date",CLOSE,open,high,low,volume\n2024-01-03 00:00:00,9.5,9.0,10.0,8.0,7\n')
    got = {r.symbol: tuple(r)[1:] for r in read_history_csv(spark, scratch, optional=("adj_close",)).collect()}
    assert got == {"A": (datetime(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 1.4, 10.0), "B": (datetime(2024, 1, 3), 9.0, 10.0, 8.0, 9.5, None, 7.0)}


def test_a_file_with_unknown_names_beside_a_good_one(spark, scratch):
    write(scratch, "A", "ts,open,high,low,close,adj_close,volume\n2024-01-02 00:00:00,1.0,2.0,0.5,1.5,,10.0\n")
    write(scratch, "B", "when,vol,first,top,bottom,last,x\n2024-01-02 00:00:00,60,1.0,2.0,0.5,1.5,1\n")
    with pytest.raises(ValueError, match="symbol=B.*lacks the columns ts, open"):
        read_history_csv(spark, scratch)


def test_an_export_costs_the_driver_no_list_of_files(spark, scratch):
    symbols = ["A/B", "50%", "x y", "É.XA", "0700", None, *(f"S{i}" for i in range(40))]
    bars = [(s, datetime(2024, 1, d), 1.5, None, 1e-9, 12345678.9, 0.1, 3.0) for s in symbols for d in (3, 2)]
    for rows in (bars, bars[:7]):
        write_history_csv(spark.createDataFrame(rows, schemas.BAR_HISTORY), scratch + "/csv", partitions=3)
        back = read_history_csv(spark, scratch + "/csv")
        assert back.inputFiles() == []
        assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
        assert os.path.exists(scratch + "/csv/_SUCCESS")
