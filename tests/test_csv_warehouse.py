"""Taking over a folder of CSV files. All files and tickers here are made up for the test."""

import datetime as dt
import os

import pytest
from barworks.sources.csv_warehouse import read_csv_warehouse


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_many_small_files_cost_the_driver_no_list_of_files(spark, scratch):
    for i in range(60):
        put(f"{scratch}/files", f"s{i}_2024-01-05.csv", f"Date,Open,High,Low,Close,Volume\n\n2024-01-02,1,2,1,{i},10\n2024-01-03,1\n")
    put(f"{scratch}/files", "notes.txt", "no quotes here")
    lines = read_csv_warehouse(spark, f"{scratch}/files")
    assert lines.inputFiles() == []
    got = sorted((r.symbol, r.ts.day, r.line_no, r.close, r.volume) for r in lines.where("symbol in ('S7', 'S59')").collect())
    assert [g[:3] for g in got] == [("S59", 2, 2), ("S59", 3, 3), ("S7", 2, 2), ("S7", 3, 3)]
    assert [g[3:] for g in got] == [(59, 10), (None, None), (7, 10), (None, None)]
    assert lines.count() == 120
