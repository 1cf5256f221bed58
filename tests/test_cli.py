"""The command line lists jobs that run from a tables folder and writes a job's result."""

import os

from barworks.__main__ import  main


def test_runs_a_job_into_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "leaders")
    assert main(["monthly_volume_leaders", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["year", "month", "rank", "symbol", "total_volume"]
