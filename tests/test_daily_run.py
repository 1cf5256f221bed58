"""The daily run and history versions: layers written in turn, symbols restricted, replays."""

import datetime as dt
import os

from pyspark.sql import functions as F

from barworks.jobs import bars_sql
from barworks.operators.merge import fold_deltas, landing_day_deltas, upsert_history
from barworks.plans.inputs import Tables
from compare import duckdb_result, mismatches


def test_landing_day_fold_matches_point_in_time_merge(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    deltas = landing_day_deltas(t.cast())
    day = deltas.select(F.percentile_approx("landing_day", 0.5)).first()[0]
    folded = fold_deltas(t.history(), deltas, through_day=day)
    as_of = upsert_history(t.history(), t.cast(), cutoff=dt.datetime.combine(day, dt.time(23, 59, 59, 999999)))
    assert folded.exceptAll(as_of).count() == 0 and as_of.exceptAll(folded).count() == 0
    full = fold_deltas(t.history(), deltas.unionByName(deltas.where(F.col("landing_day") == day)))
    assert mismatches(full, duckdb_result(os.path.join(data_root, "sf0.001"), bars_sql.UPSERT_HISTORY_SQL)) == []
