"""A register of small models, one for each symbol, in a Parquet table.

Saving appends; a symbol's newest model counts. So a run for some symbols leaves all others' models
as they are, and earlier ones can still be looked at.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from barworks.ml.boosting import Ensemble, Setting, boost_here
from barworks.operators.mart import require_columns
from barworks.sources.history import path_exists

#: Symbols whose models grow together in one task.
TASK_SYMBOLS = 128

MODELS = ("symbol string, label string, features array<string>, fitted_at timestamp, n_train bigint, depth int, rate double, "
          "cuts array<array<double>>, feature binary, cut binary, value binary")


def _matrix(rows: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.stack([rows[f].to_numpy().astype(np.float64) for f in features], axis=1)


def _fitted(features: list[str], label: str, setting: Setting, trees: int, fitted_at: dt.datetime):
    def fit(rows: pa.Table) -> pa.Table:
        # The order of a symbol's rows must not change its sums.
        rows = rows.sort_by([("symbol", "ascending"), ("year", "ascending"), ("month", "ascending")])
        symbols, model, counts = np.unique(rows["symbol"].to_numpy(), return_inverse=True, return_counts=True)
        models = boost_here(_matrix(rows, features), rows[label].to_numpy().astype(np.float64), model, setting, trees)
        own = [{"symbol": s, "label": label, "features": features, "fitted_at": fitted_at, "n_train": int(n), "depth": setting.depth,
                "rate": setting.rate, "cuts": [c.tolist() for c in m.cuts], "feature": m.feature.tobytes(), "cut": m.cut.tobytes(),
                "value": m.value.tobytes()} for s, n, m in zip(symbols.tolist(), counts, models)]
        types = {"fitted_at": pa.timestamp("us", tz="UTC"), "depth": pa.int32()}
        return pa.table({n: pa.array([r[n] for r in own], types.get(n)) for n in own[0]})

    return fit


def fit_by_symbol(rows: DataFrame, features: Sequence[str], label: str, path: str, setting: Setting, trees: int,
                  task_symbols: int = TASK_SYMBOLS) -> None:
    """Fits a model for each symbol on its own rows, at most one a month, and adds them to the register at ``path``."""
    require_columns(rows, [label, *features], "training table")
    symbols = rows.select("symbol").distinct().count()
    # Equal groups don't depend on which other symbols there are, and neither do the models.
    groups = max(1, -(-symbols // task_symbols))
    fit = _fitted(list(features), label, setting, trees, dt.datetime.now(dt.timezone.utc))
    kept = rows.select("symbol", "year", "month", label, *features, F.pmod(F.xxhash64("symbol"), F.lit(groups)).alias("_group"))
    # The rows are few for the work they make, so their size must not decide on the number of tasks.
    kept.repartition(groups, "_group").groupBy("_group").applyInArrow(fit, MODELS).write.mode("append").parquet(path)


def registered(spark: SparkSession, path: str, label: str) -> DataFrame:
    """Each symbol's newest model for ``label``."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no models at {path}")
    models = spark.read.schema(MODELS).parquet(path).where(F.col("label") == label)
    newest = F.max_by(F.struct(*(c for c in models.columns if c != "symbol")), "fitted_at")
    return models.groupBy("symbol").agg(newest.alias("_m")).select("symbol", "_m.*")


def _predicted(key: tuple[pa.Scalar, ...], rows: pa.Table, models: pa.Table) -> pa.Table:
    out = rows.select(["symbol", "year", "month"])
    if not len(models) or not len(rows):
        return out.slice(0, 0).append_column("prediction", pa.array([], pa.float64()))
    model = models.to_pylist()[0]
    nodes = (2 << model["depth"]) - 1
    part = lambda name, kind: np.frombuffer(model[name], kind).reshape(-1, nodes)
    ensemble = Ensemble(Setting(model["depth"], model["rate"]), model["cuts"], part("feature", np.uint8), part("cut", np.uint8), part("value", np.float64))
    return out.append_column("prediction", pa.array(ensemble.predict(_matrix(rows, model["features"]))))


def score_by_symbol(rows: DataFrame, models: DataFrame) -> DataFrame:
    """symbol, year, month and the prediction of the symbol's own model; symbols without one are left out."""
    return rows.groupBy("symbol").cogroup(models.groupBy("symbol")).applyInArrow(
        _predicted, "symbol string, year int, month int, prediction double")
