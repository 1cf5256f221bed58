"""Monthly model table: lagged averages, the return label, completeness, split and ordering.

Windows here run per symbol over monthly rows, at most twelve a year, so a symbol's partition
stays small whatever the volume of daily data behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks import schemas

LAGGED = ("avg_adj_close", "avg_vwap", "avg_ma20")
LAGS = (1, 2, 3)


def _by_month() -> Window:
    return Window.partitionBy("symbol").orderBy("year", "month")


def lag_columns() -> list[Column]:
    """Lags 1-3 of the monthly average close, VWAP and 20-bar mean, by row (gaps stepped over)."""
    w = _by_month()
    return [F.lag(c, k).over(w).alias(f"{c}_lag{k}") for c in LAGGED for k in LAGS]


def lag_column_names() -> list[str]:
    return [f"{c}_lag{k}" for c in LAGGED for k in LAGS]


def target_columns() -> list[Column]:
    """This month's return against the previous row, and the next row's against this month."""
    w = _by_month()
    price = F.col("avg_adj_close")
    return [
        (F.try_divide(price, F.lag(price).over(w)) - 1).alias("target_return"),
        (F.try_divide(F.lead(price).over(w), price) - 1).alias("target_return_next"),
    ]


def lag_features(mart: DataFrame) -> DataFrame:
    return mart.select("symbol", "year", "month", *lag_columns())


def target_return(mart: DataFrame) -> DataFrame:
    return mart.select("symbol", "year", "month", *target_columns())


def with_lags_and_targets(mart: DataFrame) -> DataFrame:
    """Every mart column with the nine lags, both labels and a newest-month flag, in one pass."""
    newest = F.lead("month").over(_by_month()).isNull().alias("_newest")
    return mart.select(*mart.columns, *lag_columns(), *target_columns(), newest)


def feature_matrix(mart: DataFrame, label: str = "target_return", keep_unlabelled_latest: bool = False) -> DataFrame:
    """One complete model row per symbol-month: the label, then the 14 features.

    A month is dropped when any mart column, lag or the label is null, including mart columns
    that are no feature. With ``keep_unlabelled_latest``, a symbol's newest month may lack only
    its label, so it can be scored (the next-month variant).
    """
    enriched = with_lags_and_targets(mart)
    return enriched.where(is_model_row(label, keep_unlabelled_latest)).select(
        "symbol", "year", "month", F.col(label).alias("target_return"), *schemas.FEATURE_COLUMNS
    )


def is_model_row(label: str = "target_return", keep_unlabelled_latest: bool = False) -> Column:
    """Whether a row of ``with_lags_and_targets`` is complete enough to be a model row."""
    complete = F.lit(True)
    for c in [*schemas.MART_COLUMNS, *lag_column_names()]:
        complete = complete & F.col(c).isNotNull()
    label_ok = F.col(label).isNotNull()
    if keep_unlabelled_latest:
        label_ok = label_ok | F.col("_newest")
    return complete & label_ok


def assemble_features(features: DataFrame) -> DataFrame:
    """Keys, label and the 14 features packed in model order as an array of doubles."""
    return features.select(
        "symbol", "year", "month",
        F.col("target_return").alias("label"),
        F.array(*[F.col(c).cast("double") for c in schemas.FEATURE_COLUMNS]).alias("features"),
    )


def chronological_split(features: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Per symbol, the newest ceil(test_fraction * n) rows are 'test', the rest 'train'."""
    per_symbol = Window.partitionBy("symbol")
    newest_first = per_symbol.orderBy(F.col("year").desc(), F.col("month").desc())
    n = F.count(F.lit(1)).over(per_symbol)
    cut = F.ceil(n * F.lit(test_fraction) - F.lit(1e-9))
    return features.withColumn(
        "split", F.when(F.row_number().over(newest_first) <= cut, "test").otherwise("train")
    )


def newest_per_symbol(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each symbol's row with the largest (year, month), as one aggregation per symbol."""
    packed = F.max(F.struct("year", "month", *[F.col(c) for c in columns if c not in ("year", "month")]))
    return df.groupBy("symbol").agg(packed.alias("_n")).select(
        "symbol", *[F.col(f"_n.{c}").alias(c) for c in columns]
    )


def latest_features(features: DataFrame) -> DataFrame:
    """Each symbol's newest complete feature row."""
    return newest_per_symbol(features, [c for c in features.columns if c != "symbol"])


def current_price(mart: DataFrame) -> DataFrame:
    """Average close of each symbol's chronologically latest mart month."""
    return newest_per_symbol(mart, ["year", "month", "avg_adj_close"]).withColumnRenamed(
        "avg_adj_close", "current_price"
    )


def error_metrics(scored: DataFrame, label: str, prediction: str, n_name: str = "n") -> DataFrame:
    """MSE, RMSE, MAE and R² overall (scope 'ALL') and per symbol, in one rolled-up aggregation."""
    err = F.col(prediction) - F.col(label)
    agg = scored.rollup("symbol").agg(
        F.count(F.lit(1)).alias(n_name),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
        F.grouping_id().alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("symbol")).alias("scope"),
        F.col(n_name).cast("bigint").alias(n_name),
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def baseline_metrics(split: DataFrame) -> DataFrame:
    """Error of a fixed forecast, last month's return, on the test rows."""
    scored = split.where(F.col("split") == "test").withColumn(
        "_pred", F.try_divide(F.col("avg_adj_close_lag1"), F.col("avg_adj_close_lag2")) - 1
    ).where(F.col("_pred").isNotNull())
    return error_metrics(scored, "target_return", "_pred")



def month_index(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1
