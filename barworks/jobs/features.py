"""Jobs building the monthly model table from the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barworks.operators import features as feat
from barworks.plans.inputs import Tables


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lags one to three months of average close, VWAP and 20-bar mean per symbol."""
    return feat.lag_features(Tables(spark, tables_dir).mart())


def target_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly return of the average close: this month's and next month's."""
    return feat.target_return(Tables(spark, tables_dir).mart())


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete model rows: label and the 14 features per symbol-month."""
    return feat.feature_matrix(Tables(spark, tables_dir).mart())


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows with the 14 features packed into one ordered array."""
    return feat.assemble_features(feature_matrix(spark, tables_dir))


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model row labelled 'train' or 'test', the newest fifth of each symbol testing."""
    return feat.chronological_split(feature_matrix(spark, tables_dir)).select(
        "symbol", "year", "month", "split"
    )


def latest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest complete feature row."""
    return feat.latest_features(feature_matrix(spark, tables_dir))


def current_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average close of each symbol's latest mart month."""
    return feat.current_price(Tables(spark, tables_dir).mart())


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-set error of the last-month-return baseline, overall and per symbol."""
    return feat.baseline_metrics(feat.chronological_split(feature_matrix(spark, tables_dir)))
