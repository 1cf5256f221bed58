"""The daily run: fold landed files into history, rebuild every layer, train, forecast and log.

Each layer is written, then read back for the next step. The written layer cuts the lineage,
so a lost executor late in the run recomputes from the last layer rather than from the landed
files, and a failed run can be inspected layer by layer. Any empty stage raises: the run never
reports success over stale or missing layers.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.ml import model as mdl
from barworks.operators import features as feat
from barworks.operators.forecast import price_forecast
from barworks.operators.indicators import business_layer, core_layer
from barworks.operators.mart import monthly_mart, require_rows
from barworks.operators.merge import dedup_by_date
from barworks.plans.layout import Layout
from barworks.plans.stored_history import StoredHistory
from barworks.sinks import jdbc
from barworks.sinks.layers import LayerAudit, read_layer, write_layer
from barworks.sinks.staging import staging_sink

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    """What a run wrote: audits per layer, model metrics and the appended forecasts."""

    audits: dict[str, LayerAudit] = field(default_factory=dict)
    history_version: int | None = None
    metrics: DataFrame | None = None
    forecasts: DataFrame | None = None


def restrict(df: DataFrame, symbols) -> DataFrame:
    if symbols is None:
        return df
    wanted = sorted({s.strip().upper() for s in symbols})
    return df.where(F.upper(F.trim("symbol")).isin(wanted))


def merge_into_history(spark: SparkSession, layout: Layout, base_history: DataFrame,
                       cast: DataFrame) -> tuple[int, LayerAudit]:
    """Merges typed landed lines into the stored history as a new version; returns its number.

    ``base_history`` supplies the bars known before any landed file. Only what the newest version
    hasn't merged yet is written.
    """
    stored = StoredHistory(spark, layout.history)
    version = stored.merge(base_history, cast)
    return version, stored.audit(version)


def build_core(spark: SparkSession, staging_path: str, core_path: str) -> LayerAudit:
    """Core layer from the staging layer; a missing staging layer is an error."""
    staging = read_layer(spark, staging_path, "staging layer")
    return write_layer(core_layer(dedup_by_date(staging)), core_path, date_col="trade_date")


def build_business(spark: SparkSession, core_path: str, business_path: str) -> LayerAudit:
    """Business layer from core; an empty core is an error."""
    core = require_rows(read_layer(spark, core_path, "core layer"), "core layer")
    return write_layer(business_layer(core), business_path, date_col="trade_date")


def build_mart(spark: SparkSession, business_path: str, mart_path: str) -> LayerAudit:
    business = require_rows(read_layer(spark, business_path, "business layer"), "business layer")
    return write_layer(monthly_mart(business), mart_path, date_col="last_date")


def build_layers(spark: SparkSession, layout: Layout, base_history: DataFrame, cast: DataFrame,
                 symbols=None) -> RunReport:
    """History, staging, core, business and mart, each written and checked in turn.

    The stored history keeps every symbol; the layers after it hold the given ones (default all).
    """
    report = RunReport()
    report.history_version, report.audits["history"] = merge_into_history(spark, layout, base_history, cast)
    merged = restrict(StoredHistory(spark, layout.history).read(report.history_version), symbols)
    staged = staging_sink(merged, layout.staging)
    if staged is None:
        raise ValueError("history is empty: no bars to stage")
    report.audits["staging"] = staged
    report.audits["core"] = build_core(spark, layout.staging, layout.core)
    report.audits["business"] = build_business(spark, layout.core, layout.business)
    report.audits["mart"] = build_mart(spark, layout.business, layout.mart)
    previous = "history"
    for name in ("staging", "core", "business", "mart"):
        audit = report.audits[name]
        log.info("%s layer: %d rows in, %d rows out, latest date %s, %d without a date",
                 name, report.audits[previous].rows, audit.rows, audit.latest_date, audit.null_dates)
        if audit.rows == 0:
            raise ValueError(f"{name} layer is empty")
        previous = name
    return report


def train_and_save(mart: DataFrame, model_path: str, label: str = "target_return",
                   keep_unlabelled_latest: bool = False, **params):
    """Builds the model table, splits it in time, fits on train rows and saves the model.

    Returns the saved model and its test metrics (overall and per symbol).
    """
    features = feat.feature_matrix(mart, label=label, keep_unlabelled_latest=keep_unlabelled_latest)
    labelled = features.where(F.col("target_return").isNotNull())
    split = feat.chronological_split(labelled).persist()
    try:
        require_rows(split, "model table")
        model = mdl.train(split.where(F.col("split") == "train"), **params)
        mdl.save(model, model_path)
        metrics_path = f"{model_path}-metrics"
        write_layer(mdl.test_metrics(model, split), metrics_path)
    finally:
        split.unpersist()
    return model, read_layer(mart.sparkSession, metrics_path, "model metrics")


def run_daily(spark: SparkSession, layout: Layout, base_history: DataFrame, landed_cast: DataFrame,
              as_of: dt.date, symbols=None, jdbc_url: str | None = None,
              forecast_table: str = jdbc.FORECAST_TABLE, mart_table: str = jdbc.MART_TABLE,
              **model_params) -> RunReport:
    """One daily run over the given symbols (default all). Raises on any empty or failed stage."""
    url = jdbc_url or layout.jdbc_url(spark)
    jdbc.forecast_table_init(spark, url, forecast_table)
    report = build_layers(spark, layout, base_history, restrict(landed_cast, symbols), symbols)
    mart = read_layer(spark, layout.mart, "monthly mart")
    jdbc.mart_jdbc_replace(mart, url, mart_table)
    model, report.metrics = train_and_save(mart, layout.model_of(symbols), **model_params)
    loaded = mdl.load(layout.model_of(symbols))
    features = feat.feature_matrix(mart)
    created_at = dt.datetime.now().replace(microsecond=0)
    forecasts_path = layout.sub(f"forecasts/run={created_at:%Y%m%dT%H%M%S}")
    audit = write_layer(price_forecast(mart, features, loaded, as_of, created_at), forecasts_path)
    if audit.rows == 0:
        raise ValueError("no symbol has a complete feature row to forecast")
    report.forecasts = read_layer(spark, forecasts_path, "forecasts")
    jdbc.forecast_append(report.forecasts, url, forecast_table)
    return report


def audit_frame(spark: SparkSession, report: RunReport) -> DataFrame:
    """The run's layer audits as a small table (one row per layer)."""
    rows = [
        (name, a.rows, a.null_dates, a.latest_date)
        for name, a in report.audits.items()
    ]
    return spark.createDataFrame(rows, "layer string, rows bigint, null_dates bigint, latest_date date")

