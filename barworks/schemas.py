"""Declared schemas of the inputs and layers, and the column orders each layer publishes."""

from __future__ import annotations

from pyspark.sql import types as T

#: Landed quote lines: every field as text, plus the file they came in and their line.
LANDED_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("adj_close", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

#: Stored history of merged bars, one row per (symbol, ts).
BAR_HISTORY = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

#: Records of the bar message topic.
BAR_TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

#: The forecast table.
FORECAST_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("predicted_return", T.DoubleType()),
        T.StructField("predicted_price", T.DoubleType()),
        T.StructField("forecast_month", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

CAST_BAR_COLUMNS = [
    "symbol", "ts", "open", "high", "low", "close", "adj_close", "volume",
    "batch_id", "line_no", "landed_at",
]

HISTORY_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "adj_close", "volume"]

#: Columns of the core and business layers, in published order.
CORE_COLUMNS = [
    "symbol", "trade_date", "open", "high", "low", "close", "adj_close", "volume",
    "prev_close", "gap", "return_pct", "log_return", "cum_log_return", "cum_return",
    "vwap", "ma20", "std20", "upper_band", "lower_band", "gap_pct",
    "year", "month", "day", "week",
]

#: Measures the monthly rollup needs from the business layer.
MART_INPUTS = [
    "open", "adj_close", "vwap", "ma20", "std20", "return_pct", "gap_pct", "cum_return",
    "volume", "upper_band", "lower_band",
]

#: Columns of the monthly mart, in published order (the 14 measures follow the keys).
MART_COLUMNS = [
    "symbol", "year", "month", "avg_open", "avg_adj_close", "avg_vwap", "avg_ma20", "avg_std20",
    "avg_return_pct", "avg_gap_pct", "avg_cum_return", "total_volume", "max_upper_band",
    "min_lower_band", "last_date",
]

#: The model's 14 inputs, in the order the model sees them.
FEATURE_COLUMNS = [
    "avg_return_pct", "avg_gap_pct", "avg_cum_return", "total_volume", "avg_std20",
    "avg_adj_close_lag1", "avg_adj_close_lag2", "avg_adj_close_lag3",
    "avg_vwap_lag1", "avg_vwap_lag2", "avg_vwap_lag3",
    "avg_ma20_lag1", "avg_ma20_lag2", "avg_ma20_lag3",
]

LABEL_COLUMN = "target_return"
