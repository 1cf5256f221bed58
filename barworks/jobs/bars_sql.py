"""SQL (DuckDB dialect) stating what the bar jobs return, used by the tests.

Each constant is a complete query over views named after the input tables. The shared common
table expressions below spell out parsing, merging, per-date choice, validation, indicators and
the monthly rollup once; each query adds its final SELECT.

Rounding: Spark rounds a double half away from zero on its shortest decimal spelling, so the SQL
rounds the decimal spelling too (``round_dec4``/``round_dec6``), not the binary value.
"""

from __future__ import annotations

_NUM = r"'-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?'"
_TS = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?'"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUM}) THEN TRY_CAST({c} AS DOUBLE) END AS {c}"


def _round(expr: str, places: int) -> str:
    return (
        f"CAST(round(TRY_CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"
    )


def _nan(c: str) -> str:
    # Some stored NaNs fail DuckDB's isnan, so keep only finite or infinite values.
    return f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END AS {c}"


CAST_BARS_CTE = f"""
cast_bars AS (
  SELECT upper(trim(symbol)) AS symbol,
         CASE WHEN regexp_full_match(ts, {_TS})
              THEN CAST(try_strptime(replace(ts, 'T', ' ') || CASE WHEN length(ts) = 10 THEN ' 00:00:00' ELSE '' END,
                                     '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts,
         {_num('open')}, {_num('high')}, {_num('low')}, {_num('close')}, {_num('adj_close')}, {_num('volume')},
         batch_id, line_no, CAST(landed_at AS TIMESTAMP) AS landed_at
  FROM landed_bars)"""

ARRIVALS_CTE = f"""
arrivals AS (
  SELECT symbol, CAST(ts AS TIMESTAMP) AS ts, 0 AS side, CAST(NULL AS TIMESTAMP) AS landed_at,
         CAST(NULL AS BIGINT) AS batch_id, CAST(NULL AS BIGINT) AS line_no,
         {_nan('open')}, {_nan('high')}, {_nan('low')}, {_nan('close')}, {_nan('adj_close')}, {_nan('volume')}
  FROM bar_history WHERE ts IS NOT NULL
  UNION ALL
  SELECT symbol, ts, 1, landed_at, batch_id, line_no, open, high, low, close, adj_close, volume
  FROM cast_bars WHERE ts IS NOT NULL)"""

MERGED_CTE = """
merged AS (
  SELECT symbol, ts, open, high, low, close, adj_close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts
                                 ORDER BY side DESC, landed_at DESC, batch_id DESC, line_no DESC,
                                          open DESC, high DESC, low DESC, close DESC, adj_close DESC, volume DESC) AS rn
    FROM arrivals) WHERE rn = 1)"""

DAILY_CTE = """
daily AS (
  SELECT symbol, CAST(ts AS DATE) AS trade_date, ts, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts DESC) AS rn
    FROM merged) WHERE rn = 1)"""

KEPT_CTE = """
kept AS (
  SELECT symbol, trade_date, open, high, low, close, close AS adj_close, volume
  FROM daily
  WHERE open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND volume >= 0)"""

CORE_CTE = f"""
ind1 AS (
  SELECT *, lag(close) OVER w AS prev_close,
         sum(close * volume) OVER w20 / nullif(sum(volume) OVER w20, 0) AS vwap,
         avg(close) OVER w20 AS ma20,
         stddev_samp(close) OVER w20 AS std20
  FROM kept
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date),
         w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
ind2 AS (
  SELECT *, open - prev_close AS gap,
         {_round('(close / nullif(prev_close, 0) - 1) * 100', 4)} AS return_pct,
         CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS log_return,
         ma20 + 2 * std20 AS upper_band, ma20 - 2 * std20 AS lower_band
  FROM ind1),
ind3 AS (
  SELECT *, {_round('gap / nullif(prev_close, 0) * 100', 4)} AS gap_pct,
         sum(log_return) OVER (PARTITION BY symbol ORDER BY trade_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_log_return
  FROM ind2),
core AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume, prev_close, gap, return_pct,
         log_return, cum_log_return, {_round('exp(cum_log_return) - 1', 6)} AS cum_return,
         vwap, ma20, std20, upper_band, lower_band, gap_pct,
         CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
         CAST(day(trade_date) AS INTEGER) AS day, CAST(weekofyear(trade_date) AS INTEGER) AS week
  FROM ind3)"""

MART_CTE = """
mart AS (
  SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
         avg(open) AS avg_open, avg(adj_close) AS avg_adj_close, avg(vwap) AS avg_vwap,
         avg(ma20) AS avg_ma20, avg(std20) AS avg_std20, avg(return_pct) AS avg_return_pct,
         avg(gap_pct) AS avg_gap_pct, avg(cum_return) AS avg_cum_return,
         sum(volume) AS total_volume, max(upper_band) AS max_upper_band,
         min(lower_band) AS min_lower_band, max(trade_date) AS last_date
  FROM core GROUP BY 1, 2, 3)"""

MERGED_CTES = "WITH" + ",".join([CAST_BARS_CTE, ARRIVALS_CTE, MERGED_CTE])
CORE_CTES = "WITH" + ",".join([CAST_BARS_CTE, ARRIVALS_CTE, MERGED_CTE, DAILY_CTE, KEPT_CTE, CORE_CTE])
MART_CTES = CORE_CTES + "," + MART_CTE

CAST_BARS_SQL = "WITH" + CAST_BARS_CTE + "\nSELECT * FROM cast_bars"

VALID_BARS_SQL = (
    "WITH" + CAST_BARS_CTE + """
SELECT * FROM cast_bars
WHERE ts IS NOT NULL AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND volume >= 0"""
)

DEDUP_KEEP_LAST_SQL = (
    "WITH" + CAST_BARS_CTE + """
SELECT symbol, ts, open, high, low, close, adj_close, volume, batch_id, line_no, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY landed_at DESC, batch_id DESC, line_no DESC) AS rn
  FROM cast_bars WHERE ts IS NOT NULL) WHERE rn = 1"""
)

INGEST_BARS_SQL = """
SELECT upper(trim(symbol)) AS symbol, ts, open, high, low, close, adj_close, volume, batch_id, line_no,
       CAST(landed_at AS TIMESTAMP) AS landed_at
FROM landed_bars"""

UPSERT_HISTORY_SQL = MERGED_CTES + "\nSELECT * FROM merged"

HISTORY_AS_OF_SQL = UPSERT_HISTORY_SQL.replace(
    "FROM cast_bars WHERE ts IS NOT NULL)",
    "FROM cast_bars WHERE ts IS NOT NULL AND landed_at <= TIMESTAMP '2024-01-01 00:00:00')",
)

DEDUP_BY_DATE_SQL = MERGED_CTES + "," + DAILY_CTE + "\nSELECT * FROM daily"

CORE_LAYER_SQL = CORE_CTES + "\nSELECT * FROM core"


def _core_select(*cols: str) -> str:
    return CORE_CTES + f"\nSELECT symbol, trade_date, {', '.join(cols)} FROM core"


PREV_CLOSE_SQL = _core_select("close", "prev_close")
OPENING_GAP_SQL = _core_select("open", "prev_close", "gap")
GAP_PERCENT_SQL = _core_select("gap", "prev_close", "gap_pct")
DAILY_RETURN_SQL = _core_select("close", "prev_close", "return_pct")
LOG_RETURN_SQL = _core_select("close", "prev_close", "log_return")
CUM_LOG_RETURN_SQL = _core_select("log_return", "cum_log_return")
CUMULATIVE_RETURN_SQL = _core_select("cum_log_return", "cum_return")
ROLLING_VWAP_SQL = _core_select("close", "volume", "vwap")
MOVING_AVERAGE_SQL = _core_select("close", "ma20")
ROLLING_STDDEV_SQL = _core_select("close", "std20")
BOLLINGER_BANDS_SQL = _core_select("ma20", "std20", "upper_band", "lower_band")
CALENDAR_PARTS_SQL = _core_select("year", "month", "day", "week")


def _mart_select(*cols: str) -> str:
    return MART_CTES + f"\nSELECT symbol, year, month, {', '.join(cols)} FROM mart"


MONTHLY_MART_SQL = MART_CTES + "\nSELECT * FROM mart"
MONTHLY_AVERAGES_SQL = _mart_select(
    "avg_open", "avg_adj_close", "avg_vwap", "avg_ma20", "avg_std20", "avg_return_pct",
    "avg_gap_pct", "avg_cum_return",
)
MONTHLY_VOLUME_SQL = _mart_select("total_volume")
MONTHLY_BAND_RANGE_SQL = _mart_select("max_upper_band", "min_lower_band")
MONTHLY_LAST_DATE_SQL = _mart_select("last_date")

LAYER_AUDIT_SQL = MART_CTES + """
SELECT 'history' AS layer,
       (SELECT count(*) FROM bar_history) + (SELECT count(*) FROM cast_bars) AS rows_in,
       (SELECT count(*) FROM merged) AS rows_out,
       (SELECT count(*) FROM bar_history WHERE ts IS NULL) + (SELECT count(*) FROM cast_bars WHERE ts IS NULL) AS null_dates,
       (SELECT max(CAST(ts AS DATE)) FROM merged) AS latest_date
UNION ALL
SELECT 'core', (SELECT count(*) FROM merged), (SELECT count(*) FROM core),
       (SELECT count(*) FROM merged WHERE ts IS NULL), (SELECT max(trade_date) FROM core)
UNION ALL
SELECT 'business', (SELECT count(*) FROM core), (SELECT count(*) FROM core),
       (SELECT count(*) FROM core WHERE trade_date IS NULL), (SELECT max(trade_date) FROM core)
UNION ALL
SELECT 'mart', (SELECT count(*) FROM core), (SELECT count(*) FROM mart),
       (SELECT count(*) FROM core WHERE trade_date IS NULL), (SELECT max(last_date) FROM mart)"""

PARSE_DATES_SQL = "WITH" + CAST_BARS_CTE.replace(
    "SELECT upper(trim(symbol)) AS symbol,", "SELECT upper(trim(symbol)) AS symbol, ts AS ts_text,"
) + "\nSELECT batch_id, line_no, symbol, ts_text, ts FROM cast_bars"

DROP_NULL_DATES_SQL = "WITH" + CAST_BARS_CTE + "\nSELECT * FROM cast_bars WHERE ts IS NOT NULL"

ADJUSTED_CLOSE_SQL = MERGED_CTES + "," + DAILY_CTE + """
SELECT symbol, trade_date, open, high, low, close, close AS adj_close, volume FROM daily"""

COMPLETE_BARS_SQL = CORE_CTES + """
SELECT * FROM core
WHERE trade_date IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL"""

UNION_HISTORY_SQL = "WITH" + CAST_BARS_CTE + """
SELECT symbol, CAST(ts AS TIMESTAMP) AS ts, open, high, low, close, adj_close, volume FROM bar_history
UNION ALL
SELECT symbol, ts, open, high, low, close, adj_close, volume FROM cast_bars"""

SORT_HISTORY_SQL = UPSERT_HISTORY_SQL


def _release(number: int, cutoff: str | None) -> str:
    known = "" if cutoff is None else f" AND landed_at <= TIMESTAMP '{cutoff}'"
    ctes = MART_CTES.replace("FROM cast_bars WHERE ts IS NOT NULL)", f"FROM cast_bars WHERE ts IS NOT NULL{known})")
    at = "NULL" if cutoff is None else f"TIMESTAMP '{cutoff}'"
    return f"""SELECT CAST({number} AS INTEGER) AS release, layer, CAST({at} AS TIMESTAMP) AS cutoff, row_count, latest_date, {cutoff is None} AS is_current
FROM ({ctes}
SELECT 'history' AS layer, count(*) AS row_count, CAST(max(ts) AS DATE) AS latest_date FROM merged
UNION ALL SELECT 'core', count(*), max(trade_date) FROM core
UNION ALL SELECT 'mart', count(*), max(last_date) FROM mart)"""


PUBLISH_RELEASES_SQL = "\nUNION ALL\n".join(
    _release(n, c) for n, c in enumerate(("2024-01-01 00:00:00", "2025-01-01 00:00:00", "2026-01-01 00:00:00", None), 1))
