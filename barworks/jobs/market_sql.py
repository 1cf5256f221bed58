"""Expected results as SQL (DuckDB dialect) for the jobs across symbols, sources and publication dates."""

from __future__ import annotations

from barworks import schemas
from barworks.jobs.bars_sql import ARRIVALS_CTE, CAST_BARS_CTE, CORE_CTES, MART_CTES, _round
from barworks.jobs.messages_sql import DECODED_CTE, FLATTEN_CTE

MARKET_CTE = """
days AS (
  SELECT trade_date, count(*) AS symbols, count(*) FILTER (close > prev_close) AS advancers,
         count(*) FILTER (close < prev_close) AS decliners, count(*) FILTER (close = prev_close) AS unchanged,
         sum(close * volume) AS traded_value, avg(log_return) AS mean_log_return
  FROM core GROUP BY trade_date),
market AS (
  SELECT *, 100 * exp(coalesce(sum(mean_log_return) OVER (ORDER BY trade_date), 0)) AS index_level FROM days)"""

DAILY_MARKET_SUMMARY_SQL = CORE_CTES + "," + MARKET_CTE + "\nSELECT * FROM market"

SYMBOL_RISK_PROFILE_SQL = CORE_CTES + "," + MARKET_CTE + """,
returns AS (
  SELECT symbol, count(log_return) AS returns, stddev_samp(log_return) AS volatility,
         CASE WHEN count(log_return) > 1 AND var_samp(mean_log_return) FILTER (log_return IS NOT NULL) > 0
              THEN covar_samp(log_return, mean_log_return) / var_samp(mean_log_return) FILTER (log_return IS NOT NULL) END AS beta
  FROM core JOIN market USING (trade_date) GROUP BY symbol),
falls AS (
  SELECT symbol, trade_date, close, max(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM core WHERE close > 0),
troughs AS (
  SELECT *, 1 - close / peak AS fall FROM falls
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY 1 - close / peak DESC, trade_date) = 1)
SELECT r.symbol, returns, volatility, beta, t.fall AS max_drawdown,
       CASE WHEN t.fall > 0 THEN (SELECT min(trade_date) FROM core c WHERE c.symbol = t.symbol AND c.close = t.peak) END AS peak_date,
       CASE WHEN t.fall > 0 THEN t.trade_date END AS trough_date,
       CASE WHEN t.fall > 0 THEN (SELECT min(trade_date) FROM core c WHERE c.symbol = t.symbol AND c.close >= t.peak
                                  AND c.trade_date > t.trade_date) END AS recovered_date
FROM returns r LEFT JOIN troughs t ON t.symbol = r.symbol"""

MART_RESTATEMENTS_SQL = f"""
WITH new AS ({MART_CTES} SELECT * FROM mart), old AS ({MART_CTES.replace(
    "FROM cast_bars WHERE ts IS NOT NULL", "FROM cast_bars WHERE ts IS NOT NULL AND landed_at <= TIMESTAMP '2024-01-01 00:00:00'")} SELECT * FROM mart),
compared AS (
  SELECT coalesce(n.symbol, o.symbol) AS symbol, coalesce(n.year, o.year) AS year, coalesce(n.month, o.month) AS month,
         o.symbol IS NULL AS added, n.symbol IS NULL AS removed,
         list_filter([{', '.join(
    f"CASE WHEN o.{c} IS DISTINCT FROM n.{c}" + ("" if c == "last_date" else
    f" AND coalesce(abs(n.{c} - o.{c}) > 1e-9 * greatest(1, abs(o.{c}), abs(n.{c})), true)") + f" THEN '{c}' END"
    for c in schemas.MART_COLUMNS if c not in ("symbol", "year", "month"))}], lambda c: c IS NOT NULL) AS differing,
         o.avg_adj_close AS old_avg_adj_close, n.avg_adj_close AS new_avg_adj_close,
         o.total_volume AS old_total_volume, n.total_volume AS new_total_volume
  FROM new n FULL JOIN old o ON n.symbol = o.symbol AND n.year = o.year AND n.month = o.month)
SELECT * EXCLUDE (added, removed, differing),
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS status,
       CASE WHEN added OR removed THEN [] ELSE differing END AS changed_columns
FROM compared WHERE year < 2024 AND len(differing) > 0"""

CONSOLIDATED_HISTORY_SQL = CORE_CTES + "," + DECODED_CTE + "," + FLATTEN_CTE + """,
downloads AS (
  SELECT *, CAST(ts AS DATE) AS trade_date FROM flat
  WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL OR adj_close IS NOT NULL OR volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY downloaded_at DESC, batch_id DESC, ts DESC) = 1),
offers AS (
  SELECT 1 AS rank, 'files' AS source, symbol, trade_date, open, high, low, close, volume FROM core
  UNION ALL SELECT 2, 'topic', symbol, trade_date, open, high, low, close, volume FROM topic_bars
  UNION ALL SELECT 3, 'download', symbol, trade_date, open, high, low, close, volume FROM downloads),
valid AS (
  SELECT *, count(*) OVER w AS n, first_value(close) OVER (w ORDER BY rank) AS chosen FROM offers
  WHERE open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND volume >= 0
  WINDOW w AS (PARTITION BY symbol, trade_date))
SELECT symbol, trade_date, arg_min(open, rank) AS open, arg_min(high, rank) AS high, arg_min(low, rank) AS low,
       arg_min(close, rank) AS close, arg_min(volume, rank) AS volume, arg_min(source, rank) AS source,
       CAST(any_value(n) AS INTEGER) AS offers, bool_and(abs(close - chosen) <= 1e-9 * greatest(close, chosen)) AS agree
FROM valid GROUP BY symbol, trade_date"""

STREAM_BAND_ALERTS_SQL = CORE_CTES + "," + DECODED_CTE + """
SELECT * FROM (
  SELECT m.symbol, m.trade_date, m.close,
         CASE WHEN m.close > c.upper_band THEN 'above' WHEN m.close < c.lower_band THEN 'below' END AS side,
         c.trade_date AS reference_date, c.upper_band, c.lower_band
  FROM (SELECT DISTINCT symbol, trade_date, close FROM decoded WHERE status = 'ok' AND close IS NOT NULL) m
  ASOF JOIN core c ON m.symbol = c.symbol AND m.trade_date > c.trade_date) WHERE side IS NOT NULL"""

PRICE_CANDLES_SQL = CORE_CTES + f""",
periods AS (
  SELECT c.*, period, CAST(date_trunc(period, trade_date) AS DATE) AS period_start
  FROM core c CROSS JOIN (SELECT unnest(['week', 'month', 'quarter', 'year']) AS period)),
candles AS (
  SELECT symbol, period, period_start, arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, trade_date) AS close, sum(volume) AS volume, count(*) AS bars
  FROM periods GROUP BY ALL),
followed AS (SELECT *, lag(close) OVER (PARTITION BY symbol, period ORDER BY period_start) AS before FROM candles)
SELECT * EXCLUDE (before), {_round('(close / nullif(before, 0) - 1) * 100', 4)} AS return_pct FROM followed"""

BAR_VERSIONS_SQL = "WITH" + CAST_BARS_CTE + "," + ARRIVALS_CTE + """,
landings AS (
  SELECT *, [open, high, low, close, adj_close, volume] AS v FROM arrivals
  QUALIFY row_number() OVER (PARTITION BY symbol, ts, side, landed_at ORDER BY batch_id DESC, line_no DESC) = 1),
changed AS (
  SELECT * FROM landings WINDOW w AS (PARTITION BY symbol, ts ORDER BY side, landed_at)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w)
SELECT symbol, ts, CAST(row_number() OVER w AS INTEGER) AS version, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to,
       open, high, low, close, adj_close, volume
FROM changed WINDOW w AS (PARTITION BY symbol, ts ORDER BY side, landed_at)"""

CORRELATED_SYMBOLS_SQL = CORE_CTES + """,
pairs AS (
  SELECT a.symbol, b.symbol AS peer, count(*) AS common_days, round(corr(a.log_return, b.log_return), 9) AS correlation
  FROM core a JOIN core b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
  WHERE a.log_return IS NOT NULL AND b.log_return IS NOT NULL
  GROUP BY a.symbol, b.symbol
  HAVING count(*) >= 60 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return))
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INTEGER) AS rank,
       peer, common_days, correlation
FROM pairs QUALIFY rank <= 5"""
