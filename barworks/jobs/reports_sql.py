"""Expected results as SQL (DuckDB dialect) for the reporting jobs."""

from __future__ import annotations

from barworks.jobs.bars_sql import CAST_BARS_CTE, CORE_CTES, MART_CTES
from barworks.jobs.features_sql import FEATURE_CTES

_CAST = "WITH" + CAST_BARS_CTE

OUTCOME_CTE = """
judged AS (
  SELECT *, CASE WHEN ts IS NULL THEN 'bad_date'
                 WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'bad_number'
                 WHEN open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0 THEN 'negative'
                 ELSE 'accepted' END AS outcome
  FROM cast_bars),
accepted AS (
  SELECT * EXCLUDE (rn, outcome) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, line_no) AS rn FROM judged WHERE outcome = 'accepted')
  WHERE rn = 1)"""

LANDING_QUALITY_REPORT_SQL = _CAST + "," + OUTCOME_CTE + """,
per_symbol AS (SELECT batch_id, symbol, count(*) AS n FROM judged GROUP BY 1, 2),
main_symbol AS (
  SELECT batch_id, symbol FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, symbol) AS rn FROM per_symbol)
  WHERE rn = 1)
SELECT j.batch_id, m.symbol, min(j.landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE outcome = 'bad_number') AS bad_number,
       count(*) FILTER (WHERE outcome = 'negative') AS negative,
       count(*) FILTER (WHERE outcome = 'accepted') AS accepted
FROM judged j JOIN main_symbol m USING (batch_id)
GROUP BY j.batch_id, m.symbol"""

QUARANTINE_BAD_BARS_SQL = _CAST + "," + OUTCOME_CTE + """
SELECT DISTINCT j.batch_id, j.line_no, CAST(l.landed_at AS TIMESTAMP) AS landed_at, l.symbol, l.ts, l.open, l.high,
       l.low, l.close, l.volume, j.outcome AS reason
FROM (SELECT DISTINCT batch_id, line_no, outcome FROM judged WHERE outcome <> 'accepted') j
JOIN (SELECT DISTINCT batch_id, line_no, landed_at, symbol, ts, open, high, low, close, volume FROM landed_bars) l
  USING (batch_id, line_no)"""

LATE_BAR_REPORT_SQL = _CAST + """
SELECT symbol, CAST(ts AS DATE) AS trade_date, min(landed_at) AS first_landed_at,
       CAST(date_diff('day', CAST(ts AS DATE), CAST(min(landed_at) AS DATE)) AS INTEGER) AS lag_days,
       count(DISTINCT (batch_id, line_no)) AS deliveries
FROM cast_bars WHERE ts IS NOT NULL
GROUP BY 1, 2
HAVING date_diff('day', CAST(ts AS DATE), CAST(min(landed_at) AS DATE)) > 3"""

BAR_CORRECTIONS_SQL = _CAST + "," + OUTCOME_CTE + """,
ordered AS (
  SELECT *, lag(open) OVER w AS p_open, lag(high) OVER w AS p_high, lag(low) OVER w AS p_low,
         lag(close) OVER w AS p_close, lag(volume) OVER w AS p_volume, lag(line_no) OVER w AS p_line
  FROM accepted WINDOW w AS (PARTITION BY symbol, ts ORDER BY landed_at, batch_id, line_no))
SELECT batch_id, line_no, symbol, ts, landed_at, p_close AS prev_close, close AS new_close,
       p_volume AS prev_volume, volume AS new_volume
FROM ordered
WHERE p_line IS NOT NULL
  AND (open IS DISTINCT FROM p_open OR high IS DISTINCT FROM p_high OR low IS DISTINCT FROM p_low
       OR close IS DISTINCT FROM p_close OR volume IS DISTINCT FROM p_volume)"""

DUPLICATE_FILE_REPORT_SQL = """
SELECT batch_id, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines,
       count(*) - count(DISTINCT line_no) AS extra
FROM landed_bars GROUP BY batch_id HAVING count(*) > count(DISTINCT line_no)"""

OHLC_CONSISTENCY_REPORT_SQL = _CAST + "," + OUTCOME_CTE + """
SELECT * FROM (
  SELECT batch_id, line_no, symbol, ts, open, high, low, close,
         CASE WHEN high < low THEN 'high_below_low'
              WHEN open < low OR open > high THEN 'open_outside'
              WHEN close < low OR close > high THEN 'close_outside' END AS violation
  FROM accepted) WHERE violation IS NOT NULL"""

# Brute force: enumerate every calendar day between consecutive bars and count trading days.
HISTORY_COVERAGE_GAPS_SQL = CORE_CTES + """,
pairs AS (
  SELECT symbol, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS d1, trade_date AS d2 FROM core),
days AS (
  SELECT symbol, d1, CAST(g.day AS DATE) AS day
  FROM pairs, LATERAL (SELECT unnest(generate_series(d1 + INTERVAL 1 DAY, d2 - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day) g
  WHERE d1 IS NOT NULL AND d2 - d1 >= 2),
trading AS (
  SELECT * FROM days
  WHERE isodow(day) <= 5
    AND NOT ((month(day) = 1 AND day(day) = 1) OR (month(day) = 7 AND day(day) = 4) OR (month(day) = 12 AND day(day) = 25)))
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS missing_days
FROM trading GROUP BY symbol, d1"""

LATEST_BAR_SNAPSHOT_SQL = CORE_CTES + """
SELECT symbol, trade_date, close, volume, return_pct, ma20, upper_band, lower_band FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn FROM core) WHERE rn = 1"""

STALE_SYMBOLS_SQL = CORE_CTES + """
SELECT symbol, max(trade_date) AS last_trade_date,
       CAST(date_diff('day', max(trade_date), DATE '2027-01-08') AS INTEGER) AS age_days
FROM core GROUP BY symbol HAVING date_diff('day', max(trade_date), DATE '2027-01-08') > 7"""

BAND_BREAKOUTS_SQL = CORE_CTES + """
SELECT symbol, trade_date, close, ma20, upper_band, lower_band,
       CASE WHEN close > upper_band THEN 'above' ELSE 'below' END AS side
FROM core
WHERE upper_band IS NOT NULL AND lower_band IS NOT NULL AND (close > upper_band OR close < lower_band)"""

MONTHLY_VOLUME_LEADERS_SQL = MART_CTES + """
SELECT year, month, CAST(rank AS INTEGER) AS rank, symbol, total_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total_volume DESC, symbol) AS rank FROM mart)
WHERE rank <= 10"""

LARGEST_OPENING_GAPS_SQL = CORE_CTES + """
SELECT year, month, CAST(rank AS INTEGER) AS rank, symbol, trade_date, gap_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY abs(gap_pct) DESC, symbol, trade_date) AS rank
  FROM core WHERE gap_pct IS NOT NULL)
WHERE rank <= 10"""

SYMBOL_COVERAGE_SUMMARY_SQL = FEATURE_CTES + """
SELECT c.symbol, c.first_date, c.last_date, c.bars, coalesce(m.months, 0) AS months,
       coalesce(f.feature_rows, 0) AS feature_rows
FROM (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bars
      FROM core GROUP BY symbol) c
LEFT JOIN (SELECT symbol, count(*) AS months FROM mart GROUP BY symbol) m USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS feature_rows FROM features_checked GROUP BY symbol) f USING (symbol)"""

FORECAST_LOG_LATEST_SQL = """
SELECT symbol, forecast_month, id, current_price, predicted_return, predicted_price,
       CAST(created_at AS TIMESTAMP) AS created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, forecast_month ORDER BY created_at DESC, id DESC) AS rn
  FROM forecast_log) WHERE rn = 1"""

FORECAST_CHANGE_PCT_SQL = """
SELECT id, symbol, current_price * (1 + predicted_return) AS price_check,
       (predicted_price - current_price) / nullif(current_price, 0) * 100 AS change_pct,
       CAST(date_trunc('month', created_at) AS DATE) AS run_month
FROM forecast_log"""

FORECAST_BACKTEST_SQL = MART_CTES + """,
latest AS (""" + FORECAST_LOG_LATEST_SQL + """)
SELECT m.symbol, l.forecast_month, l.predicted_price, m.avg_adj_close AS realized_price,
       l.predicted_price - m.avg_adj_close AS error,
       abs(l.predicted_price - m.avg_adj_close) / nullif(m.avg_adj_close, 0) * 100 AS abs_pct_error
FROM latest l JOIN mart m
  ON m.symbol = upper(trim(l.symbol)) AND m.year = year(l.forecast_month) AND m.month = month(l.forecast_month)
WHERE l.predicted_price IS NOT NULL"""
