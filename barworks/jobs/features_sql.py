"""Expected results as SQL (DuckDB dialect) for the model-table jobs, built on the mart's SQL."""

from __future__ import annotations

from barworks.jobs.bars_sql import MART_CTES

_W = "(PARTITION BY symbol ORDER BY year, month)"
_LAGS = ", ".join(
    f"lag({c}, {k}) OVER {_W} AS {c}_lag{k}"
    for c in ("avg_adj_close", "avg_vwap", "avg_ma20")
    for k in (1, 2, 3)
)
_FEATURES = (
    "avg_return_pct, avg_gap_pct, avg_cum_return, total_volume, avg_std20, "
    "avg_adj_close_lag1, avg_adj_close_lag2, avg_adj_close_lag3, "
    "avg_vwap_lag1, avg_vwap_lag2, avg_vwap_lag3, avg_ma20_lag1, avg_ma20_lag2, avg_ma20_lag3"
)

FEATURE_CTES = MART_CTES + f""",
enriched AS (
  SELECT *, {_LAGS},
         avg_adj_close / nullif(lag(avg_adj_close) OVER {_W}, 0) - 1 AS target_return,
         lead(avg_adj_close) OVER {_W} / nullif(avg_adj_close, 0) - 1 AS target_return_next
  FROM mart),
features_checked AS (
  SELECT symbol, year, month, target_return, {_FEATURES}
  FROM enriched
  WHERE avg_open IS NOT NULL AND avg_adj_close IS NOT NULL AND avg_vwap IS NOT NULL
    AND avg_ma20 IS NOT NULL AND avg_std20 IS NOT NULL AND avg_return_pct IS NOT NULL
    AND avg_gap_pct IS NOT NULL AND avg_cum_return IS NOT NULL AND total_volume IS NOT NULL
    AND max_upper_band IS NOT NULL AND min_lower_band IS NOT NULL AND last_date IS NOT NULL
    AND avg_adj_close_lag1 IS NOT NULL AND avg_adj_close_lag2 IS NOT NULL AND avg_adj_close_lag3 IS NOT NULL
    AND avg_vwap_lag1 IS NOT NULL AND avg_vwap_lag2 IS NOT NULL AND avg_vwap_lag3 IS NOT NULL
    AND avg_ma20_lag1 IS NOT NULL AND avg_ma20_lag2 IS NOT NULL AND avg_ma20_lag3 IS NOT NULL
    AND target_return IS NOT NULL),
split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY year DESC, month DESC)
                      <= ceil(count(*) OVER (PARTITION BY symbol) * 0.2 - 1e-9)
                 THEN 'test' ELSE 'train' END AS split
  FROM features_checked)"""

LAG_FEATURES_SQL = MART_CTES + f"\nSELECT symbol, year, month, {_LAGS} FROM mart"

TARGET_RETURN_SQL = FEATURE_CTES + "\nSELECT symbol, year, month, target_return, target_return_next FROM enriched"

FEATURE_MATRIX_SQL = FEATURE_CTES + "\nSELECT * FROM features_checked"

ASSEMBLE_FEATURES_SQL = FEATURE_CTES + f"""
SELECT symbol, year, month, target_return AS label, [{_FEATURES}] AS features FROM features_checked"""

CHRONOLOGICAL_SPLIT_SQL = FEATURE_CTES + "\nSELECT symbol, year, month, split FROM split"

LATEST_FEATURES_SQL = FEATURE_CTES + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY year DESC, month DESC) AS rn FROM features_checked)
WHERE rn = 1"""

CURRENT_PRICE_SQL = MART_CTES + """
SELECT symbol, year, month, avg_adj_close AS current_price FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY year DESC, month DESC) AS rn FROM mart)
WHERE rn = 1"""

REGRESSION_METRICS_SQL = FEATURE_CTES + """,
scored AS (
  SELECT symbol, target_return AS y, avg_adj_close_lag1 / nullif(avg_adj_close_lag2, 0) - 1 AS p
  FROM split WHERE split = 'test'),
used AS (SELECT * FROM scored WHERE p IS NOT NULL),
scoped AS (
  SELECT 'ALL' AS scope, y, p FROM used
  UNION ALL
  SELECT symbol, y, p FROM used),
dev AS (SELECT scope, y, p, y - avg(y) OVER (PARTITION BY scope) AS d FROM scoped)
SELECT scope, count(*) AS n, avg((p - y) * (p - y)) AS mse, sqrt(avg((p - y) * (p - y))) AS rmse,
       avg(abs(p - y)) AS mae,
       1 - sum((p - y) * (p - y)) / nullif(sum(d * d), 0) AS r2
FROM dev GROUP BY scope"""
