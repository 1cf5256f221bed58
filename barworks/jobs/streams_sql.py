"""Expected results as SQL (DuckDB dialect) for the streaming jobs: what each returns once every file is in."""

from __future__ import annotations

from barworks.jobs.bars_sql import CAST_BARS_CTE, MONTHLY_MART_SQL
from barworks.jobs.messages_sql import STREAM_TOPIC_BARS_SQL
from barworks.jobs.reports_sql import OUTCOME_CTE

INCREMENTAL_REFRESH_SQL = MONTHLY_MART_SQL

STREAM_TOPIC_BARS_SQL = STREAM_TOPIC_BARS_SQL

STREAM_LANDING_MONITOR_SQL = "WITH" + CAST_BARS_CTE + "," + OUTCOME_CTE + """
SELECT CAST(landed_at AS DATE) AS landing_day, count(DISTINCT batch_id) AS files, count(*) AS lines,
       count(*) FILTER (WHERE outcome <> 'accepted') AS rejected, count(DISTINCT symbol) AS symbols
FROM judged GROUP BY 1"""

STREAM_LATEST_BAR_SQL = "WITH" + CAST_BARS_CTE + "," + OUTCOME_CTE + """
SELECT symbol, ts, close, volume, batch_id, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, landed_at DESC, batch_id DESC, line_no DESC) AS rn
  FROM accepted) WHERE rn = 1"""
