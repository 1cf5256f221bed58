"""Expected results as SQL (DuckDB dialect) for the wide-download and topic jobs."""

from __future__ import annotations

from barworks.jobs.bars_sql import CORE_CTE, CORE_CTES, MART_CTE
from barworks.sources.wide import WATCH_LIST

_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")


def _clean(c: str) -> str:
    return f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END"


FLATTEN_CTE = "flat AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT batch_id, ts, downloaded_at, '{sym}' AS symbol, "
    + ", ".join(f"{_clean(f + '_' + root)} AS {f}" for f in _FIELDS)
    + " FROM wide_quotes"
    for root, sym in WATCH_LIST.items()
) + ")"

FLATTEN_QUOTES_SQL = "WITH " + FLATTEN_CTE + """
SELECT * FROM flat
WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL
   OR adj_close IS NOT NULL OR volume IS NOT NULL"""

WIDE_VS_LONG_RECONCILIATION_SQL = CORE_CTES + ",\n" + FLATTEN_CTE + """,
latest AS (
  SELECT symbol, trade_date, close AS wide_close FROM (
    SELECT *, CAST(ts AS DATE) AS trade_date,
           row_number() OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY downloaded_at DESC, batch_id DESC) AS rn
    FROM flat WHERE close IS NOT NULL) WHERE rn = 1)
SELECT l.symbol, l.trade_date, l.wide_close, c.close AS core_close,
       CASE WHEN c.close IS NULL THEN 'missing_in_core'
            WHEN abs(l.wide_close - c.close) <= 1e-9 * greatest(abs(l.wide_close), abs(c.close)) THEN 'match'
            ELSE 'mismatch' END AS status
FROM latest l LEFT JOIN core c ON c.symbol = l.symbol AND c.trade_date = l.trade_date"""

TOPIC_LATEST_BY_KEY_SQL = """
SELECT decode(key) AS key, partition, "offset", CAST(timestamp AS TIMESTAMP) AS timestamp,
       decode(value) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY key, partition ORDER BY "offset" DESC) AS rn
  FROM bar_topic WHERE key IS NOT NULL) WHERE rn = 1"""

# Topic decoding: bare NaN tokens are turned into null so the payload parses as JSON; keys are
# matched ignoring case; numbers must be JSON numbers and the symbol a JSON string.
_KEY = "list_filter(json_keys(j), lambda k: lower(k) = '{name}')[1]"


def _get(name: str) -> str:
    return f"""json_extract(j, '$."' || {_KEY.format(name=name)} || '"')"""


def _num(name: str) -> str:
    v = _get(name)
    return f"CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({v} AS DOUBLE) END"


DECODED_CTE = f"""
raw AS (
  SELECT partition, "offset", CAST(timestamp AS TIMESTAMP) AS timestamp,
         regexp_replace(decode(value), '(:\\s*)NaN(\\s*[,}}])', '\\1null\\2', 'g') AS txt
  FROM bar_topic),
parsed AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM raw),
fields AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN json_type({_get('symbol')}) = 'VARCHAR' THEN upper(trim(json_extract_string(j, '$."' || {_KEY.format(name='symbol')} || '"'))) END AS symbol,
         coalesce(json_extract_string(j, '$."' || {_KEY.format(name='trade_date')} || '"'),
                  json_extract_string(j, '$."' || {_KEY.format(name='date')} || '"')) AS date_text,
         {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
         {_num('close')} AS close, {_num('volume')} AS volume
  FROM parsed),
decoded AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN ok THEN symbol END AS symbol, CASE WHEN ok THEN trade_date END AS trade_date,
         CASE WHEN ok THEN open END AS open, CASE WHEN ok THEN high END AS high,
         CASE WHEN ok THEN low END AS low, CASE WHEN ok THEN close END AS close,
         CASE WHEN ok THEN volume END AS volume,
         CASE WHEN ok THEN 'ok' ELSE 'bad' END AS status
  FROM (
    SELECT *, CAST(try_strptime(substr(date_text, 1, 10), '%Y-%m-%d') AS DATE) AS trade_date,
           coalesce(symbol <> '' AND try_strptime(substr(date_text, 1, 10), '%Y-%m-%d') IS NOT NULL
                    AND regexp_full_match(substr(date_text, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false) AS ok
    FROM fields)),
topic_bars AS (
  SELECT symbol, trade_date, open, high, low, close, volume, partition, "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
    FROM decoded WHERE status = 'ok') WHERE rn = 1)"""

TOPIC_DECODE_SQL = "WITH" + DECODED_CTE + "\nSELECT * FROM decoded"

STREAM_TOPIC_BARS_SQL = "WITH" + DECODED_CTE + "\nSELECT * FROM topic_bars"

TOPIC_MONTHLY_MART_SQL = "WITH" + DECODED_CTE + """,
kept AS (
  SELECT symbol, trade_date, open, high, low, close, close AS adj_close, volume FROM topic_bars
  WHERE open >= 0 AND high >= 0 AND low >= 0 AND close >= 0 AND volume >= 0),""" + CORE_CTE + "," + MART_CTE + """
SELECT * FROM mart"""
