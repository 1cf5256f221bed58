"""Approximate reports checked against exact answers computed by brute force in DuckDB."""

import math

from barworks.jobs import reports
from barworks.jobs.bars_sql import CORE_CTES
from compare import duckdb_result


def test_return_quantiles_within_rank_error(spark, sf001):
    got = reports.approx_return_quantiles(spark, sf001).toPandas()
    exact = duckdb_result(
        sf001,
        CORE_CTES + """
        SELECT year, month, list(return_pct ORDER BY return_pct) AS r
        FROM core WHERE return_pct IS NOT NULL GROUP BY 1, 2""",
    )
    ranked = {(int(r.year), int(r.month)): list(r.r) for r in exact.itertuples()}
    assert len(got) == len(ranked)
    for row in got.itertuples():
        values = ranked[(row.year, row.month)]
        n = len(values)
        assert row.n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (row, q)
            assert min(abs(r - target) for r in ranks) <= tol, (row, q)
        assert row.p05 <= row.p50 <= row.p95


def test_daily_symbols_within_five_percent(spark, sf001):
    got = reports.approx_daily_symbols(spark, sf001).toPandas()
    exact = duckdb_result(
        sf001,
        """SELECT CAST(landed_at AS DATE) AS landing_day, count(*) AS lines,
                  count(DISTINCT upper(trim(symbol))) AS symbols
           FROM landed_bars GROUP BY 1""",
    )
    want = {str(r.landing_day)[:10]: (r.lines, r.symbols) for r in exact.itertuples()}
    assert len(got) == len(want)
    for row in got.itertuples():
        lines, symbols = want[str(row.landing_day)[:10]]
        assert row.lines == lines
        assert abs(row.approx_symbols - symbols) <= math.ceil(0.05 * symbols)
