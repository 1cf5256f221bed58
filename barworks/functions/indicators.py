"""Per-bar indicator formulas as column expressions.

Prices are the close: the adjusted close is overwritten with the close before any indicator
is computed. Percentages (gap_pct, return_pct) are rounded half away from zero to 4 places and
the cumulative return to 6; Spark's ``round`` judges ties on the shortest decimal spelling of
the double, which is the intended rule. Divisions by zero, the log of zero and one-row
deviations give null and never raise, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def opening_gap(open_: Column, prev_close: Column) -> Column:
    """Open minus the previous bar's close, in price units."""
    return open_ - prev_close


def gap_percent(gap: Column, prev_close: Column) -> Column:
    """Opening gap as a percentage of the previous close, rounded to 4 places."""
    return F.round(F.try_divide(gap, prev_close) * 100, 4)


def daily_return(close: Column, prev_close: Column) -> Column:
    """Simple return against the previous close, in percent rounded to 4 places."""
    return F.round((F.try_divide(close, prev_close) - 1) * 100, 4)


def log_return(close: Column, prev_close: Column) -> Column:
    """Natural log of close over previous close; null unless both are positive."""
    return F.when((close > 0) & (prev_close > 0), F.ln(close / prev_close))


def cumulative_return(cum_log_return: Column) -> Column:
    """exp(summed log returns) - 1, as a fraction rounded to 6 places."""
    return F.round(F.exp(cum_log_return) - 1, 6)


def band(ma: Column, std: Column, width: float, sign: int) -> Column:
    """Bollinger band: mean plus or minus ``width`` sample deviations."""
    return ma + F.lit(sign * width) * std
