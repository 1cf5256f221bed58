"""Calendar rules: calendar parts of a date and the exchange's trading days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exchange holidays as (month, day): New Year's Day, Independence Day, Christmas Day.
HOLIDAYS = ((1, 1), (7, 4), (12, 25))


def calendar_parts(d: Column) -> list[Column]:
    """Calendar year, month, day of month and ISO-8601 week number of a date."""
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week"),
    ]


def is_trading_day(d: Column) -> Column:
    """Monday to Friday, except the fixed holidays."""
    weekday = F.dayofweek(d).between(2, 6)
    holiday = F.lit(False)
    for m, day in HOLIDAYS:
        holiday = holiday | ((F.month(d) == m) & (F.dayofmonth(d) == day))
    return weekday & ~holiday
