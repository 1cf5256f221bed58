"""Parsing of landed text into typed values, as JVM-side column expressions.

Landed quote files carry every field as text. The rules are strict so that junk never turns
into a plausible number or date:

* a timestamp is ``YYYY-MM-DD`` optionally followed by one space or ``T`` and ``HH:MM:SS``;
  anything else, and impossible calendar dates, give null;
* a number is a plain decimal literal: optional minus sign, digits, optional fraction,
  optional exponent. ``NaN``, ``1,024.50``, ``-``, ``n/a`` and other text give null;
* a symbol is trimmed of blanks and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Accepted timestamp text: date, optionally a space or T and a time of day.
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"

#: Accepted number text: optional minus, digits, optional fraction, optional exponent.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"

PRICE_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")
CHECKED_FIELDS = ("open", "high", "low", "close", "volume")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(c: Column | str) -> Column:
    """Ticker with surrounding blanks removed, upper-cased."""
    return F.upper(F.trim(_as_col(c)))


def parse_timestamp_text(c: Column | str) -> Column:
    """Naive timestamp from landed text, or null when the text is not an accepted form."""
    c = _as_col(c)
    # The cast alone would also take years without months, time zones and other forms.
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_number_text(c: Column | str) -> Column:
    """Double from a plain decimal literal, or null for any other text."""
    c = _as_col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN replaced by null, so NaN never passes a range check."""
    return F.nanvl(_as_col(c), F.lit(None).cast("double"))
