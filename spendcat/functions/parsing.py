"""Typed views of the archive's text fields.

The archive arrives as text. Amounts and dates are parsed with ``try_``
functions so one malformed value becomes null instead of failing a task
under ANSI mode; every other column keeps its exact text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
DECIMAL = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def parse_amount(col: Column | str) -> Column:
    """Amount text as a double; empty or non-numeric text gives null.

    A cast alone would also read ``NaN``, ``inf``, ``12d`` and ``0x1p3``, and
    turn a number too large for a double into infinity.
    """
    text = F.col(col) if isinstance(col, str) else col
    amount = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return F.when(F.abs(amount) < float("inf"), amount)


def parse_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; any other text, or an impossible date, gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, DATE_FORMAT)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
