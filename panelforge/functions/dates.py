"""Date parsing and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored history date: yyyy-MM-dd, optionally followed by a midnight time of day.
HISTORY_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$"


def parse_history_date(col: str | Column = "DT") -> Column:
    """The date of a history text, or null when the text is not a real yyyy-MM-dd date.

    Empty strings, ``nan``, ``NaT``, compact forms such as ``20250107`` and impossible dates
    such as ``2025-02-30`` all give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(HISTORY_DATE_PATTERN),
                  F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def batch_slot_start(col: str | Column = "BATCH_ID") -> Column:
    """The start of a delivery slot: ``BATCH_ID`` read as yyyyMMddHHmm, without a time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_timestamp_ntz(c.cast("string"), F.lit("yyyyMMddHHmm"))


def week_start(col: str | Column = "DT") -> Column:
    """The Monday of the week that contains the date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")
