"""Date and time helpers for zone-less (local clinic time) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def to_day(ts: Column | str) -> Column:
    return _c(ts).cast("date")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_c(d).cast("date"), "month")


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Number of whole-minute boundaries crossed from start to end.

    10:00:59 -> 10:01:01 crosses one boundary.  Both sides are truncated to the
    minute first; the session clock is UTC so truncation is exact.
    """
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", _c(start)), F.date_trunc("minute", _c(end)))
