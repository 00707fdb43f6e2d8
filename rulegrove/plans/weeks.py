"""The loading calendar: weekly batches starting Monday 2026-01-05.

Times carry no time zone, so differences are taken between wall-clock
timestamps (``timestamp_ntz``) and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day of loading week 1.
WEEK_ONE_START = "2026-01-05 00:00:00"
_DAY_MICROS = 86_400_000_000
_WEEK_MICROS = 7 * _DAY_MICROS


def _ntz(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("timestamp_ntz")


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", _ntz(start), _ntz(end))


def loading_week(ts: str | Column) -> Column:
    """``floor((ts - start) / 7 days) + 1``; times before the span give 0 or less."""
    start = F.lit(WEEK_ONE_START).cast("timestamp_ntz")
    return (F.floor(micros_between(start, ts) / F.lit(_WEEK_MICROS)) + 1).cast("int")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    return F.floor(micros_between(start, end) / F.lit(_DAY_MICROS)).cast("bigint")
