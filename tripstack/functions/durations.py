"""Elapsed time between two zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed(start: Column | str, end: Column | str) -> Column:
    """``end - start`` as ``interval day to second``.

    On ``timestamp_ntz`` columns the difference is wall-clock time, exact to the microsecond;
    negative results are kept, and it is null when either end is null.
    """
    column = lambda c: F.col(c) if isinstance(c, str) else c
    return column(end) - column(start)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """``end - start`` of zone-less timestamps in seconds, whatever the session's time zone."""
    part = lambda unit: F.extract(F.lit(unit), elapsed(start, end)).cast("double")
    return part("DAY") * 86_400 + part("HOUR") * 3_600 + part("MINUTE") * 60 + part("SECOND")
