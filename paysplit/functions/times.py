"""Time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: dt.datetime | None) -> Column:
    """A zone-less timestamp literal, the same whatever the session or process time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_between(earlier: Column, later: Column) -> Column:
    """Microseconds from ``earlier`` to ``later``, computed on wall-clock values (no zone, no DST)."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def minute_or_default(col: Column, default: dt.datetime) -> Column:
    """Truncate to the minute; NULL becomes ``default``.

    Seconds are taken off the wall-clock value: ``date_trunc`` would pass through the session's time zone and move
    times that its clock changes skip.
    """
    time = F.coalesce(col, ts(default))
    return time - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), time))


def month_start(col: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(col), "month")


def whole_days(later: Column, earlier: Column) -> Column:
    """Whole days between two timestamps, rounded down."""
    return F.floor(micros_between(earlier, later) / F.lit(86_400_000_000)).cast("int")


def within(col: Column, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """Inclusive range test; a ``None`` bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ts(start))
    if end is not None:
        cond = cond & (col <= ts(end))
    return cond
