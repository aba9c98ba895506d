"""Wall-clock times without a time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(time: datetime | None) -> Column:
    """``time`` as a ``TIMESTAMP_NTZ`` literal, the same under any time zone of session and process."""
    return F.lit(None if time is None else time.isoformat(" ")).cast("timestamp_ntz")


def micros(time: Column | str) -> Column:
    """Microseconds of a ``TIMESTAMP_NTZ`` since 1970.

    Unlike ``timestamp_diff``, which takes both times for instants of the
    session's time zone, a difference of wall-clock times knows no daylight saving.
    """
    time = F.col(time) if isinstance(time, str) else time
    seconds = (time - wall_clock(datetime(1970, 1, 1))).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def from_micros(count: Column | str) -> Column:
    """The ``TIMESTAMP_NTZ`` so many microseconds after 1970 began."""
    return F.timestamp_add("MICROSECOND", count, wall_clock(datetime(1970, 1, 1)))
