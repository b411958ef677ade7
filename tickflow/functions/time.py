"""Zone-less time arithmetic on ``timestamp_ntz`` columns.

Frames and buckets are computed on microseconds since the epoch, so results
never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

EPOCH_TEXT = "1970-01-01 00:00:00"


def micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), ts)


def truncate_micros(ts: Column, step_us: int) -> Column:
    """``ts`` rounded down to a multiple of ``step_us`` microseconds, still zone-less."""
    return F.timestamp_add("MICROSECOND", -F.pmod(micros(ts), F.lit(step_us)), ts)
