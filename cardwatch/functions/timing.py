"""Time arithmetic on zone-less timestamps, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def epoch_micros(column: str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a timestamp_ntz column (no zone shift)."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")


def hour_bucket(column: str) -> Column:
    """Whole hours since the epoch; buckets never straddle midnight."""
    return F.floor(epoch_micros(column) / F.lit(MICROS_PER_HOUR))


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp_ntz literal built from its text, so no time zone applies."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(c) -> Column:
    """Midnight of a date as timestamp_ntz."""
    return (F.col(c) if isinstance(c, str) else c).cast("timestamp_ntz")
