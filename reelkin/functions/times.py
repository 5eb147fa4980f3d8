"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.functions.sets import div

MICROS_PER_HOUR = 3_600_000_000


def time_bucket(timestamp: Column | str, hours: int) -> Column:
    """Return the index of the ``hours``-long tumbling window containing the timestamp, counted from the epoch."""
    micros = F.unix_micros(timestamp)
    bucket_micros = hours * MICROS_PER_HOUR
    return div(micros - F.pmod(micros, bucket_micros), bucket_micros)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, 24).cast("int"))


def is_within_hours(start: Column | str, end: Column | str, hours: int) -> Column:
    """Check whether ``end`` is at most ``hours`` hours after ``start``."""
    return F.unix_micros(end) - F.unix_micros(start) <= hours * MICROS_PER_HOUR
