"""Timestamp arithmetic that is independent of the session time zone.

Spark's built-in ``date_trunc`` and ``unix_micros`` first convert a ``timestamp_ntz`` to the
session time zone, which shifts timestamps that fall in a daylight saving time gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def duration_micros(duration: Column) -> Column:
    """Convert a day-time interval to microseconds."""
    return (duration.cast("decimal(20,6)") * 1_000_000).cast("long")


def epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return duration_micros(timestamp_ntz - F.expr(_EPOCH))


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the type that watermarks require."""
    return F.timestamp_micros(epoch_micros(timestamp_ntz))


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))


def hour_start(timestamp_ntz: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = timestamp_ntz.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(timestamp_ntz))
