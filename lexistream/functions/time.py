"""Time helpers that never depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Candidate histogram intervals, in milliseconds, for an automatic interval.
AUTO_INTERVALS_MS = (
    60_000,
    300_000,
    900_000,
    3_600_000,
    10_800_000,
    43_200_000,
    86_400_000,
    604_800_000,
)


def event_time(ts_ms: Column) -> Column:
    """Epoch milliseconds to a timestamp instant (NULL stays NULL)."""
    return F.timestamp_millis(ts_ms)


def utc_day_of_millis(ts_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ts_ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MS_PER_DAY * 1000)).cast("int"))


def millis_of_timestamp(ts: Column) -> Column:
    """Timestamp to epoch milliseconds, floored."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("long")


def to_epoch_ms(as_of: str | datetime) -> int:
    """An ISO time (UTC when no zone is given) to epoch milliseconds."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return int(as_of.timestamp() * 1000)


def auto_interval_ms(range_ms: int, max_buckets: int = 200) -> int:
    """Smallest candidate interval that splits the range into at most ``max_buckets``."""
    for step in AUTO_INTERVALS_MS:
        if step * max_buckets >= range_ms:
            return step
    return AUTO_INTERVALS_MS[-1]
