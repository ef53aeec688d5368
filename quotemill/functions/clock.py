"""Time arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

Arrival times are in UTC; bar times are in exchange local time.
"""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60

# Exchange time zone and regular trading hours (09:30 to 16:00), in minutes after midnight.
EXCHANGE_ZONE = "America/New_York"
SESSION_OPEN = 9 * 60 + 30
SESSION_CLOSE = 16 * 60

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` would tie the value to a time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def minute_interval(minutes: int | Column) -> Column:
    return F.expr("INTERVAL 1 MINUTE") * minutes


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def to_exchange_time(utc_time: Column) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(EXCHANGE_ZONE), utc_time)


def to_utc(exchange_time: Column) -> Column:
    """Convert exchange local time to UTC. Times in a DST gap or overlap use the earlier offset."""
    return F.convert_timezone(F.lit(EXCHANGE_ZONE), F.lit("UTC"), exchange_time)


def to_instant(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_seconds(seconds_between(timestamp_ntz_lit(EPOCH), utc_time))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_ntz_lit(EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(
        instant
    )


def delay_seconds() -> Column:
    """Return the latency from bar time ``ts`` to ``landed_at``; negative for future-dated bars."""
    return seconds_between(to_utc(F.col("ts")), F.col("landed_at"))


def date_of(column: str) -> Column:
    return F.col(column).cast("date")


def minute_of_day(time: Column) -> Column:
    return F.hour(time) * 60 + F.minute(time)


def epoch_minute(time: Column) -> Column:
    """Return whole minutes since the epoch, without time zone conversion."""
    return F.unix_date(time.cast("date")).cast(
        "bigint"
    ) * MINUTES_PER_DAY + minute_of_day(time)


def in_session(exchange_time: Column) -> Column:
    """Return whether the time is within regular trading hours; holidays are not considered."""
    is_weekday = F.weekday(exchange_time.cast("date")) < 5
    return is_weekday & minute_of_day(exchange_time).between(
        SESSION_OPEN, SESSION_CLOSE - 1
    )


def folder_stamp(time: Column) -> Column:
    """Format as ``yyyy-MM-dd_HH-mm-ss``; ``date_format`` would depend on the session time zone."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " :", "_-")


def hour_partition(column: str) -> Column:
    """Return the hourly partition value, formatted as ``yyyy-MM-dd_HH``."""
    return F.substring(folder_stamp(F.col(column)), 1, 13)


def iter_hour_partitions(start: datetime, end: datetime) -> Iterator[str]:
    """Yield every ``hour_partition`` value from ``start`` to ``end``, inclusive."""
    hour = start.replace(minute=0, second=0, microsecond=0)
    while hour <= end:
        yield hour.isoformat("_", "hours")
        hour += timedelta(hours=1)
