"""Timestamp arithmetic that is independent of the session time zone.

Instants are TIMESTAMP columns. A *wall time* is a local date and time, stored in a
TIMESTAMP as if it were UTC.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorline.functions.text import full_match

MICROS = 1_000_000
MINUTE = 60
TEN_MINUTES = 600
HOUR = 3_600
DAY = 86_400

# yyyy-MM-dd HH:mm:ss
WALL_TIME = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are rejected, as they depend on the host zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return F.lit(dt.isoformat()).cast("timestamp")


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to the timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(ts) / period_seconds)


def period_start(ts: Column | str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its UTC-aligned period."""
    return F.timestamp_seconds(period_index(ts, period_seconds) * period_seconds)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(ts), "month")


def parse_wall_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a wall time; return null otherwise."""
    since_epoch = text.try_cast("timestamp_ntz") - _epoch_ntz()
    return F.when(
        full_match(text, WALL_TIME), F.timestamp_seconds(since_epoch.cast("bigint"))
    )


def format_wall_time(wall_time: Column) -> Column:
    """Format a wall time as ``yyyy-MM-dd HH:mm:ss``, truncated to seconds."""
    return F.timestamp_add("SECOND", F.unix_seconds(wall_time), _epoch_ntz()).cast(
        "string"
    )


def to_wall_time(ts: Column, zone: str) -> Column:
    """Convert an instant to its wall time in ``zone``."""
    return F.from_utc_timestamp(ts, zone)


def to_earliest_instant(wall_time: Column, zone: str) -> Column:
    """Convert a wall time in ``zone`` to its earliest instant. DST gaps use the prior offset."""
    return F.to_utc_timestamp(wall_time, zone)


def to_latest_instant(wall_time: Column, zone: str) -> Column:
    """Convert a wall time in ``zone`` to its latest instant. DST gaps use the prior offset.

    Ambiguous and nonexistent times are therefore both interpreted as standard time.
    """
    at_next_day_offset = add_seconds(
        to_earliest_instant(add_seconds(wall_time, DAY), zone), -DAY
    )
    return F.when(
        to_wall_time(at_next_day_offset, zone) == wall_time, at_next_day_offset
    ).otherwise(to_earliest_instant(wall_time, zone))


def format_with_offset(ts: Column, zone: str) -> Column:
    """Format an instant as local time with a minimal UTC offset, such as ``-06`` or ``+05:30``."""
    wall_time = to_wall_time(ts, zone)
    offset = F.unix_seconds(wall_time) - F.unix_seconds(ts)
    abs_offset = F.abs(offset)
    hours, minutes, seconds = (
        F.lpad(part.cast("string"), 2, "0")
        for part in (
            F.floor(abs_offset / HOUR),
            F.floor(abs_offset % HOUR / MINUTE),
            abs_offset % MINUTE,
        )
    )
    return F.concat(
        format_wall_time(wall_time),
        F.when(offset < 0, "-").otherwise("+"),
        F.concat_ws(
            ":",
            hours,
            F.when(abs_offset % HOUR != 0, minutes),
            F.when(abs_offset % MINUTE != 0, seconds),
        ),
    )


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
