"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_timestamp(timestamp: Column, unit_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``unit_micros`` microseconds since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(unit_micros)))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (unix_micros(floor_timestamp(timestamp, DAY)) / DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format as ISO 8601 with microsecond precision, e.g. ``2025-03-04T07:20:43.000000+00:00``."""
    micros = unix_micros(timestamp)
    time_parts = [
        floor(pmod(micros, lit(period)) / unit)
        for period, unit in [(DAY, HOUR), (HOUR, MINUTE), (MINUTE, SECOND), (SECOND, 1)]
    ]
    return format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        to_utc_date(timestamp).cast("string"),
        *time_parts,
    )
