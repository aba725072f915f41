"""UTC time arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_MICROS_PER_UNIT = {"s": SECOND_US, "ms": 1_000, "us": 1}
_YEAR_10000_US = 253_402_300_800 * SECOND_US


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_unix_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - EPOCH) // timedelta(microseconds=1)


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return ``dt`` as a timestamp column, or the query or micro-batch start time if it is None."""
    return (
        F.current_timestamp()
        if dt is None
        else F.timestamp_micros(F.lit(to_unix_micros(dt)))
    )


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step`` using exact integer arithmetic."""
    return _to_column(value) - F.pmod(value, F.lit(step))


def floor_timestamp(timestamp: Column | str, step_us: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of ``step_us`` microseconds."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), step_us))


def from_epoch(value: Column | str, unit: str) -> Column:
    """Convert epoch time in ``s``, ``ms`` or ``us`` to a timestamp, or null outside the years 1970 to 9999."""
    if unit not in _MICROS_PER_UNIT:
        raise ValueError(
            f"time unit must be one of {sorted(_MICROS_PER_UNIT)}, not {unit!r}"
        )
    scale = _MICROS_PER_UNIT[unit]
    epoch_time = _to_column(value)
    return F.when(
        epoch_time.between(0, _YEAR_10000_US // scale - 1),
        F.timestamp_micros(epoch_time * scale),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. ``to_date`` would use the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def to_iso_string(timestamp: Column | str) -> Column:
    """UTC text like ``2024-01-01T00:00:30.000Z``.

    ``date_format`` would print the session's local time, so the clock part is computed instead.
    """
    millis_of_day = F.pmod(F.unix_millis(timestamp), F.lit(86_400_000))

    def format_part(unit_ms: int, modulus: int, width: int) -> Column:
        return F.lpad(
            (F.floor(millis_of_day / unit_ms) % modulus).cast("string"), width, "0"
        )

    time_str = F.concat_ws(
        ":",
        format_part(3_600_000, 24, 2),
        format_part(60_000, 60, 2),
        format_part(1_000, 60, 2),
    )
    date_str = utc_date(timestamp).cast("string")
    return F.concat(
        date_str, F.lit("T"), time_str, F.lit("."), format_part(1, 1_000, 3), F.lit("Z")
    )


def from_iso_string(text: Column | str) -> Column:
    """The instant that UTC text like ``2024-01-01T00:00:30.000Z`` names."""
    return _to_column(text).cast("timestamp")
