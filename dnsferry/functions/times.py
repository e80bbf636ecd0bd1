"""UTC date and time helpers. They operate on epoch values, so they are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from dnsferry.functions.masks import hex_to_long, is_hex

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Return the number of whole `bucket_seconds` intervals between the Unix epoch and `ts`."""
    return F.floor(F.unix_seconds(ts) / bucket_seconds)


def utc_day(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def is_on_days(ts: Column, days: Sequence[date]) -> Column:
    """Check whether a timestamp falls on one of the given UTC dates. The range predicate enables file pruning."""
    start, end = (
        datetime.combine(day, time(), timezone.utc)
        for day in (min(days), max(days) + timedelta(days=1))
    )
    return (ts >= start) & (ts < end) & utc_day(ts).isin(list(days))


def utc_hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(time_bucket(ts, HOUR) * HOUR)


def utc_hour_of_day(ts: Column) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return F.pmod(time_bucket(ts, HOUR), F.lit(24)).cast("int")


def is_weekend(day: Column) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def micros_between(start_ts: Column, end_ts: Column) -> Column:
    """Return the elapsed microseconds from `start_ts` to `end_ts`."""
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def format_iso_timestamp(ts: Column) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, such as `2024-03-07T13:00:00Z`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    wall_clock = epoch + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(ts)
    return F.concat(
        F.replace(wall_clock.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def event_time_text(ts: Column, twelve_hour: bool = True) -> Column:
    """Format an event timestamp for delivery as `yyyy-MM-ddThh:mm:ss`, in UTC with second precision.

    The established line format uses hours 01 to 12 with no AM/PM marker, so 00:21 and 12:21 are
    indistinguishable. With `twelve_hour=False`, hours range from 00 to 23.
    """
    hour = utc_hour_of_day(ts)
    time_parts = (
        (hour + 11) % 12 + 1 if twelve_hour else hour,
        F.pmod(time_bucket(ts, MINUTE), F.lit(60)),
        F.pmod(F.unix_seconds(ts), F.lit(60)),
    )
    padded = [F.lpad(part.cast("string"), 2, "0") for part in time_parts]
    return F.concat(utc_day(ts).cast("string"), F.lit("T"), F.concat_ws(":", *padded))


def parse_tai64n(tai64n: Column) -> Column:
    """Parse a TAI64N timestamp from the low 32 bits of its seconds field; null if they are invalid.

    Nanoseconds are dropped and leap seconds are ignored. Times past the 2038 signed 32-bit limit count as invalid.
    """
    digits = F.substring(tai64n, 10, 8)
    fits_31_bits = (F.length(digits) < 8) | (digits < "8")
    return F.when(
        is_hex(digits) & fits_31_bits, F.timestamp_seconds(hex_to_long(digits))
    )
