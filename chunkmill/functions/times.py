"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def utc_millis_text(epoch_millis: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` of epoch milliseconds in UTC, whatever the session zone."""
    days = F.floor(epoch_millis / DAY_MS)
    rest = epoch_millis - days * DAY_MS
    date = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    return F.format_string(
        "%s %02d:%02d:%02d.%03d", date,
        F.floor(rest / 3_600_000), F.floor(rest / 60_000) % 60,
        F.floor(rest / 1000) % 60, rest % 1000)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (DAY_MS * 1000)).cast("int"))


def floor_millis(epoch_millis: Column, unit_ms: int) -> Column:
    """Timestamp of epoch milliseconds truncated to a whole unit (minute, hour)."""
    return F.timestamp_millis((F.floor(epoch_millis / unit_ms) * unit_ms).cast("long"))


def parse_utc_millis(text: Column, pattern: str) -> Column:
    """Epoch milliseconds of a local time string read as UTC (explicit offset, no session zone)."""
    return F.unix_millis(F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z")))
