"""Instant parsing and formatting as column expressions.

Instants in files and requests are ISO 8601 texts such as
``2024-01-01T15:00:00.000+03:00``, ``2024-01-01T18:00Z`` or
``2024-01-01 12:00:00``.  A text without an offset is UTC.  Output is
always formatted in UTC, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or space, hours and minutes, optional seconds and fraction, optional Z or offset.
ISO_INSTANT = r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?\s*(Z|z|[+-]\d{2}:?\d{2}|[+-]\d{2})?\s*$"

# Output layout of every time written by the jobs: milliseconds, UTC, literal Z.
UTC_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_instant(text: Column) -> Column:
    """ISO 8601 text to a timestamp; null when the text is not an instant."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_INSTANT, i)

    matched = text.rlike(ISO_INSTANT)
    seconds = F.when(part(4) == "", F.lit("00")).otherwise(part(4))
    fraction = F.when(part(5) == "", F.lit(".0")).otherwise(F.substring(part(5), 1, 7))
    raw_offset = part(6)
    offset = (
        F.when((raw_offset == "") | (F.upper(raw_offset) == "Z"), F.lit("+00:00"))
        .when(F.length(raw_offset) == 3, F.concat(raw_offset, F.lit(":00")))
        .when(F.length(raw_offset) == 5, F.concat(F.substring(raw_offset, 1, 3), F.lit(":"), F.substring(raw_offset, 4, 2)))
        .otherwise(raw_offset)
    )
    canonical = F.concat(part(1), F.lit("T"), part(2), F.lit(":"), part(3), F.lit(":"), seconds, fraction, offset)
    return F.when(matched, F.try_to_timestamp(canonical))


def format_instant_utc(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), UTC_MILLIS_FORMAT)


def shift_instant(ts: Column, days: int = 0, hours: int = 0, seconds: float = 0.0) -> Column:
    """Move an instant by whole days, hours and (fractional) seconds, exactly in microseconds."""
    micros = int(round(((days * 24 + hours) * 3600 + seconds) * 1_000_000))
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))
