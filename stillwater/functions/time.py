"""Timestamps written and read as UTC text, whatever the session time zone.

Text is built from the seconds since 1970, not by way of local time, which lacks
an hour where daylight saving begins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_seconds_text(ts: Column, between: str = " ") -> Column:
    """Date and time of day to the second, e.g. 2026-10-28 13:50:00."""
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))
    clock = F.pmod(seconds, F.lit(86_400))
    parts = (clock / 3600, F.pmod(clock, F.lit(3600)) / 60, F.pmod(clock, F.lit(60)))
    text = F.concat_ws(":", *[F.lpad(F.floor(p).cast("string"), 2, "0") for p in parts])
    return F.concat(day.cast("string"), F.lit(between), text)


def utc_fraction_text(ts: Column) -> Column:
    """The six fractional digits of the second."""
    return F.lpad(F.pmod(F.unix_micros(ts), F.lit(1_000_000)).cast("string"), 6, "0")


def utc_timestamp_from_text(text: Column, pattern: str) -> Column:
    """UTC wall-clock ``text`` parsed with ``pattern``; NULL when unreadable."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(pattern + "xxx"))


def iso_utc_micros(ts: Column) -> Column:
    """ISO-8601 UTC text with six fractional digits, e.g. 2026-10-28T13:50:00.000000Z."""
    return F.concat(utc_seconds_text(ts, "T"), F.lit("."), utc_fraction_text(ts), F.lit("Z"))


def utc_date(ts: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))
