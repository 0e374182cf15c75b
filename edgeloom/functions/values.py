"""Conversion helpers for scalar columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PLAUSIBLE_AGE = 120
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MICROSECONDS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def parse_small_int(text: Column) -> Column:
    """Parse one to three ASCII digits as an integer, returning null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,3}\z"), text.try_cast("int"))


def plausible_age(text: Column) -> Column:
    """Parse an age in years, returning null if it is malformed or exceeds ``MAX_PLAUSIBLE_AGE``."""
    years = parse_small_int(text)
    return F.when(years <= MAX_PLAUSIBLE_AGE, years)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, _ASCII_UPPER, _ASCII_UPPER.lower())


def normalize_id(text: Column) -> Column:
    """Normalize an id for comparison by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(F.trim(text))


def floor_time(instant: Column, interval_seconds: int) -> Column:
    """Round a timestamp down to the start of its interval, with intervals aligned to the Unix epoch in UTC."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(interval_seconds * _MICROSECONDS_PER_SECOND))
    )


def utc_date(instant: Column) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    days = F.unix_seconds(floor_time(instant, _SECONDS_PER_DAY)) / _SECONDS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROSECONDS_PER_SECOND


def stable_random(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the columns and seed to a deterministic number in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)
