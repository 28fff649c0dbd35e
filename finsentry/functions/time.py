"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def epoch_seconds(ts: Column) -> Column:
    """Whole UTC epoch seconds of a timestamp, fractions dropped (floor)."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND)).cast("long")


def epoch_minute(ts: Column) -> Column:
    """Whole UTC epoch minutes of a timestamp (floor)."""
    return F.floor(F.unix_micros(ts) / F.lit(60 * MICROS_PER_SECOND)).cast("long")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)


def utc_text(ts: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), fmt)


def _parsed(text: Column, fmt: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(fmt + "Z"))


def unparsable(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Whether text is present and not empty but is no timestamp."""
    return text.isNotNull() & (text != F.lit("")) & _parsed(text, fmt).isNull()


def parse_utc(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse zone-less text as a UTC timestamp; NULL or empty text gives NULL.

    Text that is present but does not parse raises an error, so a bad export
    fails the job instead of silently losing dates.
    """
    failed = F.raise_error(F.concat(F.lit("unparsable timestamp text: "), text))
    return F.when(unparsable(text, fmt), failed).otherwise(_parsed(text, fmt))


def as_utc(value: _dt.datetime) -> _dt.datetime:
    """A timezone-aware UTC datetime (naive values are taken as UTC)."""
    if value.tzinfo is None:
        return value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def ts_literal(value: _dt.datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session zone."""
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (as_utc(value) - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_string(value: _dt.datetime, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    return as_utc(value).strftime(fmt)
