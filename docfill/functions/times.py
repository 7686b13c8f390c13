"""Conversions for local datetime strings, ``timestamp_ntz`` values and epoch milliseconds.

These functions avoid Spark's time-zone-aware timestamp type, so results are unaffected by the
session time zone and its daylight-saving gaps.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    convert_timezone,
    date_from_unix_date,
    expr,
    hour,
    lit,
    make_dt_interval,
    octet_length,
    regexp_substr,
    substring,
    when,
)

# Source timestamps start with yyyy-M-d H:m:s; databases render unset values as the zero date.
_DATE_TIME = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(?!\d)"
_ZERO_DATE = "0000-00-00"

_FIXED_OFFSET = re.compile(r"([+-])(\d\d):(\d\d)")
_FIRST_DAY, _LAST_DAY = ((day - date(1970, 1, 1)).days for day in (date.min, date.max))

UNKNOWN_TIME = 0
UNKNOWN_MONTH = "unknown"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    truncated_quotient = call_function("div", dividend, lit(divisor))
    return truncated_quotient - (dividend % divisor < 0).cast("bigint")


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse the leading datetime in ``text`` as a ``timestamp_ntz``; return null if invalid.

    Anything after the seconds, including fractions and time zones, is ignored. An extra digit
    directly after the seconds makes the value invalid.
    """
    text = text.cast("string")
    is_full_match = text.rlike(_DATE_TIME + r"\z")
    prefix = when(is_full_match, text).otherwise(regexp_substr(text, lit(_DATE_TIME)))
    return prefix.try_cast("timestamp_ntz")


def is_missing_time(text: Column) -> Column:
    """Check whether a timestamp is unset: null, empty or the zero date."""
    text = text.cast("string")
    return text.isNull() | (octet_length(text) == 0) | text.startswith(_ZERO_DATE)


def ntz_to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` with no fractional seconds to seconds since 1970-01-01 00:00."""
    return (timestamp - _epoch()).cast("bigint")


def ntz_to_epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00."""
    return ((timestamp - _epoch()).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def epoch_millis(text: Column, zone: str) -> Column:
    """Convert a datetime string in ``zone`` to epoch milliseconds: 0 if missing, null if invalid.

    ``zone`` is an offset such as ``+08:00`` or a region such as ``Asia/Shanghai``.
    """
    offset = _offset_seconds(zone)
    if offset is None:
        seconds = ntz_to_epoch_seconds(
            convert_timezone(lit(zone), lit("UTC"), parse_timestamp_ntz(text))
        )
    else:
        seconds = ntz_to_epoch_seconds(parse_timestamp_ntz(text)) - offset
    return when(is_missing_time(text), UNKNOWN_TIME).otherwise(seconds * 1000)


def null_if_unknown_time(millis: Column) -> Column:
    """Replace the ``UNKNOWN_TIME`` sentinel with null."""
    return when(millis != UNKNOWN_TIME, millis)


def local_date(millis: Column, offset: str) -> Column:
    """Convert epoch millis to a date at a fixed offset; null if unknown or outside years 1-9999."""
    offset_seconds = _offset_seconds(offset)
    if offset_seconds is None:
        raise ValueError(f"expected an offset such as +08:00, got {offset!r}")
    day = floor_div(
        floor_div(null_if_unknown_time(millis), 1000) + offset_seconds, SECONDS_PER_DAY
    )
    return when(
        day.between(_FIRST_DAY, _LAST_DAY), date_from_unix_date(day.cast("int"))
    )


def month_label(day: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``, or return ``unknown`` for null."""
    return coalesce(
        substring(day.cast("date").cast("string"), 1, 7), lit(UNKNOWN_MONTH)
    )


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _offset_seconds(zone: str) -> int | None:
    match = _FIXED_OFFSET.fullmatch(zone)
    if match is None:
        return None
    sign, hours, minutes = match.groups()
    return int(f"{sign}1") * (int(hours) * SECONDS_PER_HOUR + int(minutes) * 60)
