"""Parsers from raw strings to typed values. Malformed input returns null and never raises.

Spark's casts are more lenient than the input format: they accept ``81f`` as a number and ``12:30``
as a time on the job's run date. The patterns here restrict them to the documented formats.
"""

import math
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|Infinity) *+\z"
)

# Group 1 is the local time, whose trailing fields may be missing. Group 2 is the zone, if any.
_TIMESTAMP_PATTERN = (
    r"\A *+((?!0000)\d{4}(?:-\d\d(?:-\d\d(?:[ T]\d\d(?::\d\d(?::\d\d(?:\.\d++)?)?)?)?)?)?+)"
    r"((?<=[ T:]\d\d|\.\d{1,18})(?:Z|[+-]\d\d(?::?\d\d)?))? *+\z"
)
_FRACTIONAL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d++\z"

# Defaults for the missing fields of a local time. Invalid on its own, so a non-match gives null.
_TIME_PADDING = "yyyy-01-01 00:00:00"

_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp, defaulting to UTC regardless of the session time zone."""
    local_time = F.overlay(
        F.lit(_TIME_PADDING), F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), 1
    )
    zone_offset = F.overlay(
        F.lit("Z"), F.regexp_extract(text, _TIMESTAMP_PATTERN, 2), 1
    )
    return F.coalesce(
        F.when(_is_plain_utc_time(text), F.try_to_timestamp(text)),
        F.try_to_timestamp(F.concat(local_time, zone_offset)),
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal number, ``NaN`` or ``Infinity``. Values with commas or units return null."""
    # Most values can skip the regex: the cast's extra formats start with "0x" or end in a letter.
    is_safe_to_cast = (text >= "1") & _ends_in_digit(text)
    return F.when(
        is_safe_to_cast | text.rlike(_NUMBER_PATTERN), text.try_cast("double")
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign."""
    return text.try_cast("bigint")


def parse_currency(text: Column) -> Column:
    """Parse the number after the last ``$``, or the whole string if it has none.

    Everything before the ``$`` is ignored: ``US$7`` is 7 and ``$-5`` is -5, but ``-$5`` is 5.
    """
    return parse_number(F.substring_index(text, "$", -1))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``."""
    return F.when(F.trim(text).isin("true", "false"), F.trim(text) == "true")


PARSERS_BY_TYPE = {
    "string": lambda text: text,
    "timestamp": parse_timestamp,
    "bigint": parse_integer,
    "double": parse_number,
    "boolean": parse_boolean,
}


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above every number."""
    return F.abs(number) < math.inf


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.ltrim(text) == ""


def _is_plain_utc_time(text: Column) -> Column:
    """Detect the common case, safe to cast: ``yyyy-MM-dd HH:mm:ss[.fraction]`` in a UTC session."""
    is_seconds_format = (
        (F.octet_length(text) == len("yyyy-MM-dd HH:mm:ss"))
        & (F.instr(text, "-") == len("yyyy-"))
        & (F.instr(text, ":") == len("yyyy-MM-dd HH:"))
        & (_byte_at(text, len("yyyy-MM-dd HH:mm:")) == ":")
        & _ends_in_digit(text)
    )
    is_utc_session = F.current_timezone().isin(*_UTC_NAMES)
    return (
        is_utc_session
        & (text >= "1")
        & (is_seconds_format | text.rlike(_FRACTIONAL_TIMESTAMP_PATTERN))
    )


def _ends_in_digit(text: Column) -> Column:
    return F.lit(digits).contains(_byte_at(text, -1))


def _byte_at(text: Column, position: int) -> Column:
    """Return one byte as a string, avoiding the scan that indexing by character requires."""
    return F.substring(text.cast("binary"), position, 1).cast("string")
