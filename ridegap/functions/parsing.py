"""Column expressions for parsing numbers, times and dates from GTFS strings.

Spark's built-in casts accept strings such as ``1d``, ``0x1p3`` or ``NaN``, so each value is validated
against a regex first. Leading and trailing spaces are ignored for numbers and times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"^ *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_INTEGER_PATTERN = r"^ *[+-]?[0-9]++ *\z"
_DIGITS_PATTERN = r"^ *[0-9]++ *\z"
_SERVICE_TIME_PATTERN = r"^ *[0-9]{1,2}:[0-5][0-9]:[0-5][0-9] *\z"
_SERVICE_DATE_PATTERN = r"^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"

ID_SEPARATOR = "::"


def is_decimal(text: Column) -> Column:
    """Return whether the string is a decimal number with an optional exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def is_digits(text: Column) -> Column:
    """Return whether the string consists of ASCII digits."""
    return text.rlike(_DIGITS_PATTERN)


def cast_lenient(text: Column) -> Column:
    """Cast a decimal string to double, returning null for malformed or non-finite values."""
    number = text.try_cast("double")
    return F.when(is_decimal(text) & (F.abs(number) < float("inf")), number)


def cast_strict(text: Column) -> Column:
    """Like :func:`cast_lenient`, but fail the job on malformed values. Nulls are preserved."""
    parse_error = F.raise_error(F.concat(F.lit("not a number: "), text))
    return F.when(text.isNotNull(), F.coalesce(cast_lenient(text), parse_error))


def gtfs_hour(time: Column) -> Column:
    """Extract the hour of day (0-23) from a GTFS time, or null if unparseable. ``25:30:00`` returns 1."""
    hour = F.substring_index(time, ":", 1)
    return F.when(
        hour.rlike(_INTEGER_PATTERN),
        F.pmod(hour.try_cast("decimal(38,0)"), F.lit(24)).cast("int"),
    )


def is_service_time(time: Column) -> Column:
    """Return whether the string matches ``H:MM:SS`` or ``HH:MM:SS``. The hour may exceed 24."""
    return time.rlike(_SERVICE_TIME_PATTERN)


def service_second(time: Column) -> Column:
    """Convert a time that passes :func:`is_service_time` to seconds since midnight, without wrapping at 24 hours."""
    hhmmss = F.replace(time, F.lit(":")).try_cast("bigint")
    return (
        F.floor(hhmmss / 10_000) * 3600
        + F.floor(hhmmss / 100) % 100 * 60
        + hhmmss % 100
    )


def service_date(text: Column) -> Column:
    """Parse a strict ``YYYYMMDD`` string, returning null if it is not a valid date."""
    iso_date = F.regexp_replace(text, _SERVICE_DATE_PATTERN, "$1-$2-$3")
    return F.when(text.rlike(_SERVICE_DATE_PATTERN), iso_date.try_cast("date"))


def unescape_path(part: Column) -> Column:
    """Percent-decode a file or directory name, since Spark reports source file paths as URIs."""
    return F.when(
        part.contains("%"), F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))
    ).otherwise(part)


def namespaced_id(feed: Column, local_id: Column) -> Column:
    """Prefix an id with its feed to make it unique across feeds. Null ids are preserved."""
    return F.concat(feed, F.lit(ID_SEPARATOR), local_id)


def split_namespaced_id(qualified_id: Column) -> tuple[Column, Column]:
    """Split a namespaced id into its feed and local id. The local id may itself contain the separator."""
    parts = F.split(qualified_id, ID_SEPARATOR, 2)
    return F.get(parts, 0), F.get(parts, 1)
