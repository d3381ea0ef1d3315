"""Parse numbers, dates and coordinates from raw strings.

Every parser accepts leading and trailing spaces and returns null for malformed input.
None of them raises, whether or not the session runs in ANSI mode.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    greatest,
    left,
    length,
    lit,
    nullif,
    substring,
    substring_index,
    trim,
    when,
)

from landfall.functions.text import ColumnOrName, as_column

SAS_EPOCH = date(1960, 1, 1)

# Dates outside this range are data entry errors. The range also bounds the cardinality of daily
# and monthly groupings: 500 years are 6,000 months or 182,621 days.
MIN_DATE = date(1700, 1, 1)
MAX_DATE = date(2199, 12, 31)

_INTEGER_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]*+)?"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DECIMAL_LIMIT = 1e6
# Fast path for the common decimal format, whose digit count guarantees it is below the limit.
_SHORT_DECIMAL_PATTERN = r"-?[0-9]{1,6}+(?:\.[0-9]++)?"
_LATITUDE_PATTERN = r"0*(?:[0-8]?[0-9](?:\.[0-9]++)?|90(?:\.0++)?)[NS]"
_LONGITUDE_PATTERN = r"0*(?:(?:1[0-7]|[0-9])?[0-9](?:\.[0-9]++)?|180(?:\.0++)?)[EW]"
_DATE_FIELD_PATTERNS = {
    "yyyy": "(?:1[7-9]|2[01])[0-9]{2}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
}


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *+{pattern} *+\z")


def _integer_part(text: Column) -> Column:
    return substring_index(text, ".", 1)


def null_if_below(value: Column, min_value: int) -> Column:
    """Replace integers below ``min_value`` with null. Unlike ``when``, evaluates ``value`` once."""
    sentinel = lit(min_value - 1)
    return nullif(greatest(value, sentinel), sentinel)


def read_integer(text: ColumnOrName) -> Column:
    """Parse a bigint. Exports write integers as floats, so fractions are truncated: ``7.9`` is 7."""
    text = as_column(text)
    return when(
        _matches_pattern(text, _INTEGER_PATTERN), _integer_part(text).try_cast("bigint")
    )


def _parse_magnitude(text: Column) -> Column:
    return when(
        _matches_pattern(text, _DECIMAL_PATTERN), F.abs(text.try_cast("double"))
    )


def read_decimal(text: ColumnOrName) -> Column:
    """Parse a double with absolute value below one million. ``NaN`` and ``3,5`` are invalid."""
    text = as_column(text)
    is_valid = _matches_pattern(text, _SHORT_DECIMAL_PATTERN) | (
        _parse_magnitude(text) < _DECIMAL_LIMIT
    )
    return when(is_valid, trim(text).try_cast("double"))


def round_number(text: ColumnOrName, scale: int = 2) -> Column:
    """Round input accepted by :func:`read_decimal` to an exact decimal, ties away from zero.

    Rounding uses the decimal digits rather than the nearest double, so ``1.005`` becomes 1.01.
    """
    text = as_column(text)
    magnitude = _parse_magnitude(text)
    decimal_type = f"decimal({7 + scale},{scale})"
    # Tiny values bypass the decimal parser, which would fully expand an exponent like 1e-999999999.
    fallback = when(magnitude < 10.0 ** -(scale + 1), "0").when(
        magnitude < _DECIMAL_LIMIT, text
    )
    return (
        when(_matches_pattern(text, _SHORT_DECIMAL_PATTERN), text)
        .otherwise(fallback)
        .try_cast(decimal_type)
    )


def read_day_number(text: ColumnOrName) -> Column:
    """Parse a SAS date value (days since 1960-01-01) as a date."""
    text = as_column(text)
    days = _integer_part(text).try_cast("int")
    in_range = days.between((MIN_DATE - SAS_EPOCH).days, (MAX_DATE - SAS_EPOCH).days)
    return when(
        _matches_pattern(text, _INTEGER_PATTERN),
        when(in_range, date_add(lit(SAS_EPOCH), days)),
    )


def read_date(text: ColumnOrName, layout: str = "yyyy-MM-dd") -> Column:
    """Parse a valid date exactly matching ``layout`` (``yyyy``, ``MM`` and ``dd`` in any order)."""
    text = as_column(text)
    pattern = layout
    for field, field_pattern in _DATE_FIELD_PATTERNS.items():
        pattern = pattern.replace(field, field_pattern)
    iso_date = trim(text)
    if layout != "yyyy-MM-dd":
        fields = (
            substring(iso_date, layout.index(field) + 1, len(field))
            for field in _DATE_FIELD_PATTERNS
        )
        iso_date = concat_ws("-", *fields)
    return when(_matches_pattern(text, pattern), iso_date.try_cast("date"))


def _parse_coordinate(text: Column, pattern: str, negative_suffix: str) -> Column:
    trimmed = trim(text)
    degrees = left(trimmed, length(trimmed) - 1).try_cast("double")
    return when(
        _matches_pattern(text, pattern),
        degrees * when(text.contains(negative_suffix), -1).otherwise(1),
    )


def read_latitude(text: ColumnOrName) -> Column:
    """Parse a latitude such as ``33.73N`` or ``12S`` into signed degrees (north is positive)."""
    return _parse_coordinate(as_column(text), _LATITUDE_PATTERN, "S")


def read_longitude(text: ColumnOrName) -> Column:
    """Parse a longitude such as ``17.87E`` or ``101.37W`` into signed degrees (east is positive)."""
    return _parse_coordinate(as_column(text), _LONGITUDE_PATTERN, "W")


def has_valid_coordinates(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return whether both coordinates are valid. This is much cheaper than parsing them."""
    return _matches_pattern(as_column(latitude), _LATITUDE_PATTERN) & _matches_pattern(
        as_column(longitude), _LONGITUDE_PATTERN
    )
