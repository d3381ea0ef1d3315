"""Strict parsing of individual CSV lines whose schema is not known in advance.

Spark's CSV reader requires one schema for all lines and silently repairs malformed quoting. Here a
field must either contain no double quotes or be fully quoted, with embedded quotes doubled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from landfall.functions.text import ColumnOrName, as_column

# Possessive quantifiers give linear matching time and constant stack depth at any line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    line = as_column(line)
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_well_formed = line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_fields`. Return null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
