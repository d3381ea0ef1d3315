"""String normalization and matching."""

import json
import string
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    initcap,
    lit,
    lower,
    regexp_replace,
    translate,
    trim,
    try_element_at,
    upper,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a manually entered code; null becomes ``''``."""
    return upper(trim(null_to_empty(text)))


def remove_chars(text: ColumnOrName, chars: str) -> Column:
    """Remove all occurrences of the characters in ``chars``."""
    return translate(text, chars, "")


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each word. Only spaces delimit words, so ``AB-CD`` becomes ``Ab-cd``."""
    return initcap(lower(text))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def plain_name(text: ColumnOrName) -> Column:
    """Normalize a name to lowercase letters and digits, preserving accents."""
    return regexp_replace(lower(text), r"[^\p{L}0-9]", "")


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the literal, case-sensitive ``substrings``."""
    text = as_column(text)
    return reduce(
        or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def is_missing(text: ColumnOrName, include_nulls: bool = False) -> Column:
    """Check for exported missing-value placeholders: ``''``, ``NaN`` or text containing ``NULL``.

    Actual nulls count as missing only when ``include_nulls`` is set.
    """
    text = as_column(text)
    is_placeholder = (
        text.contains("NULL") | (text == "") | text.rlike(r"(?i)^ *nan *\z")
    )
    return coalesce(is_placeholder, lit(include_nulls))


def map_lookup(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small constant mapping; null if the key is not found."""
    map_col = from_json(lit(json.dumps(dict(mapping))), "map<string,string>")
    return try_element_at(map_col, as_column(key))
