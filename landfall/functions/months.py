"""Month arithmetic on dates, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, month, substring, year

from landfall.functions.text import ColumnOrName, as_column

UNKNOWN_MONTH = "unknown"


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``, or return ``unknown`` if it is null."""
    return coalesce(
        substring(as_column(date_col).cast("string"), 1, 7), lit(UNKNOWN_MONTH)
    )


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in months."""
    return year(date_col) * 12 + month(date_col)
