"""Fixed-point temperatures, stored as integer hundredths of a degree.

Integer sums are exact, so a rounded mean is deterministic regardless of row order, partitioning
or batch boundaries. Floating-point sums could round ties either way.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, when

from landfall.functions.text import ColumnOrName, as_column
from landfall.functions.values import round_number


def read_hundredths(text: ColumnOrName) -> Column:
    """Parse a temperature and round it to integer hundredths of a degree; null if it is invalid."""
    return (round_number(text, 2) * 100).cast("bigint")


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Round ``total / count`` to the nearest integer, ties away from zero; null if count is 0."""
    total, count = as_column(total), as_column(count)
    numerator = 2 * total + when(total < 0, -count).otherwise(count)
    return call_function("div", numerator, when(count > 0, 2 * count))


def to_degrees(hundredths: ColumnOrName) -> Column:
    """Convert hundredths of a degree to degrees, as a double."""
    return as_column(hundredths) / 100.0
