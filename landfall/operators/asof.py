"""As-of join against monthly values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lead,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from landfall.functions.months import month_index
from landfall.functions.text import ColumnOrName


def build_monthly_timelines(df: DataFrame, key: str, month_col: str) -> DataFrame:
    """Aggregate one row per key and month into one ``timeline`` per key, for :func:`value_as_of`.

    A timeline has a slot for every month from the key's first to its last, at most 6,000, with
    missing months forward-filled. This reduces an as-of join to an equi-join on the key and an
    array lookup: there is no row fan-out, and the large side need not be sorted by time.
    """
    entry = struct(*(name for name in df.columns if name != key))
    next_index = lead("_index").over(Window.partitionBy(key).orderBy("_index"))
    intervals = df.select(
        key, month_index(month_col).alias("_index"), entry.alias("_entry")
    )
    intervals = intervals.withColumn(
        "_months", coalesce(next_index - col("_index"), lit(1))
    )
    sorted_entries = sort_array(collect_list(struct("_index", "_months", "_entry")))
    slots = flatten(
        transform(sorted_entries, lambda e: array_repeat(e["_entry"], e["_months"]))
    )
    timeline = struct(F.min("_index").alias("start"), slots.alias("slots"))
    return intervals.groupBy(key).agg(timeline.alias("timeline"))


def value_as_of(date_col: ColumnOrName) -> Column:
    """Return the latest ``timeline`` entry in or before the month of ``date_col``, or null."""
    slots = col("timeline.slots")
    month_offset = month_index(date_col) - col("timeline.start")
    return when(
        month_offset >= 0, get(slots, least(month_offset, array_size(slots) - 1))
    )
