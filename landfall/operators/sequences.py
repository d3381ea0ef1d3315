"""Skew-aware window functions and gap filling for daily series."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from landfall import settings
from landfall.operators.joins import lookup_join
from landfall.sources.workspace import materialize


@dataclass(frozen=True)
class SkewAwareWindow:
    """``lag``, ``lead`` and running sums per key, including keys too large for one task.

    ``order_by`` must be unique within a key. The three mappings map output columns to source
    columns: ``previous`` for lag, ``following`` for lead, and ``running_sum`` for the cumulative
    sum up to and including the current row.
    """

    key: str
    order_by: Sequence[str]
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)
    running_sum: Mapping[str, str] = field(default_factory=dict)

    def over(self, df: DataFrame, is_hot: Column | None) -> DataFrame:
        """Add the window columns. ``is_hot`` (from ``find_hot_keys``) selects the keys to split."""
        if is_hot is None:
            return self._walk(df, self.key)
        non_skewed = self._walk(df.filter(~is_hot), self.key)
        return non_skewed.unionByName(self._walk_in_ranges(df.filter(is_hot)))

    def _window(self, *keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(*self.order_by)

    def _walk(self, df: DataFrame, *keys: str) -> DataFrame:
        window = self._window(*keys)
        cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns(
            {name: lag(source).over(window) for name, source in self.previous.items()}
            | {
                name: lead(source).over(window)
                for name, source in self.following.items()
            }
            | {
                name: F.sum(source).over(cumulative)
                for name, source in self.running_sum.items()
            }
        )

    def _walk_in_ranges(self, df: DataFrame) -> DataFrame:
        """Apply the window per range partition, then carry values across partition boundaries."""
        num_partitions = settings.get_shuffle_partitions(df.sparkSession)
        partitioned = df.repartitionByRange(num_partitions, self.key, *self.order_by)
        ranges = materialize(partitioned.withColumn("_range", spark_partition_id()))
        keys = (self.key, "_range")
        window = self._window(*keys)
        windowed = self._walk(lookup_join(ranges, self._handovers(ranges), keys), *keys)

        is_first = isnull(lag("_range").over(window))
        is_last = isnull(lead("_range").over(window))
        at_boundary = dict.fromkeys(self.previous, is_first) | dict.fromkeys(
            self.following, is_last
        )
        carry = col("_handed")
        return windowed.withColumns(
            {
                name: when(at_boundary[name], carry[name]).otherwise(col(name))
                for name in at_boundary
            }
            | {name: col(name) + zeroifnull(carry[name]) for name in self.running_sum}
        ).drop("_range", "_handed")

    def _handovers(self, ranges: DataFrame) -> DataFrame:
        """Return the boundary values and running sum offsets, one row per key and range."""
        sort_key = struct(*self.order_by)
        summaries = ranges.groupBy(self.key, "_range").agg(
            *(
                max_by(source, sort_key).alias(name)
                for name, source in self.previous.items()
            ),
            *(
                min_by(source, sort_key).alias(name)
                for name, source in self.following.items()
            ),
            *(F.sum(source).alias(name) for name, source in self.running_sum.items()),
        )
        window = Window.partitionBy(self.key).orderBy("_range")
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        carry = struct(
            *(lag(name).over(window).alias(name) for name in self.previous),
            *(lead(name).over(window).alias(name) for name in self.following),
            *(F.sum(name).over(preceding).alias(name) for name in self.running_sum),
        )
        return summaries.select(self.key, "_range", carry.alias("_handed"))


def fill_missing_days(
    counts: DataFrame, key: str, date_col: str, count_col: str, start: date, end: date
) -> DataFrame:
    """Return a row per key and day from ``start`` through ``end``, filling missing days with 0.

    ``counts`` must have at most one row per key and day, all within the date range.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    intervals = counts.withColumns(
        {
            "_from": when(isnull(lag(date_col).over(window)), start).otherwise(
                col(date_col)
            ),
            "_to": coalesce(date_sub(lead(date_col).over(window), 1), lit(end)),
        }
    )
    days = intervals.withColumn("_day", explode(date_range(col("_from"), col("_to"))))
    filled_count = when(col("_day") == col(date_col), col(count_col)).otherwise(0)
    return days.select(key, col("_day").alias(date_col), filled_count.alias(count_col))


def date_range(start: Column, end: Column) -> Column:
    """Return an array of all dates from ``start`` through ``end``, independent of time zone."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)
