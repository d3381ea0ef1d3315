"""Grouped aggregations. All perform map-side reduction before the shuffle."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    max_by,
    min_by,
    negative,
    struct,
    when,
)

from landfall import settings
from landfall.functions.temperatures import rounded_mean, to_degrees
from landfall.functions.text import ColumnOrName
from landfall.operators import kernels

_CHUNK_BYTES = 16 * 2**20

# Types that Arrow can group by and that round-trip unchanged.
_FLAT_TYPES = set(
    "string binary boolean byte short integer long float double decimal date timestamp "
    "timestamp_ntz".split()
)


def count_by(df: DataFrame, *keys: ColumnOrName, name: str = "n") -> DataFrame:
    """Count the rows for each combination of ``keys``."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def group_by_high_cardinality(
    df: DataFrame,
    keys: Sequence[str],
    source_row_count: int,
    chunk_bytes: int = _CHUNK_BYTES,
) -> GroupedData:
    """Group by high-cardinality keys. Each grouped row represents ``copies`` identical rows.

    A plain ``groupBy`` holds every key that a map task reads, and then a fixed fraction of all keys
    per reducer. Here duplicates are pre-aggregated per chunk, which is enough to mitigate a hot key,
    and the partition count scales with ``source_row_count``, the size of the table behind ``df``.
    """
    partial_counts = count_by(df, *df.columns, name="copies")
    if all(field.dataType.typeName() in _FLAT_TYPES for field in df.schema):
        pre_aggregate = partial(kernels.count_chunk_copies, chunk_bytes=chunk_bytes)
        partial_counts = df.mapInArrow(pre_aggregate, partial_counts.schema)
    return _repartition_and_group(partial_counts, keys, source_row_count)


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per zero-based ``column_no`` and ``value``, including nulls.

    Works like :func:`group_by_high_cardinality`, pre-aggregating values before unpivoting them.
    """
    common_type = df.select(array(*columns)).schema[0].dataType.elementType
    cast_df = df.select(
        *(col(c).cast(common_type).alias(f"c{i}") for i, c in enumerate(columns))
    )
    pre_aggregate = partial(kernels.count_chunk_values, chunk_bytes=_CHUNK_BYTES)
    partial_counts = cast_df.mapInArrow(
        pre_aggregate,
        f"column_no int, value {common_type.simpleString()}, copies bigint",
    )
    return _repartition_and_group(
        partial_counts, ["column_no", "value"], df.count()
    ).agg(F.sum("copies").alias("n"))


def _repartition_and_group(
    df: DataFrame, keys: Sequence[str], source_row_count: int
) -> GroupedData:
    spark = df.sparkSession
    num_partitions = math.ceil(source_row_count / settings.get_rows_per_task(spark))
    min_partitions = min(
        spark.sparkContext.defaultParallelism, settings.get_shuffle_partitions(spark)
    )
    return df.repartition(max(num_partitions, min_partitions), *keys).groupBy(*keys)


def global_sum(df: DataFrame, column: str) -> Column:
    """Return the sum of a column over all of ``df`` as a scalar subquery for any DataFrame."""
    return df.agg(F.sum(column)).scalar()


def find_duplicate_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return duplicate keys with their row count ``n``. Null is treated as a regular key."""
    return count_by(df, *keys).filter("n > 1")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest count, breaking ties by the smallest value."""
    return min_by(
        value_col, when(isnotnull(value_col), struct(negative(count_col), value_col))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` with nulls first."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str,
) -> DataFrame:
    """Return the top ``k`` rows for each key, with a 1-based row number in column ``name``.

    Spark also applies the row number limit before the shuffle, so a task receives at most
    ``k`` rows per key from each upstream task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= k)


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact percentiles per key from a histogram with value counts in ``n``.

    Uses the nearest-rank method: percentile p is the smallest value that at least p percent of the
    non-null values do not exceed. Each key needs one row per distinct value, regardless of the
    counts. Additional ``aggregates`` over the histogram require no extra shuffle.
    """
    weight = F.sum(when(isnotnull(value_col), col("n")))
    window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {"_upto": weight.over(window), "_all": weight.over(full_window)}
    )
    percentile_exprs = (
        F.min(when(expr(f"_upto * 100 >= _all * {percent}"), col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    )
    return ranked.groupBy(*keys).agg(*aggregates, *percentile_exprs)


def group_stats(df: DataFrame, keys: Sequence[str], hundredths_col: str) -> DataFrame:
    """Compute the count, minimum, exact mean and maximum of non-null temperatures per key."""
    return df.groupBy(*keys).agg(
        count(hundredths_col).alias("readings"),
        to_degrees(F.min(hundredths_col)).alias("min_temp"),
        to_degrees(rounded_mean(F.sum(hundredths_col), count(hundredths_col))).alias(
            "avg_temp"
        ),
        to_degrees(F.max(hundredths_col)).alias("max_temp"),
    )
