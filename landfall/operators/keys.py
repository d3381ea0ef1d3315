"""Gapless surrogate keys."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
)

from landfall.sources.workspace import materialize

# monotonically_increasing_id() stores the row offset in these low bits and the partition ID above.
_ROW_OFFSET_BITS = 33


def add_surrogate_key(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str] = (),
    start: int = 1,
    step: int = 1,
    scratch: str | None = None,
) -> DataFrame:
    """Prepend a surrogate key column with the values ``start``, ``start + step``, and so on.

    The rows are shuffled only if ``order_by`` is given. See :func:`number_rows`.
    """
    if order_by:
        # Break ties by source partition so that equal values can span several range partitions.
        with_partition_id = df.withColumn("_source", spark_partition_id())
        df = with_partition_id.orderBy(*order_by, "_source").drop("_source")
    numbered, _ = number_rows(df, key_col, scratch)
    return numbered.withColumn(key_col, start + step * col(key_col))


def number_rows(
    df: DataFrame,
    index_col: str,
    scratch: str | None = None,
    deterministic: bool = False,
) -> tuple[DataFrame, int]:
    """Prepend a zero-based row index, and return the DataFrame and its row count.

    Rows are numbered within each partition, then offset by the cumulative partition counts. They
    are materialized between the two steps, in ``scratch`` if given, so that a task retry cannot
    assign different numbers. This is skipped if the input is ``deterministic``: read from immutable
    files and not shuffled since.
    """
    with_ids = df.withColumn("_id", monotonically_increasing_id())
    if not deterministic:
        with_ids = materialize(with_ids, scratch)
    partition_id = shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    counts = dict(with_ids.groupBy(partition_id).count().collect())
    partitions = range(max(counts, default=0) + 1)
    *offsets, total = accumulate(
        (counts.get(partition, 0) for partition in partitions), initial=0
    )
    # Pass a single string, because a list literal costs one JVM call per element.
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    row_index = offset_array[partition_id] + col("_id") % 2**_ROW_OFFSET_BITS
    return with_ids.select(row_index.alias(index_col), *df.columns), total
