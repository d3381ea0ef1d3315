"""Cube aggregation with exact distinct counts."""

import itertools
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    explode,
    expr,
    flatten,
    from_json,
    lit,
    transform,
)

from landfall.operators.aggregates import count_by
from landfall.operators.rows import select_with_pushdown_barrier

ALL = "all"

_WORD_BITS = 64


def cube_counts(
    df: DataFrame, dimensions: Mapping[str, Sequence[str]], item_col: str
) -> DataFrame:
    """Count ``rows`` and distinct non-null ``items`` for every cell and every subtotal.

    ``dimensions`` lists all the values of each column. Subtotals use ``all`` for rolled-up columns.

    Spark's built-in ``cube`` shuffles each item once per subtotal that includes it. Here each item
    is shuffled once, to build a bitmask of the cells in which it occurs. Items are then counted by
    mask, and only those counts are exploded into subtotals.
    """
    cells = list(itertools.product(*dimensions.values()))
    rollups = [
        list(itertools.product(*((value, ALL) for value in cell))) for cell in cells
    ]
    rollups_by_cell = from_json(lit(json.dumps(rollups)), "array<array<array<string>>>")

    cell_idx = lit(0)
    for name, values in dimensions.items():
        cell_idx = (
            cell_idx * len(values) + array_position(lit(list(values)), col(name)) - 1
        )
    cell_items = select_with_pushdown_barrier(
        df, cell_idx.cast("int").alias("cell"), col(item_col).alias("item")
    )

    mask_words = (
        expr(
            f"bit_or(if(cell div {_WORD_BITS} = {word}, shiftleft(1L, cell % {_WORD_BITS}), 0))"
        )
        for word in range(len(cells) // _WORD_BITS + 1)
    )
    masks = (
        cell_items.filter("item IS NOT NULL")
        .groupBy("item")
        .agg(array(*mask_words).alias("mask"))
    )
    cells_in_mask = (
        f"filter(sequence(0, {len(cells) - 1}),"
        f" c -> getbit(mask[int(c div {_WORD_BITS})], c % {_WORD_BITS}) = 1)"
    )
    item_counts = count_by(masks, "mask")
    item_counts = item_counts.selectExpr(
        f"{cells_in_mask} AS cells", "0L AS rows", "n AS items"
    )
    row_counts = count_by(df, cell_idx.cast("int").alias("cell"))
    row_counts = row_counts.selectExpr(
        "array(cell) AS cells", "n AS rows", "0L AS items"
    )

    group_keys = array_distinct(
        flatten(transform("cells", lambda cell: rollups_by_cell[cell]))
    )
    return (
        row_counts.unionByName(item_counts)
        .withColumn("total", explode(group_keys))
        .groupBy(*(col("total")[i].alias(name) for i, name in enumerate(dimensions)))
        .agg(F.sum("rows").alias("rows"), F.sum("items").alias("items"))
    )
