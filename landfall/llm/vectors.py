"""Shared utilities for embedding operators."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, size

# A null element makes array_contains return null, and Spark orders NaN above infinity.
_IS_FINITE_NONZERO = """
    NOT array_contains(embedding, float('-inf')) AND array_max(embedding) < float('inf')
    AND (array_min(embedding) <> 0 OR array_max(embedding) <> 0)"""

_VALUES_PER_PART = 2**24


@dataclass(frozen=True)
class Vectors:
    """The ``(vec_id, embedding)`` rows valid for cosine similarity, and their filter predicate."""

    rows: DataFrame
    holds: Column
    count: int
    dimensions: int

    @classmethod
    def of(cls, df: DataFrame, dimensions: int | None = None) -> "Vectors":
        """Filter out rows with a null id, and vectors that are null, zero or not entirely finite.

        Also drops vectors whose length differs from ``dimensions`` (default: the most common).
        """
        is_valid = expr(f"vec_id IS NOT NULL AND {_IS_FINITE_NONZERO}")
        length = size("embedding")
        is_eligible = (
            is_valid if dimensions is None else is_valid & (length == dimensions)
        )
        length_counts = df.filter(is_eligible).groupBy(length.alias("length")).count()
        dimensions, count = length_counts.orderBy(desc("count"), "length").first() or (
            0,
            0,
        )
        predicate = is_valid & (length == dimensions)
        valid_df = df.filter(predicate).select(
            col("vec_id").cast("bigint"), "embedding"
        )
        return cls(valid_df, predicate, count, dimensions)

    def parts(self, max_rows: int) -> int:
        """Return the number of partitions needed for each to fit in a task at any dimensionality."""
        num_values = self.count * self.dimensions
        return max(
            math.ceil(self.count / max_rows),
            math.ceil(num_values / _VALUES_PER_PART),
            1,
        )


def embeddings_to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of 2 to keep squares in range."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row so that dot products equal cosine similarities."""
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Equal rows give bit-identical results at any position."""
    return np.einsum("...d,...d->...", a, b)
