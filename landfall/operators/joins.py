"""Equi-joins of large tables whose keys may be skewed."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, explode, expr, lit, sequence

from landfall import settings
from landfall.operators.skew import compute_salt, estimate_salt_buckets
from landfall.sources.workspace import checkpoint_dataframe

_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")

# Hash table overhead per row and per field, excluding the values themselves.
_ROW_BYTES = 48
_FIELD_BYTES = 8

# Bloom filter size in 64-bit words; about 50 MB as a broadcast hash table.
_FILTER_WORDS = 2**20


def _add_salt(
    rows: DataFrame, other: DataFrame, on: list[str], salt_col: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``rows`` and replicate the matching rows of ``other`` per salt bucket.

    Returns both DataFrames and their join keys.
    """
    num_buckets = estimate_salt_buckets(rows, on)
    if num_buckets is None:
        return rows, other, on
    salted = rows.withColumn(salt_col, compute_salt(rows, num_buckets))
    replicated = other.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1)))
    return salted, replicated, [*on, salt_col]


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` across as many tasks as it needs.

    ``lookup`` should have few rows per key. Only its rows for hot keys are replicated.
    """
    if how not in _SALTABLE_JOINS:
        raise ValueError(f"cannot salt a {how} join")
    rows, lookup, join_keys = _add_salt(rows, lookup, list(on), "_salt")
    return rows.join(lookup, join_keys, how).drop("_salt")


def doubly_salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a salted inner join that handles hot keys on either or both sides."""
    left, right, join_keys = _add_salt(left, right, list(on), "_left_salt")
    right, left, join_keys = _add_salt(right, left, join_keys, "_right_salt")
    return left.join(right, join_keys).drop("_left_salt", "_right_salt")


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table, such as a code list or summary, and whether to broadcast it."""

    rows: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Checkpoint ``rows`` and compare the estimated size with the broadcast threshold."""
        rows = checkpoint_dataframe(rows)
        overhead = _ROW_BYTES + _FIELD_BYTES * len(rows.columns)
        size_bytes = rows.selectExpr(
            f"sum(octet_length(string(struct(*))) + {overhead})"
        ).first()[0]
        return cls(
            rows,
            (size_bytes or 0) <= settings.get_broadcast_threshold(rows.sparkSession),
        )

    def part(self, condition: Column, *columns: Column) -> "Lookup":
        """Filter and project the lookup table without re-estimating its size."""
        return replace(self, rows=self.rows.filter(condition).select(*columns))

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` with the table: by broadcast if it fits, else by :func:`salted_join`."""
        if self.fits_broadcast:
            return rows.join(broadcast(self.rows), list(on), how)
        return salted_join(rows, self.rows, on, how)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of join keys, used to avoid shuffling rows that cannot match.

    It has at most ``_FILTER_WORDS`` rows regardless of the key count, so it can always be broadcast.
    Beyond about ten million keys the false positive rate rises, which affects only performance.
    """

    words: DataFrame
    on: Sequence[str]

    @classmethod
    def of(cls, keys: DataFrame, on: Sequence[str]) -> "KeyFilter":
        """Build a filter from the ``on`` columns of ``keys``. Probe rows need the same key types."""
        word_index, bitmask = _bloom_filter_bits(on)
        words = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        return cls(checkpoint_dataframe(words), on)

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column indicating whether the filter might contain the row's key."""
        word_index, bitmask = _bloom_filter_bits(self.on)
        joined = rows.join(broadcast(self.words), word_index == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined.select(*rows.columns, may_match.alias(name))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        flagged = self.flag(rows, "_passes")
        may_match = col("_passes")
        return flagged.filter(may_match).select(rows.columns), flagged.filter(
            ~may_match
        ).select(rows.columns)


def _bloom_filter_bits(on: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its three-bit mask within that word."""
    hash_sql = f"xxhash64({', '.join(on)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int({hash_sql} >> {shift} & 63))" for shift in (40, 46, 52)
    )
    return expr(f"pmod({hash_sql}, {_FILTER_WORDS})"), expr(mask_sql)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a broadcast join if ``lookup`` is small enough, and a salted join otherwise."""
    return Lookup.of(lookup).attach(rows, on, how)
