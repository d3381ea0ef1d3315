"""Detect and salt hot keys that have too many rows for one task."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from landfall import settings

# A key is hot once it has a quarter of the rows of an average shuffle partition.
_HOT_KEYS_PER_TASK = 4

# Expected number of sampled rows for the smallest hot key.
_SAMPLE_HITS = 50

# Bucket counts are 4, 16, 64, ..., so that each row is checked against only a few IN lists.
_SALT_BUCKETS_BASE = 4


def estimate_salt_buckets(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Estimate the number of salt buckets for each row's key; return ``None`` if no key is hot.

    The expression works on any DataFrame with ``keys``. Keys are counted on a sample and identified
    by hash, so the estimate may be off, which affects partition balance but never correctness. At
    most four hashes per shuffle partition are collected to the driver.
    """
    spark = df.sparkSession
    num_partitions = settings.get_shuffle_partitions(spark)
    min_rows = settings.get_hot_key_threshold(spark)
    max_hot_keys = _HOT_KEYS_PER_TASK * num_partitions
    fraction = min(1.0, _SAMPLE_HITS / min_rows)
    # Cast to string so that hashes match across DataFrames whose key types differ in width.
    fingerprint = xxhash64(*(col(key).cast("string") for key in keys))

    sample = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(fingerprint.alias("fingerprint"))
    )
    counts = sample.rollup("fingerprint").count().orderBy(desc("count"), "fingerprint")
    top_counts = dict(counts.take(max_hot_keys + 1))
    sample_size = top_counts.pop(None, 0)
    bucket_size = max(min_rows * fraction, sample_size / max_hot_keys)

    tiers = defaultdict(list)
    for key, count in top_counts.items():
        if count >= bucket_size:
            exponent = math.floor(math.log(count / bucket_size, _SALT_BUCKETS_BASE)) + 1
            tiers[_SALT_BUCKETS_BASE**exponent].append(key)
    if not tiers:
        return None
    tier_exprs = (
        when(fingerprint.isin(hashes), num_buckets)
        for num_buckets, hashes in tiers.items()
    )
    return coalesce(*tier_exprs, lit(1))


def compute_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return each row's salt, in the range ``[0, num_buckets)``.

    The salt is deterministic, because a retried task must send its rows to the same partitions.
    Hashing the partition ID helps spread even rows that are identical in every column.
    """
    return pmod(F.hash(spark_partition_id(), *df.columns), num_buckets)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or ``None`` if there are none."""
    num_buckets = estimate_salt_buckets(df, keys)
    return None if num_buckets is None else num_buckets > 1
