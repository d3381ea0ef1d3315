"""Find duplicate hashes across a large corpus.

Most shingles in a corpus are unique, and one Spark row each would take several times the size of
the text. They are shuffled as packed arrays instead, and only duplicates are expanded into rows.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall import settings
from landfall.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    in_slices,
    splitmix64,
    run_starts,
)
from landfall.llm.memory import releasing

# Each entry consists of a hash key, an owner ID and a caller-defined 32-bit tag.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]

_FIELDS = {"key": np.int64, "owner": np.int64, "tag": np.int32, "state": np.int8}
_ALONE, _FIRST, _LATER = range(3)

# Target upper bound on the entries a task holds in memory at once.
_ENTRIES_PER_BUCKET = 3_000_000


def repeated_keys(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    expected_entries: int,
) -> DataFrame:
    """Return the entries ``(key, owner, tag)`` whose key occurs more than once.

    ``extract_entries`` returns the entries for a batch of ``docs``, which must have a ``text``
    column. An extra ``is_first`` column flags the entry with the smallest owner and tag per key.

    For each input slice, a task sends one entry per key to that key's bucket. The rest are known
    duplicates and are partitioned by owner, so a key that appears in every document causes no
    skew. ``expected_entries`` only determines the number of buckets.
    """
    num_partitions = settings.get_shuffle_partitions(docs.sparkSession)
    num_buckets = num_partitions * max(
        1, math.ceil(expected_entries / _ENTRIES_PER_BUCKET / num_partitions)
    )

    @releasing
    def bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield _pack_by_bucket(extract_entries(batch), num_buckets)

    # Sort so that a retried task produces the same slices and bucket assignments.
    sorted_docs = docs.sortWithinPartitions(*docs.columns)
    packed = sorted_docs.mapInArrow(
        bucket_entries, "bucket int, " + ", ".join(f"{f} binary" for f in _FIELDS)
    )
    by_bucket = packed.repartitionById(num_partitions, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        _find_bucket_duplicates, "key bigint, owner bigint, tag int, is_first boolean"
    )


def _classify_entries(
    key: np.ndarray, owner: np.ndarray, tag: np.ndarray
) -> np.ndarray:
    """Classify each entry as the only, first or a later occurrence of its key in these arrays."""
    order = np.argsort(key)
    same_as_next = np.diff(key[order]) == 0
    states = np.full(len(key), _ALONE, np.int8)
    if not same_as_next.any():
        return states
    dup_idx = order[np.append(same_as_next, False) | np.append(False, same_as_next)]
    states[dup_idx] = _LATER
    for values in (owner, tag):
        starts = run_starts(key[dup_idx])
        minima = np.minimum.reduceat(values[dup_idx], starts)
        dup_idx = dup_idx[
            values[dup_idx] == np.repeat(minima, np.diff(starts, append=len(dup_idx)))
        ]
    states[dup_idx[run_starts(key[dup_idx])]] = _FIRST
    return states


def _pack_by_bucket(entries: Entries, num_buckets: int) -> pa.RecordBatch:
    """Pack the entries into one row per non-empty bucket."""
    key, owner, _ = entries
    states = _classify_entries(*entries)
    bucket = splitmix64(np.where(states == _LATER, owner, key)) % np.uint64(num_buckets)
    bucket = bucket.astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket, kind="stable")
    starts = run_starts(bucket[order])
    columns = [
        to_binary_array(
            values.astype(dtype, copy=False)[order], np.append(starts, len(order))
        )
        for values, dtype in zip((*entries, states), _FIELDS.values())
    ]
    return pa.record_batch(
        [bucket[order[starts]].astype(np.int32), *columns], ["bucket", *_FIELDS]
    )


@releasing
def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicates, unpacking incrementally to keep only one copy in memory."""
    buffers = {name: bytearray() for name in _FIELDS}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer.extend(get_bytes_and_offsets(batch[name])[0].data)
    key, owner, tag, map_states = (
        np.frombuffer(buffers[name], dtype) for name, dtype in _FIELDS.items()
    )
    states = np.maximum(map_states, _classify_entries(key, owner, tag))
    dup_idx = np.flatnonzero(states != _ALONE)
    columns = [key[dup_idx], owner[dup_idx], tag[dup_idx], states[dup_idx] == _FIRST]
    yield pa.record_batch(columns, ["key", "owner", "tag", "is_first"])
