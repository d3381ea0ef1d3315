"""Convert between Arrow batches and flat NumPy arrays inside a task.

A list of lists is represented as a flat array of values plus an ``offsets`` array, which holds the
start index of each list followed by the end index of the last.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Array routines need roughly 30 times the input text size in working memory.
SLICE_BYTES = 2**21


def in_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes in ``column``."""
    for batch in batches:
        _, offsets = get_bytes_and_offsets(batch[column])
        boundaries = np.append(run_starts(offsets[:-1] // size), len(batch))
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one list."""
    buffers = [
        (offsets * values.itemsize).astype(np.int64),
        np.ascontiguousarray(values),
    ]
    buffers = [None, *map(pa.py_buffer, buffers)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def positions_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    return concat_ranges(0, np.diff(run_starts(values), append=len(values)))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values using the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes
