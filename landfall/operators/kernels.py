"""NumPy and Arrow kernels that run inside Python tasks.

The module is pickled by value, so executors do not need this package installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_copies(
    batches: Iterator[pa.RecordBatch | pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct rows of each batch, with their occurrence counts in ``copies``."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "copies"}
        )
        yield from counts.to_batches()


def count_chunk_copies(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`count_copies` to multi-batch chunks to collapse more duplicates."""
    return count_copies(_iter_chunks(batches, chunk_bytes))


def count_chunk_values(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-column value counts for each chunk as ``(column_no, value, copies)``."""
    for chunk in _iter_chunks(batches, chunk_bytes):
        for column_index, column in enumerate(chunk.columns):
            values, counts = pc.value_counts(column).flatten()
            indices = pa.array(np.full(len(values), column_index, np.int32))
            yield pa.record_batch(
                [indices, values, counts], ["column_no", "value", "copies"]
            )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    chunk, size_bytes = [], 0
    for batch in batches:
        chunk.append(batch)
        size_bytes += batch.get_total_buffer_size()
        if size_bytes >= chunk_bytes:
            yield pa.Table.from_batches(chunk)
            chunk, size_bytes = [], 0
    if chunk:
        yield pa.Table.from_batches(chunk)


def contract_links(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``(node, parent)`` edges with edges to the smallest node reachable within a chunk."""
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_size:
            yield _contract_edges(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _contract_edges(pa.Table.from_batches(chunk))


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each ``(src, dst)`` pair in place. ``roots`` maps nodes to their set's smallest node."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("node", "parent")
    )
    roots = np.arange(len(nodes))
    merge_roots(roots, src, dst)
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(roots[children])], ["node", "parent"]
    )


def find_steps(
    batches: Iterator[pa.RecordBatch],
    common: dict[int, float],
    min_witnesses: int,
    min_length: int,
    min_score: float,
    min_height: float,
) -> Iterator[pa.RecordBatch]:
    """Detect step changes in each row's ``series`` against its reference series (``witnesses``).

    A series is an ordered list of ``(at, value)`` with integer times, and a step is ``(at,
    height)``. ``common`` maps each time to the baseline shared by all series. The ``steps`` column
    is null if the baseline covers too few of a series' times.
    """
    steps_type = pa.list_(pa.struct([("at", pa.int32()), ("height", pa.float64())]))
    for batch in batches:
        steps = []
        for series, references in zip(batch["series"], batch["witnesses"]):
            times, residuals = _compute_residuals(
                series, references, common, min_witnesses
            )
            if len(times) < 2 * min_length:
                steps.append(None)
                continue
            changepoints = _steps(residuals, min_length, min_score, min_height)
            steps.append([(times[index], height) for index, height in changepoints])
        keys = batch.drop_columns(["series", "witnesses"])
        yield keys.append_column("steps", pa.array(steps, steps_type))


def _compute_residuals(
    series: pa.ListScalar,
    references: pa.ListScalar,
    common: dict[int, float],
    min_witnesses: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the times with a baseline, and the residuals net of the baseline and the references.

    The median of the reference series is weighted by how well it tracks the series' first
    differences, which a step change barely affects. Nearby references therefore get full weight,
    and unrelated ones get none.
    """
    times, values = (column.to_numpy() for column in series.values.flatten())
    baseline = np.array([common.get(time, np.nan) for time in times.tolist()])
    times, values, baseline = (
        column[~np.isnan(baseline)] for column in (times, values - baseline, baseline)
    )
    aligned = np.full((len(times), len(references)), np.inf)
    for column, reference in zip(aligned.T, references):
        ref_times, ref_values = (
            field.to_numpy() for field in reference.values.flatten()
        )
        _, idx, ref_idx = np.intersect1d(
            times, ref_times, assume_unique=True, return_indices=True
        )
        column[idx] = ref_values[ref_idx] - baseline[idx]
    aligned.sort()
    counts = np.isfinite(aligned).sum(axis=1)
    medians = np.zeros(len(times))
    rows = np.flatnonzero(counts >= min_witnesses)
    medians[rows] = (
        aligned[rows, (counts[rows] - 1) // 2] + aligned[rows, counts[rows] // 2]
    ) / 2

    residuals = values - np.linspace(0, 1, 11)[:, None] * medians
    return times, residuals[np.abs(np.diff(residuals)).sum(axis=1).argmin()]


def _steps(
    values: np.ndarray, min_length: int, min_score: float, min_height: float
) -> list[tuple[int, float]]:
    """Return the ``(index, height)`` of each sustained mean shift, using binary segmentation.

    Each segment is split where the t-statistic between its two parts peaks. Changepoints below
    ``min_height`` once their neighbours are known are then pruned, smallest first.
    """
    # Winsorize the most extreme values, which are too few to form a segment of their own.
    num_outliers = min_length // 4
    sorted_values = np.sort(values)
    values = values.clip(sorted_values[num_outliers], sorted_values[-1 - num_outliers])

    changepoints, segments = [], [(0, len(values))]
    while segments:
        start, end = segments.pop()
        size = end - start
        if size < 2 * min_length:
            continue
        centred = values[start:end] - values[start:end].mean()
        left_sizes = np.arange(min_length, size - min_length + 1)
        explained_ss = (
            np.cumsum(centred)[left_sizes - 1] ** 2
            * size
            / (left_sizes * (size - left_sizes))
        )
        residual_variance = (centred @ centred - explained_ss.max()) / (size - 2)
        if explained_ss.max() > min_score**2 * max(residual_variance, 1e-12):
            changepoint = start + int(left_sizes[explained_ss.argmax()])
            changepoints.append(changepoint)
            segments += [(start, changepoint), (changepoint, end)]

    changepoints.sort()
    while changepoints:
        heights = np.diff(
            [segment.mean() for segment in np.split(values, changepoints)]
        )
        if np.abs(heights).min() >= min_height:
            return list(zip(changepoints, heights.tolist()))
        del changepoints[np.abs(heights).argmin()]
    return []
