"""Approximate nearest neighbour search using multi-probe p-stable LSH (Lv et al., 2007).

Unit vectors are projected onto Gaussian directions and quantized into slots; each table's bucket is
a tuple of slots. A query probes its own buckets, then buckets one slot away in some directions,
ordered by boundary distance across all tables. Candidates are ranked by exact cosine similarity.

Rows are hash-partitioned into shards by id, so a skewed bucket cannot overload a task. Every query
block searches every shard.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from landfall import settings
from landfall.llm.arrays import (
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from landfall.llm.tables import read_table
from landfall.llm.vectors import (
    Vectors,
    embeddings_to_matrix,
    rowwise_dot,
    normalize_rows,
)

log = logging.getLogger(__name__)

_PROBE_BATCH_SIZE = 32
_HASH_BATCH_SIZE = 2048
_MAX_PROBES_PER_TABLE = 256


@dataclass(frozen=True)
class SearchOptions:
    """Settings for the LSH index, task sizing and recall tuning."""

    tables: int = 32
    hashes_per_table: int = 14
    shard_rows: int = 32_768
    block_queries: int = 8_192
    audit_queries: int = 200
    audit_recall: float = 0.96


@dataclass(frozen=True)
class Hashing:
    """LSH hash functions, with a shared slot ``width`` and the total ``probes`` per query."""

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    width: float = 1.0
    probes: int = 1

    @classmethod
    def draw(cls, dimensions: int, options: SearchOptions) -> "Hashing":
        """Sample random projections, using a fixed seed for reproducibility."""
        rng = np.random.default_rng(0)
        shape = (options.tables, options.hashes_per_table)
        factors = rng.integers(2**63, size=shape) | 1
        return cls(rng.normal(size=(dimensions, *shape)), rng.random(shape), factors)

    def buckets(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket key per table and its position in each slot (0 to 1)."""
        projections = (
            np.tensordot(unit_vectors, self.directions, 1) / self.width + self.shifts
        )
        slots = np.floor(projections).astype(np.int64)
        # The squared factor is a per-table salt that avoids key collisions between tables.
        keys = np.einsum("ntk,tk->nt", slots, self.factors) + self.factors[:, 0] ** 2
        return keys, projections - slots

    def probe_order(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's probe sequence, ordered by squared distance to the boundaries crossed.

        Perturbations are expanded one direction at a time. Crossing another boundary never lowers
        the cost, so pruning to the lowest costs at each step preserves the lowest overall.
        """
        num_tables, num_hashes = self.factors.shape
        beam_width = min(2 * math.ceil(self.probes / num_tables), 3**num_hashes)
        for start in range(0, len(unit_vectors), _PROBE_BATCH_SIZE):
            keys, slot_positions = self.buckets(
                unit_vectors[start : start + _PROBE_BATCH_SIZE]
            )
            keys, costs = keys[..., None], np.zeros((*keys.shape, 1), np.float32)
            for i in range(num_hashes):
                step = self.factors[:, i, None]
                pos = slot_positions[..., i, None].astype(np.float32)
                keys = np.concatenate([keys, keys - step, keys + step], axis=2)
                costs = np.concatenate(
                    [costs, costs + pos**2, costs + (1 - pos) ** 2], axis=2
                )
                if costs.shape[2] > beam_width:
                    best = np.argpartition(costs, beam_width, axis=2)[..., :beam_width]
                    keys, costs = (
                        np.take_along_axis(x, best, 2) for x in (keys, costs)
                    )
            for query_keys, query_costs in zip(keys, costs):
                yield query_keys.take(np.argsort(query_costs, axis=None)[: self.probes])


def nearest_neighbours(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Find the approximate ``k`` nearest corpus rows for each ``(vec_id, embedding)`` query.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (cosine similarity in
    double precision); ties go to the smaller id. Rows with the query's own id are excluded, and a
    query gets fewer than ``k`` results only if there are too few eligible rows.

    Rows filtered out by :meth:`Vectors.of` are skipped. Duplicate ids count once, with their
    highest score. Other columns are ignored. If either input is empty, the result is empty.
    """
    corpus = Vectors.of(corpus_df)
    queries = Vectors.of(queries_df, corpus.dimensions)
    hashing, recall = tune_hashing(corpus, queries, k, options)
    log.info(
        "%d probes of width %.2f recall %.3f", hashing.probes, hashing.width, recall
    )
    num_partitions = settings.get_shuffle_partitions(corpus_df.sparkSession)
    num_shards = corpus.parts(options.shard_rows)
    num_blocks = queries.parts(options.block_queries)

    def assign_tiles(
        vectors: Vectors,
        part_col: str,
        num_parts: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
        return vectors.rows.withColumns(
            {part_col: pmod(F.hash("vec_id"), lit(num_parts)), replica_col: replica_id}
        )

    shards_df = assign_tiles(
        corpus, "shard", num_shards, "block", num_blocks
    ).withColumn("is_query", lit(False))
    blocks_df = assign_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).withColumn("is_query", lit(True))
    tiles = (
        shards_df.unionByName(blocks_df)
        .repartition(num_partitions, "shard", "block")
        .groupBy("shard", "block")
    )
    candidates_df = tiles.applyInArrow(
        lambda tile: _search_shard(tile, hashing, k),
        "query_id bigint, vec_id bigint, score double",
    )
    deduped_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return _top_k_per_query(deduped_df, k).select("query_id", "rank", "vec_id", "score")


def tune_hashing(
    corpus: Vectors, queries: Vectors, k: int, options: SearchOptions
) -> tuple[Hashing, float]:
    """Tune slot width and probe count for ``audit_recall``; also return the measured recall.

    Ground truth comes from a brute-force search for up to ``audit_queries`` queries. The slot width
    starts at three times the neighbour distance and grows if probing alone misses the target.
    """
    hashing = Hashing.draw(corpus.dimensions, options)
    sample = (
        queries.rows.orderBy(xxhash64("vec_id")).limit(options.audit_queries).toArrow()
    )
    ground_truth = _find_exact_neighbours(corpus, sample, k) if len(sample) else []
    if not len(ground_truth):
        return hashing, 1.0

    query_vectors = normalize_rows(embeddings_to_matrix(sample["embedding"]))
    query_indices = ground_truth["query_id"].to_numpy()
    neighbours = normalize_rows(embeddings_to_matrix(ground_truth["embedding"]))
    radius = np.quantile(
        np.linalg.norm(neighbours - query_vectors[query_indices], axis=1),
        options.audit_recall,
    )
    max_probes = _MAX_PROBES_PER_TABLE * options.tables
    hashing = replace(hashing, width=max(3 * radius, 0.01), probes=max_probes)
    while True:
        neighbour_keys = hashing.buckets(neighbours)[0]
        probes_needed = np.full(len(query_indices), np.inf)
        for query_idx, probe_keys in enumerate(hashing.probe_order(query_vectors)):
            for pair in np.flatnonzero(query_indices == query_idx):
                probes_needed[pair] = min(
                    np.flatnonzero(np.isin(probe_keys, neighbour_keys[pair])) + 1,
                    default=np.inf,
                )
        probes = np.sort(probes_needed)[
            math.ceil(options.audit_recall * len(probes_needed)) - 1
        ]
        if probes <= max_probes:
            probes = max(int(probes), options.tables)
            return replace(hashing, probes=probes), float(
                np.mean(probes_needed <= probes)
            )
        hashing = replace(hashing, width=1.25 * hashing.width)


def _top_k_per_query(scored_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored_df.withColumn("rank", rank).filter(col("rank") <= k)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest-scoring distinct ids."""
    pool_size = k
    while True:
        cutoff = (
            np.partition(scores, -pool_size)[-pool_size]
            if pool_size < len(scores)
            else -np.inf
        )
        indices = np.flatnonzero(scores >= cutoff)
        indices = indices[np.lexsort((ids[indices], -scores[indices]))]
        indices = indices[np.sort(np.unique(ids[indices], return_index=True)[1])]
        if len(indices) >= k or pool_size >= len(scores):
            return indices[:k]
        pool_size *= 4


def _find_exact_neighbours(corpus: Vectors, sample: pa.Table, k: int) -> pa.Table:
    """Return each query's exact neighbours with embeddings; ``query_id`` indexes ``sample``."""
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = normalize_rows(embeddings_to_matrix(sample["embedding"]))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            scores = (
                query_vectors
                @ normalize_rows(embeddings_to_matrix(batch["embedding"])).T
            )
            candidates = [np.flatnonzero(ids != query_id) for query_id in query_ids]
            top_k = [
                idx[_top_k_indices(query_scores[idx], ids[idx], k)]
                for query_scores, idx in zip(scores, candidates)
            ]
            query_indices = offsets_to_parent_indices(
                counts_to_offsets(list(map(len, top_k)))
            )
            row_indices = np.concatenate(top_k)
            neighbours = batch.take(row_indices).append_column(
                "query_id", pa.array(query_indices)
            )
            yield neighbours.append_column(
                "score", pa.array(scores[query_indices, row_indices])
            )

    corpus_df = corpus.rows.withColumn(
        "embedding", col("embedding").cast("array<double>")
    )
    schema = "vec_id bigint, embedding array<double>, query_id bigint, score double"
    return _top_k_per_query(corpus_df.mapInArrow(search_batches, schema), k).toArrow()


class _LshIndex:
    """LSH tables for one shard, stored as a single sorted array of bucket keys."""

    def __init__(self, unit_vectors: np.ndarray, hashing: Hashing):
        batches = np.array_split(
            unit_vectors, len(unit_vectors) // _HASH_BATCH_SIZE + 1
        )
        keys = np.concatenate([hashing.buckets(batch)[0] for batch in batches])
        order = np.argsort(keys, axis=None)
        self._size = len(unit_vectors)
        self._rows = order // keys.shape[1]
        self._keys = keys.take(order)

    def met(self, probe_keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in any probed bucket."""
        probe_keys, is_candidate = np.sort(probe_keys), np.zeros(self._size, bool)
        starts, ends = (
            np.searchsorted(self._keys, probe_keys, side) for side in ("left", "right")
        )
        is_candidate[self._rows[concat_ranges(starts, ends - starts)]] = True
        return is_candidate


def _search_shard(tile: pa.Table, hashing: Hashing, k: int) -> pa.Table:
    """Return the top ``k`` candidates in a shard for each query in a block.

    In the first shard, a query with fewer than ``k`` candidates falls back to a full shard scan.
    """
    queries = tile.filter(tile["is_query"])
    shard = tile.filter(pc.invert(tile["is_query"]))
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(shard):
        query_vectors, shard_vectors = (
            normalize_rows(embeddings_to_matrix(table["embedding"]))
            for table in (queries, shard)
        )
        query_ids = queries["vec_id"].to_numpy()
        ids = shard["vec_id"].to_numpy()
        index = _LshIndex(shard_vectors, hashing)
        is_first_shard = tile["shard"][0].as_py() == 0
        for query_id, query, probe_keys in zip(
            query_ids, query_vectors, hashing.probe_order(query_vectors)
        ):
            for is_candidate in (index.met(probe_keys), True):
                candidates = np.flatnonzero(is_candidate & (ids != query_id))
                scores = rowwise_dot(shard_vectors.take(candidates, 0), query)
                top_k = _top_k_indices(scores, ids[candidates], k)
                if len(top_k) == k or not is_first_shard:
                    break
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose ``vec_id`` is a multiple of 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id % 50 = 0"))
