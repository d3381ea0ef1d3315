"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated first. Each shard's index is then tuned for recall, and every
vector queries every shard. A task loads two shards and returns only link counts and a spanning
forest of the links between them, so a large cluster is never materialized as pairs. Search cost
scales with rows times shards, so make shards as large as task memory allows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

from landfall import settings
from landfall.llm.arrays import to_list_array, counts_to_offsets
from landfall.llm.hnsw import Graph
from landfall.llm.tables import read_table
from landfall.llm.vectors import (
    Vectors,
    embeddings_to_matrix,
    rowwise_dot,
    normalize_rows,
)
from landfall.operators.graphs import connected_components
from landfall.operators.joins import salted_join
from landfall.operators.kernels import merge_roots
from landfall.sources.workspace import Workspace

# A query with this many links may have more outside its beam, so it falls back to exact search.
_DENSE_NEIGHBOUR_THRESHOLD = 8

_DOUBLES_PER_BATCH = 2**21


@dataclass(frozen=True)
class GraphOptions:
    """Options for sharding, HNSW index construction and recall tuning."""

    shard_rows: int = 100_000
    min_shards: int = 3
    degree: int = 16
    build_beam: int = 40
    first_beam: int = 16
    audit_queries: int = 256
    audit_recall: float = 0.97


def find_embedding_duplicates(
    df: DataFrame, threshold: float = 0.95, options: GraphOptions = GraphOptions()
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose float64 cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether the row has that
    id). A pair is missed only if the searches in both directions miss it.

    Rows excluded by :meth:`Vectors.of` have no links and are kept. Duplicate rows link to each
    other like any identical vectors. Other columns are ignored; empty input gives no rows.
    """
    spark, vectors = df.sparkSession, Vectors.of(df)
    digest = expr("concat(hex(xxhash64(embedding)), ':', hex(xxhash64(1, embedding)))")
    hashed = vectors.rows.withColumn("digest", digest)
    distinct = hashed.groupBy("digest", "embedding").agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    )
    num_shards = max(options.min_shards, vectors.parts(options.shard_rows))
    with Workspace(spark) as workspace:
        nodes = workspace.store(
            _build_shard_indexes(distinct, num_shards, threshold, options)
        )
        matches = workspace.store(_search_shard_pairs(nodes, num_shards, threshold))
        components = connected_components(matches.select("vec_id", "parent"))
        link_counts = matches.groupBy("digest").agg(F.sum("links").alias("links"))
        labels = nodes.join(link_counts, "digest", "left").join(
            components.toDF("vec_id", "component"), "vec_id", "left"
        )
        labels = labels.selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        join_key = when(vectors.holds, digest).alias("digest")
        all_rows = df.select(col("vec_id").cast("bigint"), join_key)
        labelled = salted_join(all_rows, labels, ["digest"], "left").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return workspace.result(
            labelled.withColumn("kept", expr("vec_id <=> component_id"))
        )


@dataclass(frozen=True)
class _Shard:
    """A shard's float64 unit vectors, HNSW graph and search beam width."""

    units: np.ndarray
    graph: Graph
    beam: int

    @classmethod
    def read(cls, nodes: pa.Table) -> "_Shard":
        """Load a shard from its :func:`_build_shard_indexes` rows, sorted by ``place``."""
        unit_vectors = normalize_rows(embeddings_to_matrix(nodes["embedding"]))
        adjacency = nodes["neighbours"].combine_chunks()
        num_layers = adjacency.value_lengths().to_numpy()
        neighbours = (
            adjacency.flatten().flatten().to_numpy().reshape(num_layers.sum(), -1)
        )
        offsets = counts_to_offsets(num_layers)[:-1]
        layers = [
            neighbours[offsets[num_layers > layer] + layer]
            for layer in range(num_layers[0])
        ]
        return cls(
            unit_vectors,
            Graph(unit_vectors.astype(np.float32), layers),
            nodes["beam"][0].as_py(),
        )

    def neighbour_lists(self) -> pa.Array:
        """Return the per-layer adjacency lists of each node."""
        node_ids = np.concatenate(
            [np.arange(len(layer)) for layer in self.graph.layers]
        )
        links = np.vstack(self.graph.layers)[np.argsort(node_ids, kind="stable")]
        by_layer = to_list_array(
            links.ravel(), np.arange(len(links) + 1) * links.shape[1]
        )
        return to_list_array(by_layer, counts_to_offsets(np.bincount(node_ids)))

    def links(
        self, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of verified links as ``(query indices, node indices, is_exact_search)``."""
        batch_size = min(
            self.graph.block, _DOUBLES_PER_BATCH // (self.beam * queries.shape[1]) + 1
        )
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            needs_exact = np.ones(len(batch), bool)
            if self.beam < len(self.units):
                nearest = self.graph.search(batch, self.beam)
                is_link = (
                    rowwise_dot(self.units[nearest], batch[:, None]) >= threshold
                ) & (nearest >= 0)
                needs_exact = is_link.sum(axis=1) >= min(
                    _DENSE_NEIGHBOUR_THRESHOLD, self.beam
                )
                rows, columns = np.nonzero(is_link & ~needs_exact[:, None])
                yield start + rows, nearest[rows, columns], False
            exact_indices = np.flatnonzero(needs_exact)
            num_chunks = len(exact_indices) * len(self.units) // _DOUBLES_PER_BATCH + 1
            for chunk in np.array_split(exact_indices, num_chunks):
                rows, nodes = np.nonzero(batch[chunk] @ self.units.T >= threshold)
                yield start + chunk[rows], nodes, True

    def audited(self, threshold: float, options: GraphOptions) -> "_Shard":
        """Double the beam width until recall against brute-force search reaches the target.

        Real links may be too rare to sample, so the test queries are indexed vectors perturbed
        almost to the similarity threshold.
        """
        rng = np.random.default_rng(0)
        samples = self.units[rng.integers(len(self.units), size=options.audit_queries)]
        noise = normalize_rows(rng.normal(size=samples.shape))
        queries = normalize_rows(
            samples + 0.99 * math.sqrt(max(1 - threshold**2, 0)) * noise
        )

        def count_links_per_query(shard: _Shard) -> np.ndarray:
            batches = shard.links(queries, threshold)
            return sum(
                np.bincount(indices, minlength=len(queries))
                for indices, _, _ in batches
            )

        exact_counts, shard = (
            count_links_per_query(replace(self, beam=len(self.units))),
            self,
        )
        while (
            np.mean(count_links_per_query(shard) >= exact_counts) < options.audit_recall
        ):
            shard = replace(shard, beam=2 * shard.beam)
        return shard


def _build_shard_indexes(
    df: DataFrame, num_shards: int, threshold: float, options: GraphOptions
) -> DataFrame:
    """Hash-partition vectors into shards and index them, adding ``place`` and ``neighbours``."""

    def build_index(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("digest")
        unit_vectors = normalize_rows(embeddings_to_matrix(nodes["embedding"]))
        graph = Graph.build(
            unit_vectors.astype(np.float32), options.degree, options.build_beam
        )
        shard = _Shard(unit_vectors, graph, options.first_beam).audited(
            threshold, options
        )
        nodes = nodes.append_column("place", pa.array(np.arange(len(nodes))))
        nodes = nodes.append_column("beam", pa.array(np.full(len(nodes), shard.beam)))
        return nodes.append_column("neighbours", shard.neighbour_lists())

    sharded = df.withColumn("shard", pmod(F.hash("digest"), lit(num_shards)))
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in sharded.dtypes)
    schema = f"{input_schema}, place bigint, beam bigint, neighbours array<array<int>>"
    return (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_index, schema)
    )


def _search_shard_pairs(
    nodes: DataFrame, num_shards: int, threshold: float
) -> DataFrame:
    """Search every shard pair, returning a ``links`` count and ``parent`` for each linked node."""

    def search_pair(pair_nodes: pa.Table) -> pa.Table:
        pair_nodes = pair_nodes.sort_by(
            [("shard", "ascending"), ("place", "ascending")]
        )
        link_counts, roots = _link_shards(pair_nodes, threshold)
        linked = np.flatnonzero(link_counts)
        result = pair_nodes.select(["digest", "vec_id"]).take(linked)
        result = result.append_column(
            "parent", pair_nodes["vec_id"].take(roots[linked])
        )
        return result.append_column("links", pa.array(link_counts[linked]))

    paired = nodes.withColumn("other", explode(sequence(lit(0), lit(num_shards - 1))))
    high = greatest("shard", "other").cast("bigint")
    low = least("shard", "other")
    paired = paired.withColumn(
        "pair", (shiftright(high * (high + 1), 1) + low).cast("int")
    )
    num_partitions = min(
        num_shards * (num_shards + 1) // 2,
        settings.get_shuffle_partitions(nodes.sparkSession),
    )
    schema = "digest string, vec_id bigint, parent bigint, links bigint"
    return (
        paired.repartitionById(num_partitions, "pair")
        .groupBy("pair")
        .applyInArrow(search_pair, schema)
    )


def _link_shards(nodes: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the linked-row count and union-find root of each node in one or two shards.

    Each link is counted once, whichever endpoint finds it. Exact searches can produce many links,
    so those are counted immediately; the few from approximate search are buffered and deduplicated.
    """
    split = int(np.searchsorted(shard_ids := nodes["shard"].to_numpy(), shard_ids[-1]))
    copies = nodes["copies"].to_numpy()
    right = _Shard.read(nodes[split:])
    left = _Shard.read(nodes[:split]) if split else right
    searches = [(right, split, left, 0)] + [(left, 0, right, split)] * bool(split)

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    is_exact = np.zeros(len(nodes), bool)
    approx_links = [np.empty((2, 0), np.int64)]

    def add_links(a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        merge_roots(roots, a, b)

    for query_shard, query_offset, target_shard, target_offset in searches:
        for a, b, is_exact_search in target_shard.links(query_shard.units, threshold):
            a, b = a + query_offset, b + target_offset
            if is_exact_search:
                already_counted = is_exact[b]
                is_exact[a] = True
                is_new = ~already_counted & (~is_exact[b] | (b < a))
                add_links(a[is_new], b[is_new])
            else:
                approx_links.append(np.sort([a, b], axis=0))
    a, b = np.unique(np.hstack(approx_links), axis=1)
    is_new = (a != b) & ~is_exact[a] & ~is_exact[b]
    add_links(a[is_new], b[is_new])
    return link_counts, roots


def run_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
