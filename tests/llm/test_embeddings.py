"""Tests for embedding deduplication and nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from landfall.llm.embedding_dedup import GraphOptions, find_embedding_duplicates
from landfall.llm.hnsw import Graph
from landfall.llm.nearest_neighbours import (
    Hashing,
    SearchOptions,
    nearest_neighbours,
    run_nearest_neighbours,
)
from landfall.llm.vectors import normalize_rows
from tests.llm.prose import read_sample_rows, collect_concurrently

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (1, [1e300, 0.0]),
    (2, [2.0, 0.0]),
    (2, [2.0, 0.0]),
    (3, [0.9501, math.sqrt(1 - 0.9501**2)]),
    (4, [0.9499, -math.sqrt(1 - 0.9499**2)]),
    (5, [-1.0, 0.0]),
    (None, [1.0, 0.0]),
    *enumerate([None, [], [0.0, -0.0], [1.0, None], [1.0, 0.0, 0.0]], 10),
    *enumerate(([1.0, value] for value in (math.nan, math.inf, -math.inf)), 20),
]


def world() -> np.ndarray:
    """Generate random vectors, pairs around the threshold, a chain, a cluster and duplicates."""
    rng = np.random.default_rng(5)
    base = normalize_rows(rng.normal(size=(1500, 32)))
    noise = normalize_rows(rng.normal(size=(700, 32)))
    perturbed = base[:300] + noise[:300] * np.linspace(0.05, 0.4, 300)[:, None]
    chain = [
        math.cos(step / 4) * base[-1] + math.sin(step / 4) * base[-2]
        for step in range(9)
    ]
    cluster = base[-3] + 0.23 * noise[300:]
    parts = [base, 7 * perturbed, chain, cluster, [base[-4]] * 300]
    return rng.permutation(np.vstack(parts)).astype(np.float32)


EMBEDDINGS = world()
COSINE_SIMILARITIES = normalize_rows(EMBEDDINGS.astype(float)) @ normalize_rows(
    EMBEDDINGS.astype(float)
).T - 9 * np.eye(len(EMBEDDINGS))


def table(spark, rows, element_type=pa.float32()):
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(element_type)),
    }
    colliding_columns = {
        name: lit("clash") for name in ("shard", "digest", "score", "rank", "kept")
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(colliding_columns)


@pytest.fixture(scope="module")
def results(spark, strained, sample_dir):
    rows = list(enumerate(EMBEDDINGS))
    edge_case_df = table(spark, EDGE_CASE_VECTORS, pa.float64())
    vectors_df = table(spark, rows)
    empty_df = table(spark, [])
    low_recall_options = GraphOptions(
        shard_rows=700, degree=3, build_beam=4, first_beam=1
    )
    sharded_options = SearchOptions(shard_rows=600, block_queries=100, audit_queries=60)
    return collect_concurrently(
        spark,
        usual=lambda: find_embedding_duplicates(vectors_df),
        poor=lambda: find_embedding_duplicates(
            table(strained, rows), options=low_recall_options
        ),
        odd=lambda: find_embedding_duplicates(edge_case_df),
        empty=lambda: find_embedding_duplicates(empty_df),
        nearest=lambda: nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, sharded_options
        ),
        odd_nearest=lambda: nearest_neighbours(
            edge_case_df, edge_case_df.filter("vec_id IN (2, 10, 12, 20)"), 9
        ),
        no_rows=lambda: nearest_neighbours(empty_df, vectors_df),
        no_queries=lambda: nearest_neighbours(vectors_df, empty_df),
        alone=lambda: nearest_neighbours(
            vectors_df.filter("vec_id = 0"), vectors_df.filter("vec_id = 0")
        ),
        sample=lambda: run_nearest_neighbours(spark, sample_dir("sf0.1")),
    )


@pytest.mark.parametrize("run", ["usual", "poor"])
def test_dedup_has_no_false_positives_and_high_recall_even_when_audit_widens_beam(
    results, run
):
    adjacency = COSINE_SIMILARITIES >= 0.95
    expected_components = np.arange(len(EMBEDDINGS))
    while (
        (
            propagated := np.where(
                adjacency, expected_components, expected_components[:, None]
            ).min(axis=1)
        )
        < expected_components
    ).any():
        expected_components = propagated
    ids, degrees, components, kept = np.array(sorted(results[run])).T
    assert (
        ids.tolist() == list(range(len(EMBEDDINGS)))
        and (kept == (ids == components)).all()
    )
    assert (degrees <= adjacency.sum(axis=1)).all() and degrees.sum() % 2 == 0
    assert (expected_components[components] == expected_components).all()
    assert (degrees < adjacency.sum(axis=1)).sum() <= 6 and (
        components != expected_components
    ).sum() <= 3


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(results):
    matched = [(0, 4, 0, True), *((vec_id, 4, 0, False) for vec_id in (1, 2, 2, 3))]
    unmatched = [(vec_id, 0, vec_id, True) for vec_id, _ in EDGE_CASE_VECTORS[5:]]
    assert sorted(map(tuple, results["odd"]), key=str) == sorted(
        matched + unmatched, key=str
    )


@pytest.mark.parametrize("run", ["empty", "no_rows", "no_queries", "alone"])
def test_returns_no_rows_without_candidate_pairs(results, run):
    assert results[run] == []


def test_hnsw_graph_builds_layers_and_finds_indexed_vectors():
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(1200, 16))).astype(
        np.float32
    )
    graph = Graph.build(vectors, degree=8, beam=24)
    assert [len(layer) for layer in graph.layers] == [1200, 150, 19, 3]
    assert (
        graph.search(vectors[-300:], 8) == np.arange(900, 1200)[:, None]
    ).sum() >= 295


def recall(neighbours, similarities: np.ndarray, query_ids: range) -> float:
    """Validate the ranks, ordering and scores of search results, and return recall@5."""
    neighbours = sorted(neighbours)
    assert [row[:2] for row in neighbours] == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    expected_scores = [similarities[row.query_id, row.vec_id] for row in neighbours]
    assert [row.score for row in neighbours] == pytest.approx(
        expected_scores, abs=1e-12
    )
    top5_cutoffs = np.partition(similarities, -5, axis=1)[:, -5]
    return np.mean(
        [row.score >= top5_cutoffs[row.query_id] - 1e-12 for row in neighbours]
    )


def test_nearest_neighbour_recall_across_shards_and_blocks(results):
    assert (
        recall(results["nearest"], COSINE_SIMILARITIES, range(0, len(EMBEDDINGS), 10))
        >= 0.9
    )


def test_nearest_neighbour_recall_on_sample_table(results, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir("sf0.1"), "embeddings"),
        key=lambda row: row["vec_id"],
    )
    unit_vectors = normalize_rows(np.array([row["embedding"] for row in rows]))
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(rows))
    assert recall(results["sample"], similarities, range(0, len(rows), 50)) >= 0.9


def test_small_table_returns_all_candidates_and_breaks_ties_by_lowest_id(results):
    expected = [(2, rank, vec_id) for rank, vec_id in enumerate([0, 1, 3, 4, 5], 1)]
    assert sorted(row[:3] for row in results["odd_nearest"]) == expected


def test_probes_cross_nearest_bucket_boundaries_first():
    # The query's fractional offset within its bucket is 0.1 on the first axis and 0.7 on the second.
    hashing = Hashing(
        np.eye(2)[:, None], np.zeros((1, 2)), np.array([[1, 10]]), probes=5
    )
    [probed_buckets] = hashing.probe_order(np.array([[0.1, 0.7]]))
    assert (probed_buckets - probed_buckets[0]).tolist() == [0, -1, 10, 9, -10]
