"""Tests for the Jaccard similarity join against brute-force results, using synthetic text."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext

from landfall.definitions import build_definition_sql
from landfall.llm.ngram_join import (
    drop_near_duplicates,
    ngram_components,
    build_prefix_postings,
    run_ngram_components,
)
from landfall.llm.set_links import filter_shared_tokens, find_similar_components
from landfall.sources.workspace import materialize
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_text,
    shingles,
    collect_concurrently,
    brute_force_components,
    words,
)
from tests.tables import make_dataframe


def build_corpus() -> list[str | None]:
    long_text = generate_text("long", 30_000)
    story_words = words("story", 400)
    template = generate_text("template", 120)
    return [
        *EDGE_CASE_TEXTS * 2,
        # Sharing 75 of 100 shingles meets the Jaccard threshold; sharing 74 does not.
        *(generate_text("enough", word_count) for word_count in (104, 79)),
        *(generate_text("too few", word_count) for word_count in (104, 78)),
        "Three short WORDS",
        "three\tshort\nwords ",
        "three short",
        long_text,
        replace_random_words(long_text, 0, 300),
        # A chain of overlapping documents in which the first and last share no shingles.
        *(" ".join(story_words[start : start + 100]) for start in range(300, -1, -10)),
        # Copies with increasing numbers of edits, some falling just below the threshold.
        *(replace_random_words(template, seed % 50, seed % 6) for seed in range(150)),
        *(
            f"{generate_text(seed, 30)} {generate_text('footer', 60)}"
            for seed in range(40)
        ),
    ]


ROWS = [(10 - 3 * i, text) for i, text in enumerate(build_corpus())]

NAME_COLLISION_SCHEMA = (
    "doc_id bigint, text string, size string, row string, text_hash int, kept string"
)
EDGE_CASE_ROWS = [
    (None, "same text", None, None, None, None),
    (1, "same text", "b", "r", 0, "no"),
    (1, "same text", "a", "r", 0, "no"),
    (1, "same text", "a", "r", 0, "no"),
    (2, "same text", "c", "r", 0, "no"),
    (2, "another text", "d", "r", 0, "no"),
    (3, None, "e", "r", 0, "no"),
    (4, None, "f", "r", 0, "no"),
]


def make_oversized_bucket(spark):
    """Find components for 60 pairs of identical sets in a bucket too large for a single pass."""
    sets_df = spark.range(120).selectExpr(
        "id AS node", "2L AS size", "array(-1L, id div 2) AS tokens"
    )
    sets_df = materialize(filter_shared_tokens(sets_df, Fraction(3, 4)))
    postings_df = sets_df.selectExpr(
        "0L AS bucket", "node", "size", "typicality", "size AS max_partner"
    )
    return find_similar_components(sets_df, postings_df, Fraction(3, 4))


def fail_first_task_attempt(docs_df):
    """Return the same rows, but make each task fail partway through its first attempt."""

    def inject_failure(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")
            yield batch.slice(len(batch) // 2)

    return docs_df.coalesce(2).mapInArrow(inject_failure, docs_df.schema)


@pytest.fixture(scope="module")
def results(spark, strained, sample_dir):
    return collect_concurrently(
        spark,
        retried=lambda: ngram_components(
            fail_first_task_attempt(make_dataframe(spark, DOCUMENT_SCHEMA, ROWS))
        ),
        combined=lambda: ngram_components(
            make_dataframe(strained, DOCUMENT_SCHEMA, ROWS), class_floors=(2, 9)
        ),
        sample=lambda: run_ngram_components(spark, sample_dir("sf0.001")),
        odd=lambda: drop_near_duplicates(
            make_dataframe(spark, NAME_COLLISION_SCHEMA, EDGE_CASE_ROWS)
        ),
        empty=lambda: ngram_components(make_dataframe(spark, DOCUMENT_SCHEMA, [])),
        crowded=lambda: make_oversized_bucket(spark),
    )


@pytest.mark.parametrize("run", ["retried", "combined"])
def test_components_match_brute_force(results, run):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in ROWS}

    def are_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in brute_force_components(
            shingle_sets, are_similar
        ).items()
    ]
    assert sorted(row[:3] for row in results[run]) == sorted(expected)
    assert all(row.kept == (row.doc_id == row.component_id) for row in results[run])


def test_sample_corpus_components_match_sql_definition(results, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir('sf0.001')}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(build_definition_sql("ngram_components")).fetchall()
    assert sorted(map(tuple, results["sample"])) == sorted(expected)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(results):
    assert sorted(map(tuple, results["odd"]), key=str) == sorted(
        (EDGE_CASE_ROWS[i] for i in (0, 2, 5, 6, 7)), key=str
    )


def test_empty_input_returns_no_components(results):
    assert results["empty"] == []


def test_finds_all_matches_in_oversized_bucket(results):
    assert sorted(map(tuple, results["crowded"])) == [
        (n + 1, n) for n in range(0, 120, 2)
    ]


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(3, 4), Fraction(1)])
def test_similar_sets_share_a_signature_within_size_bounds(spark, threshold):
    rng = random.Random(1)
    token_sets = [
        sorted(
            rng.sample(
                range(vocab_size), rng.randint(max(vocab_size // 2, 1), vocab_size)
            )
        )
        for vocab_size in (1, 2, 3, 5, 9, 17, 33, 40, 70, 140)
        for _ in range(25)
    ]
    columns = {
        "node": range(len(token_sets)),
        "size": [*map(len, token_sets)],
        "tokens": token_sets,
    }
    sets_df = spark.createDataFrame(pa.table(columns | {"frequencies": token_sets}))
    sets_df = sets_df.selectExpr("*", "float(1) AS typicality")
    signatures = [{} for _ in token_sets]
    for node, *_, bucket, max_partner in build_prefix_postings(
        sets_df, threshold, (2, 12)
    ).collect():
        signatures[node][bucket] = max_partner

    for (a, sigs_a), (b, sigs_b) in combinations(
        zip(map(set, token_sets), signatures), 2
    ):
        if len(a & b) >= threshold * len(a | b):
            assert any(
                sigs_a[s] >= len(b) and sigs_b[s] >= len(a)
                for s in sigs_a.keys() & sigs_b
            )
    assert all(
        len(sigs) <= 50 * len(tokens) for sigs, tokens in zip(signatures, token_sets)
    )
