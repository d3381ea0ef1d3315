"""Tests for the corpus pipeline on sample documents, synthetic edge cases and empty input."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from landfall.concurrency import run_concurrently
from landfall.sources.workspace import materialize
from tests.llm.prose import replace_random_words, generate_text, read_sample_rows
from tests.tables import make_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

STORY = generate_text("story", 300)
PASSAGE = generate_text("passage", 60)
TEXTS = [
    (1, f"{STORY} you idiot, pathetic loser, stupid clown, worthless scum"),
    (2, STORY),
    (2, STORY),
    (3, replace_random_words(STORY, 0, 2)),
    (4, f"{generate_text(4, 30_000)} {PASSAGE}"),
    (5, f"{generate_text(5, 80)}\n{PASSAGE}"),
    (6, PASSAGE),
    (7, None),
    (8, ""),
    (None, PASSAGE),
]


@pytest.fixture(scope="module")
def outcomes(spark, sample_dir):
    def run_stages(rows) -> list[list]:
        docs_df = make_dataframe(
            spark, SCHEMA, [(*row, None, "web", -1) for row in rows]
        )
        stage_outputs = []
        colliding_columns = dict.fromkeys(
            ["score", "kept", "removed_words", "length", "row"], lit("x")
        )
        for _, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == make_dataframe(spark, SCHEMA, []).dtypes
            docs_df = materialize(
                stage(spark, docs_df.withColumns(colliding_columns), sample_dir())
            )
            stage_outputs.append(
                sorted(docs_df.collect(), key=lambda row: row.doc_id or 99)
            )
        return stage_outputs

    return run_concurrently(
        spark,
        lambda: run_stages(TEXTS),
        lambda: run_stages([]),
        lambda: corpus_pipeline.run(spark, sample_dir()).collect(),
    )


def test_each_stage_processes_previous_stage_output(outcomes):
    non_toxic, deduplicated, trimmed, packed = outcomes[0]
    assert [row.doc_id for row in non_toxic] == [2, 2, 3, 4, 5, 6, 7, 8, None]
    assert [row.doc_id for row in deduplicated] == [2, 4, 5, 6, 7, 8, None]
    trimmed_row = (5, generate_text(5, 80), None, "web", len(generate_text(5, 80)))
    assert trimmed == [*deduplicated[:2], trimmed_row, *deduplicated[4:]]
    assert {row.doc_id for row in packed} == {row.doc_id for row in trimmed}


def test_every_stage_handles_empty_input(outcomes):
    assert outcomes[1] == [[]] * 4


def test_removes_toxic_and_duplicate_documents_from_sample_corpus(outcomes, sample_dir):
    texts_by_id = {
        doc["doc_id"]: doc["text"]
        for doc in read_sample_rows(sample_dir(), "documents")
    }
    toxic_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir(), "labels")
        if row["toxic"]
    }
    retained_ids = {row.doc_id for row in outcomes[2]}
    assert (
        len({texts_by_id[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > 0.7 * len(texts_by_id)
    )
    assert len(retained_ids & toxic_ids) < 0.3 * len(toxic_ids)
