"""Tests for the toxicity classifier's gradients, held-out accuracy and sliding-window scoring."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import gru
from landfall.llm.toxicity import (
    drop_toxic,
    run_score_toxicity,
    toxicity_score,
    train_toxicity,
)
from landfall.llm.toxicity_model import STRIDE_WORDS, WINDOW_WORDS
from tests.llm.prose import EDGE_CASE_TEXTS, DOCUMENT_SCHEMA, read_sample_rows, words
from tests.tables import make_dataframe

# Synthetic vocabulary of nonsense words. The words representing abuse share a single stem.
ORDINARY = words("ordinary", 300)
ABUSE = [f"grokk{suffix}" for suffix in words("endings", 12)]


def text(seed: int, length: int, toxic_positions=(), toxic_words=ABUSE) -> str:
    rng = np.random.default_rng(seed)
    sampled_words = rng.choice(ORDINARY, length).tolist()
    for position in toxic_positions:
        sampled_words[position] = rng.choice(toxic_words)
    return " ".join(sampled_words)


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(0)
    docs = [(None, "no id"), (900, None), (901, "")]
    for doc_id, length in enumerate(rng.integers(10, 400, 400)):
        toxic_positions = rng.choice(length, 4 * (doc_id % 4 == 0))
        docs += [(doc_id, text(doc_id, length, toxic_positions))] * (
            30 if doc_id == 0 else 1
        )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1000)] + [
        (None, 1),
        (1, None),
    ]
    labels = make_dataframe(spark, "doc_id bigint, toxic int", labels * 2)
    return train_toxicity(
        make_dataframe(spark, DOCUMENT_SCHEMA, docs), labels, steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = gru.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    d_logits = np.array([1.0, -2.0])
    word_mask = np.arange(5)[:, None] < [5, 3]
    forward_pass = gru.forward(weights, inputs, word_mask, learn=True)
    gradients, d_inputs = gru.backward(weights, forward_pass, d_logits)

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            delta = (
                gru.forward(weights, inputs, word_mask).logits - forward_pass.logits
            ) @ d_logits
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(delta / 1e-6, abs=1e-4)


def test_detects_toxicity_at_any_position_in_long_text(model):
    offsets = [0, STRIDE_WORDS - 2, WINDOW_WORDS - 2, 25_000, 49_996]
    texts = [text(1, 50_000, range(offset, offset + 4)) for offset in offsets]
    *toxic_scores, non_toxic_score = model.score(pa.array([*texts, text(1, 50_000)]))
    assert min(toxic_scores) >= 0.7 > non_toxic_score


def test_detects_unseen_toxic_words_from_character_features(model):
    assert (
        model.score(
            pa.array([text(2, 80, (5, 20, 40, 60), ["GROKKISH!", "Grokkery,"])])
        )
        >= 0.7
    )


def test_edge_case_rows_are_scored_independently_by_text(spark, model):
    texts = [*EDGE_CASE_TEXTS * 2, text(3, 50, range(4))]
    docs_df = make_dataframe(
        spark,
        "doc_id bigint, text string, score string",
        [(None, t, "x") for t in texts],
    )
    scores = [row[0] for row in docs_df.select(toxicity_score(model, "text")).collect()]
    assert scores[:4] == [0] * 4 and all(0 <= score < 0.7 for score in scores[:-1])
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:-1]
    assert drop_toxic(spark.sql("SELECT string(X'61FF62') AS text"), model).count() == 1
    assert drop_toxic(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(1, 0)], 0), ([(1, 0), (2, 1), (3, 0), (4, 0)], 0.25)],
)
def test_score_falls_back_to_base_rate_when_a_class_has_no_training_text(
    spark, labels, score
):
    docs_df = make_dataframe(spark, DOCUMENT_SCHEMA, [(1, "some words"), (2, "...")])
    model = train_toxicity(
        docs_df, make_dataframe(spark, "doc_id bigint, toxic int", labels)
    )
    assert model.score(pa.array(["any text", None])).tolist() == [score, 0]


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(sample_dir("sf0.1"), "labels")
    }
    rows = run_score_toxicity(spark, sample_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert recall > 0.8 and false_positive_rate < 0.01
