"""Tests for vectorized tokenization, word hashing and duplicate hash detection."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit, spark_partition_id

from landfall.llm.arrays import in_slices
from landfall.llm.repeats import repeated_keys
from landfall.llm.words import TokenizedTexts, to_sorted_sets, letters_and_digits
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    split_normalized_words,
    generate_text,
    shingles,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a\x00 a A abcdefgh abcdefgh\x00 abcdefghi",
    "to be " * 9,
    generate_text(0, 500),
]


def extract_word_bytes(tokens: TokenizedTexts) -> list[bytes]:
    return [
        tokens.data[start:end].tobytes()
        for start, end in zip(tokens.starts, tokens.ends)
    ]


def test_tokens_respect_text_boundaries_and_hashes_match_only_for_equal_words():
    tokens = TokenizedTexts(pa.array(["skipped", *TEXTS]).slice(1))
    words = extract_word_bytes(tokens)
    words_by_text = [
        words[start:end] for start, end in zip(tokens.offsets, tokens.offsets[1:])
    ]
    assert words_by_text == [split_normalized_words(text) for text in TEXTS]
    assert (
        len(set(words))
        == len(set(tokens.hashes))
        == len(set(zip(words, tokens.hashes)))
    )


def test_shingle_set_sizes_match_reference():
    tokens = TokenizedTexts(pa.array(TEXTS))
    _, offsets = to_sorted_sets(
        *tokens.shingles(tokens.offsets[:-1], tokens.offsets[1:], 5)
    )
    assert np.diff(offsets).tolist() == [len(shingles(text)) for text in TEXTS]


def test_splits_on_typographic_punctuation_but_not_accents():
    tokens = TokenizedTexts(pa.array(["“Naïve”—«café», x_1 ©"]), letters_and_digits)
    assert [word.decode() for word in extract_word_bytes(tokens)] == [
        "naïve",
        "café",
        "x",
        "1",
    ]


def test_batch_slices_contain_each_row_exactly_once():
    batch = pa.record_batch({"text": TEXTS})
    slices = list(in_slices([batch, batch.slice(0, 0)], size=100))
    assert (
        len(slices) > 3 and pa.Table.from_batches(slices)["text"].to_pylist() == TEXTS
    )


def test_hot_key_is_distributed_across_partitions(strained):
    def build_key_entries(batch):
        ids = batch["id"].to_numpy()
        keys = np.r_[
            np.full(len(ids), -1), ids, np.where(ids % 1000 == 7, -2, ids + 9000)
        ]
        return keys, np.tile(ids, 3), np.repeat(np.arange(3), len(ids))

    docs_df = strained.range(0, 4000, 1, 3).withColumn("text", lit("x"))
    duplicates_df = repeated_keys(docs_df, build_key_entries, 12_000)
    result = duplicates_df.withColumn("task", spark_partition_id()).toArrow()
    assert result["key"].value_counts().field("counts").sort().to_pylist() == [4, 4000]
    first_occurrences = (
        result.filter(result["is_first"]).sort_by("key").select(["key", "owner", "tag"])
    )
    assert first_occurrences.to_pydict() == {
        "key": [-2, -1],
        "owner": [7, 0],
        "tag": [2, 0],
    }
    assert np.bincount(result["task"]).max() < 1200
