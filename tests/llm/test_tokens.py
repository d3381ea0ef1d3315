"""Tests for BPE encoding against tiktoken and sequence packing against the tokenizers library."""

import hashlib
import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from landfall.llm.bpe import (
    BacktrackingEncoder,
    BytePairCodec,
    read_ranks,
    run_bpe_round_trip,
)
from landfall.llm.chunks import SPLIT_PATTERN, resolve_tokenizer_path
from landfall.llm.packing import (
    assemble_sequences,
    pack_pieces,
    packing_manifest,
    read_byte_level_ranks,
    run_pack_documents,
    tokenize_into_pieces,
)
from landfall.llm.packing_plan import best_fit_decreasing, plan_sequences
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    generate_text,
    read_sample_rows,
)
from tests.tables import make_dataframe

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def generate_random_strings(
    alphabet: list[str] | str, count: int, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(count)]


RANDOM_STRINGS = generate_random_strings(
    [*"    \n\t  \x1f''stdaB1.<>é€你😀", "ll", "the"], 1500
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def document_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_edge_case_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    texts = [*EDGE_CASE_TEXTS * 2, *RANDOM_STRINGS, generate_text(0, 30_000)]
    codec = BytePairCodec(spark, ranks)
    reference_encode = make_tiktoken_encoder(ranks)
    texts_df = make_dataframe(
        spark, "ids int, text string", [(None, text) for text in texts]
    )
    actual_df = texts_df.select(codec.encode("text").alias("ids")).withColumn(
        "back", codec.decode("ids")
    )
    expected = [(reference_encode(text or ""), (text or "").encode()) for text in texts]
    assert actual_df.collect() == expected
    assert [
        row[0] for row in texts_df.select(codec.round_trip("text")).collect()
    ] == expected
    assert texts_df.limit(0).select(codec.encode("text")).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_arbitrary_merge_order(seed):
    # Random vocabularies include tokens unreachable by merging and merges that outrank their parts.
    rng = random.Random(seed)
    sampled_tokens = (
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(5 * seed)
    )
    tokens = dict.fromkeys(sampled_tokens)
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = generate_random_strings("aaabbc", 300, seed) + [
        token.decode() for token in tokens
    ]
    actual = BacktrackingEncoder(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(make_tiktoken_encoder(ranks), texts))


def test_unknown_ids_decode_to_null_and_incomplete_byte_vocabulary_is_rejected(spark):
    rows = [([104, 105],), ([],), (None,), ([104, None],), ([-5],), ([256],), ([9999],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded = ids_df.select(BytePairCodec(spark, BYTE_RANKS).decode("ids")).collect()
    assert [row[0] for row in decoded] == [b"hi", b"", *[None] * 5]
    with pytest.raises(ValueError):
        BytePairCodec(spark, {b"a": 0})


def test_sample_corpus_round_trip_digests_match_tiktoken(spark, ranks, sample_dir):
    reference_encode = make_tiktoken_encoder(ranks)
    expected = []
    for doc in read_sample_rows(sample_dir("sf0.001"), "documents"):
        token_ids = reference_encode(doc["text"])
        digest_inputs = (",".join(map(str, token_ids)), doc["text"])
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs)
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert sorted(run_bpe_round_trip(spark, sample_dir("sf0.001")).collect()) == sorted(
        expected
    )


def assert_packed(manifest, docs, tokenize) -> int:
    """Assert that pieces match the documents and pack without gaps; return the sequence count."""
    expected = Counter()
    for doc_id, text in docs:
        token_ids = tokenize(text)
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024),
        ]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            checksum = zlib.crc32(
                struct.pack(f"<{end - start}I", *token_ids[start:end])
            )
            expected[doc_id, piece_index, start, end - start, checksum] += 1
    assert Counter(row[:5] for row in manifest) == expected

    sequence_lengths = defaultdict(int)
    for row in sorted(manifest, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= 1024
    return len(sequence_lengths)


def test_packs_edge_case_documents_without_losing_tokens(strained, document_ids):
    boundary_texts = [" a" * count for count in (1022, 1023, 1024, 2047, 2048)]
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *RANDOM_STRINGS, *boundary_texts]),
        *[(7, "repeated")] * 900,
        (None, "x"),
    ]
    docs_df = make_dataframe(strained, DOCUMENT_SCHEMA, docs).withColumns(
        {"length": lit(0), "piece": lit("x")}
    )
    assert_packed(packing_manifest(docs_df).collect(), docs, document_ids)
    assert packing_manifest(docs_df.limit(0)).collect() == []


def test_sample_corpus_packs_within_one_percent_of_lower_bound(
    spark, sample_dir, document_ids
):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir(), "documents")
    ]
    manifest = run_pack_documents(spark, sample_dir()).collect()
    sequence_count = assert_packed(manifest, docs, document_ids)
    assert sequence_count <= 1.01 * sum(row.length for row in manifest) / 1024


def test_assembled_sequences_contain_piece_token_ids(spark):
    docs_df = make_dataframe(spark, DOCUMENT_SCHEMA, [(1, " a a a a a a"), (2, None)])
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path("byte_bpe_50k.json"), capacity=4
    )
    colliding_columns = {
        name: lit("clash") for name in ("offset", "lot", "row", "first", "count")
    }
    sequences = assemble_sequences(
        pack_pieces(pieces_df.withColumns(colliding_columns), 4)
    ).collect()
    assert sorted(
        (s.doc_ids, s.offsets, struct.unpack("<4I", s.ids)) for s in sequences
    ) == [
        ([1], [0], (257, 257, 257, 2)),
        ([1, 2], [0, 3], (257, 257, 257, 2)),
    ]
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces_df, 3)


def test_rejects_tokenizer_that_alters_text():
    with pytest.raises(ValueError):
        read_byte_level_ranks(resolve_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for lengths, sequence_count in plan_sequences(counts, 30).items():
        assert sum(lengths) <= 30 and sequence_count > 0
        for length in lengths:
            assigned_counts[length] += sequence_count
    assert assigned_counts == counts


@pytest.mark.parametrize(
    ("counts", "plan"),
    [
        ({8: 6, 6: 12}, {(8, 6, 6): 6}),
        ({7: 10, 5: 10, 4: 20}, {(7, 5, 4, 4): 10}),
    ],
)
def test_packing_pairs_and_triples_uses_fewer_sequences_than_best_fit(counts, plan):
    assert plan_sequences(counts, 20) == plan
    assert best_fit_decreasing(counts, 20).total() > sum(plan.values())
