"""Linear-time byte-level BPE encoding that does not replay the merge sequence.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes. The encoder therefore takes the longest token at each position, found
with an Aho-Corasick automaton, and backtracks to shorter ones until adjacent tokens are compatible.
Only one valid sequence can end at a given position, so no position is tried twice.
"""

import base64
import sys
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from landfall.llm.arrays import (
    get_bytes_and_offsets,
    in_slices,
    to_list_array,
    counts_to_offsets,
    run_starts,
)
from landfall.llm.chunks import (
    SLICE_BYTES,
    encode_by_chunks,
    encode_by_pieces,
    resolve_tokenizer_path,
)
from landfall.llm.tables import read_table, select_id_and_text

# Maximum number of entries in each per-task cache.
_MAX_CACHE_ENTRIES = 400_000

_ROWS_PER_DECODE = 500

# A character outside Latin-1, appended to each piece so that no token spans two pieces.
_SEPARATOR = 0x100

# Sentinel rank for a pair that is not in the vocabulary.
_NO_MERGE_RANK = sys.maxsize


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a token-to-rank mapping. Ranks are also the token ids."""
    with open(path, "rb") as file:
        fields = (line.split() for line in file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in fields}


class _BoundedCache(dict):
    """Memoization cache for a single-argument function, cleared when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        result = self[key] = self._function(key)
        return result


class BacktrackingEncoder:
    """Per-task BPE encoder. Bytes are held as Latin-1 because the automaton only accepts text."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._size = max(ranks.values()) + 1
        self._tokens, self._shorter = [""] * self._size, [None] * self._size
        # Tokens and text are both reversed, so that matches are reported by start position.
        self._automaton = ahocorasick.Automaton()
        # Add a placeholder that never matches, because an empty automaton cannot be searched.
        self._automaton.add_word(chr(_SEPARATOR + 1), 0)
        # One- and two-byte tokens match almost everywhere, so a lookup table is cheaper for them.
        # Sorting ensures that a single byte fills its row before its two-byte tokens are written.
        self._short = np.zeros((_SEPARATOR + 1, _SEPARATOR + 1), np.int32)
        for token, rank in sorted(self._ranks.items()):
            if len(token) > 2:
                self._automaton.add_word(token[::-1], rank)
            else:
                self._short[tuple(map(ord, token))] = rank
            prefixes = (
                self._ranks.get(token[:end]) for end in range(len(token) - 1, 0, -1)
            )
            self._shorter[rank] = next(
                (prefix for prefix in prefixes if prefix is not None), None
            )
            self._tokens[rank] = token
        self._automaton.make_automaton()
        self._lengths = [len(token) for token in self._tokens]
        self._compatible = _BoundedCache(self._survive_merging)
        self._merges = _BoundedCache(self._merges_within)
        self._vocabulary = pa.array([token.encode("latin-1") for token in self._tokens])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return encode_by_chunks(
            texts, lambda chunks: encode_by_pieces(chunks, self.encode_pieces)
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each split-pattern match. Pieces already in the vocabulary need no merges."""
        data, offsets = get_bytes_and_offsets(pieces)
        longest = self._longest_matches(data, offsets).data
        piece_ids = (
            pc.index_in(pieces, self._vocabulary).fill_null(-1).to_numpy().tolist()
        )
        ids, id_offsets = array("i"), [0]
        for piece_id, (start, end) in zip(piece_ids, pairwise(offsets.tolist())):
            ids.fromlist(
                self._backtrack(longest, start, end) if piece_id < 0 else [piece_id]
            )
            id_offsets.append(len(ids))
        return to_list_array(np.frombuffer(ids, np.int32), id_offsets)

    def _longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each byte and ends within the same piece."""
        delimited = np.insert(data.astype("<u2"), offsets[1:], _SEPARATOR)
        longest = self._short[delimited[:-1], delimited[1:]]
        matches = self._automaton.iter(delimited[::-1].tobytes().decode("utf-16-le"))
        positions, tokens = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        # The automaton reports the longest match at each position first.
        first = run_starts(positions)
        longest[len(longest) - positions[first]] = tokens[first]
        return longest[delimited[:-1] != _SEPARATOR]

    def _backtrack(self, longest: Sequence[int], pos: int, end: int) -> list[int]:
        compatible = self._compatible
        lengths = self._lengths
        shorter = self._shorter
        vocab_size, ids = self._size, []
        while pos < end:
            token = longest[pos]
            while ids and not compatible[ids[-1] * vocab_size + token]:
                while shorter[token] is None:
                    token = ids.pop()
                    pos -= lengths[token]
                token = shorter[token]
            ids.append(token)
            pos += lengths[token]
        return ids

    def _survive_merging(self, pair_key: int) -> bool:
        """Return whether both tokens are fully merged before any merge crosses their boundary."""
        left = self._merges[pair_key // self._size]
        right = self._merges[pair_key % self._size]
        i = j = 0
        while left and right:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                left[i],
                right[j],
            )
            boundary_rank = self._ranks.get(left_suffix + right_prefix, _NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                break
            if left_rank == right_rank == _NO_MERGE_RANK:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)
        return False

    def _merges_within(self, token: int) -> list[tuple[int, str, str]]:
        """Return ``(next rank, first part, last part)`` for each step of merging a token's bytes.

        The list is empty if the merges do not produce the token.
        """
        parts, states = list(self._tokens[token]), []
        while True:
            ranks = [self._ranks.get(a + b, _NO_MERGE_RANK) for a, b in pairwise(parts)]
            states.append(
                (min_rank := min(ranks, default=_NO_MERGE_RANK), parts[0], parts[-1])
            )
            if min_rank == _NO_MERGE_RANK:
                return [] if ranks else states
            pos = ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)


class BytePairCodec:
    """Column functions for BPE encoding and decoding with a broadcast vocabulary."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = spark.sparkContext.broadcast(ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length to token ids. Null or empty text gives an empty array.

        Special tokens are not recognized and are encoded as ordinary text.
        """
        ranks = self._ranks

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_batches(batches, ranks.value)

        return arrow_udf(encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array, or any null or unknown id, gives null."""
        ranks = self._ranks

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _Decoder(ranks.value)
            for id_lists in batches:
                for start in range(0, len(id_lists), _ROWS_PER_DECODE):
                    yield decoder.decode(id_lists.slice(start, _ROWS_PER_DECODE))

        return arrow_udf(decode, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and ``decoded`` bytes, using one Python worker, not two."""
        ranks = self._ranks

        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _Decoder(ranks.value)
            for ids in _encode_batches(batches, ranks.value):
                for start in range(0, len(ids), _ROWS_PER_DECODE):
                    part = ids.slice(start, _ROWS_PER_DECODE)
                    yield pc.make_struct(
                        part, decoder.decode(part), field_names=["ids", "decoded"]
                    )

        return arrow_udf(round_trip, "ids array<int>, decoded binary")(text)


def _encode_batches(
    batches: Iterator[pa.Array], ranks: dict[bytes, int]
) -> Iterator[pa.ListArray]:
    encoder = BacktrackingEncoder(ranks)
    text_batches = (pa.record_batch({"text": t}) for t in batches)
    return (
        encoder.encode(batch["text"])
        for batch in in_slices(text_batches, size=SLICE_BYTES)
    )


class _Decoder:
    """Id-to-token lookup table, padded with a null at each end for out-of-range ids."""

    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(-1, max(id_to_token) + 2)), pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = (
            id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self._tokens) - 2)
        )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(to_list_array(self._tokens.take(ids + 1), offsets), b"")
        return pc.if_else(id_lists.is_valid(), joined, None)


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary, and hash both results."""
    codec = BytePairCodec(
        spark, read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    )
    texts = select_id_and_text(read_table(spark, data_dir, "documents"))
    return texts.select("doc_id", codec.round_trip("text").alias("coded")).selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(array_join(CAST(coded.ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )
