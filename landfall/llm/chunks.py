"""Tokenize each distinct word in a batch once, then reassemble the token ids of each text."""

import os
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from landfall.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    counts_to_offsets,
)

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text to tokenize at once. Larger slices benefit more from word deduplication.
SLICE_BYTES = 2**23

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Maps each value of a binary array to its token ids.
EncodeFn = Callable[[pa.Array], pa.ListArray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_by_chunks(texts: pa.Array, encode_fn: EncodeFn) -> pa.ListArray:
    """Return the token ids of each text, using ``encode_fn`` to encode its chunks.

    Texts are split before each space that is followed by non-whitespace. A ``SPLIT_PATTERN`` match
    always starts there and no match looks past it, so the ids are the same as for the whole text.
    Null texts are treated as empty.
    """
    data, offsets = get_bytes_and_offsets(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[
        spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
    ] = True
    return _encode_distinct(data, np.flatnonzero(is_boundary), offsets, encode_fn)


def encode_by_pieces(chunks: pa.Array, encode_fn: EncodeFn) -> pa.ListArray:
    """Return the token ids of each non-empty chunk, using ``encode_fn`` on its pattern matches."""
    data, offsets = get_bytes_and_offsets(chunks)
    # A chunk that starts with a space and non-whitespace can share the previous chunk's regex call.
    starts = offsets[:-1]
    second_pos = np.minimum(offsets[:-1] + 1, offsets[1:] - 1)
    is_group_start = (
        (data[starts] != ord(" "))
        | _IS_WHITESPACE_LEAD_BYTE[data[second_pos]]
        | (starts == 0)
    )
    split = regex.compile(SPLIT_PATTERN).findall
    lengths = []
    for start, end in pairwise([*starts[is_group_start].tolist(), len(data)]):
        pieces = split(data[start:end].tobytes().decode(errors="surrogateescape"))
        lengths += [len(piece.encode(errors="surrogateescape")) for piece in pieces]
    return _encode_distinct(data, counts_to_offsets(lengths), offsets, encode_fn)


def _encode_distinct(
    data: np.ndarray, boundaries: np.ndarray, offsets: np.ndarray, encode_fn: EncodeFn
) -> pa.ListArray:
    parts = to_binary_array(data, boundaries).dictionary_encode()
    ids = encode_fn(parts.dictionary).take(parts.indices)
    return to_list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    )
