"""Vectorized word tokenization and 64-bit n-gram hashing for batches of texts.

Operators treat n-grams with equal hashes as equal. The collision probability is 1 in 2**64 per pair.
"""

import numpy as np
import pyarrow as pa
import xxhash

from landfall.llm.arrays import (
    get_bytes_and_offsets,
    splitmix64,
    counts_to_offsets,
    concat_ranges,
)

# N-grams use a polynomial rolling hash of their word hashes in this odd base, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)

# Indexed by the number of bytes, up to eight, that belong to a word.
_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in lowercased UTF-8 that belong to alphanumeric characters.

    All non-ASCII characters count as alphanumeric except U+0080 to U+00BF and U+2000 to U+207F,
    which contain typographic spaces, quotes, dashes and symbols.
    """
    mask = (
        (data >= 0x80)
        | (data >= 0x61) & (data <= 0x7A)
        | (data >= 0x30) & (data <= 0x39)
    )
    symbols = np.flatnonzero(data[:-1] == 0xC2)
    punct = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] <= 0x81))
    mask[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = False
    return mask


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty ``data[start:end]`` slice in eight-byte blocks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(
        u64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_words = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, block_counts)
    block_idx = concat_ranges(1, block_counts)
    block_starts = starts[word_idx] + 8 * block_idx
    blocks = (
        u64_view[block_starts]
        & _BYTE_MASKS[np.minimum(ends[word_idx] - block_starts, 8)]
    )
    np.add.at(hashes, word_idx, splitmix64(blocks ^ splitmix64(block_idx)))
    return splitmix64(hashes)


class TokenizedTexts:
    """A batch of texts tokenized into words, indexed across the batch, with A-Z lowercased.

    ``data`` and ``text_offsets`` store the texts' bytes. Word ``i`` is ``data[starts[i]:ends[i]]``
    with hash ``hashes[i]``. Text ``t`` spans the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, is_word_byte=not_space):
        data, self.text_offsets = get_bytes_and_offsets(texts)
        self.data = data | ((data >= 0x41) & (data <= 0x5A)).view(np.uint8) * np.uint8(
            0x20
        )
        word_mask = is_word_byte(self.data)
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[self.text_offsets] = False
        self.starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        self.ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.hashes = hash_bytes(self.data, self.starts, self.ends)
        self._polynomial = None

    def texts_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def run_hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Hash each word span ``[start, end)``, independently of its position in the batch."""
        if self._polynomial is None:
            powers, inverses = (
                np.cumprod(np.full(len(self.hashes), base, np.uint64))
                for base in (_BASE, _INVERSE_BASE)
            )
            self._polynomial = (
                np.append(np.uint64(0), np.cumsum(self.hashes * powers)),
                inverses,
            )
        prefix_sums, inverses = self._polynomial
        return splitmix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
        ).view(np.int64)

    def run_starts(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index of every n-gram within a text, and per-text list offsets."""
        counts = np.maximum(np.diff(self.offsets) - ngram_size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts_to_offsets(counts)

    def shingles(
        self, span_starts: np.ndarray, span_ends: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each span's ``ngram_size``-word shingles, and per-span list offsets.

        A span shorter than ``ngram_size`` yields a single shingle, and an empty span yields none.
        """
        counts = np.maximum(
            span_ends - span_starts - ngram_size + 1, span_ends > span_starts
        )
        starts = concat_ranges(span_starts, counts)
        hashes = self.run_hashes(
            starts, np.minimum(starts + ngram_size, np.repeat(span_ends, counts))
        )
        return hashes, counts_to_offsets(counts)


def to_sorted_sets(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list."""
    values = values.copy()
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    duplicate_indices = np.flatnonzero(~is_new)
    return values[is_new[:-1]], offsets - np.searchsorted(duplicate_indices, offsets)


def compute_set_digests(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute a 128-bit digest of each set, used to detect duplicates across the corpus."""
    sets = (values[start:end] for start, end in zip(offsets, offsets[1:]))
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
