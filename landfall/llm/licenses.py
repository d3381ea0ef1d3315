"""Detect license texts and notices in documents using the Dice coefficient over word bigrams.

Case, punctuation, line breaks and variant spellings are normalized before matching. A license is
rarely the whole document, so each template is scored against its best-matching span. Size bounds
prune almost all candidates: to reach a coefficient of t, a span must have between t / (2 - t) and
(2 - t) / t times the template's bigram count, and its overlap must meet the same lower bound.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, get

from landfall.llm.arrays import (
    in_slices,
    splitmix64,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
)
from landfall.llm.license_templates import EQUIVALENT_WORDS, TEMPLATES
from landfall.llm.tables import read_table, select_id_and_text
from landfall.llm.words import TokenizedTexts, to_sorted_sets, letters_and_digits

_MATCH = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_MATCHES_SCHEMA = (
    "array<struct<license: string, dice: double, start: bigint, end: bigint>>"
)


def _bigrams(
    texts: pa.Array,
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
    """Return tokenized texts, normalized bigram hashes, first-word indices and per-text offsets."""
    words = TokenizedTexts(texts, letters_and_digits)
    variants, canonical = (
        TokenizedTexts(pa.array(terms)).hashes
        for terms in zip(*EQUIVALENT_WORDS.items())
    )
    for variant, replacement in zip(variants, canonical):
        words.hashes[words.hashes == variant] = replacement
    starts, offsets = words.run_starts(2)
    return (
        words,
        splitmix64(words.hashes[starts]) + words.hashes[starts + 1],
        starts,
        offsets,
    )


class LicenseMatcher:
    """Match texts against license templates using an inverted index of bigrams."""

    def __init__(self, templates: Mapping[str, Sequence[str]], threshold: float):
        entries = [(name, text) for name, texts in templates.items() for text in texts]
        self._names = [name for name, _ in entries]
        self._threshold = threshold
        _, hashes, _, offsets = _bigrams(
            pa.array([text for _, text in entries], pa.string())
        )
        self._lengths = np.diff(offsets)
        hashes, offsets = to_sorted_sets(hashes, offsets)
        self._sizes = np.diff(offsets)
        self._least_shared = np.ceil(
            self._sizes * threshold / (2 - threshold) - 1e-9
        ).astype(int)
        order = np.argsort(hashes)
        starts = run_starts(hashes[order])
        self._bigrams = pa.array(hashes[order[starts]])
        self._templates = offsets_to_parent_indices(offsets)[order]
        self._offsets = np.append(starts, len(order))

    def match(self, texts: pa.Array) -> pa.Array:
        """Return the matches for each text, as described in :func:`match_licenses`."""
        words, hashes, first_words, offsets = _bigrams(texts)
        spans = [[] for _ in range(len(texts))]
        for text_idx, template_idx, hits in self._candidates(hashes, offsets):
            for dice, overlap, first, last in self._stretches(
                hashes, hits, template_idx
            ):
                spans[text_idx].append(
                    (-dice * overlap, self._names[template_idx], first, last, dice)
                )

        matches = [[] for _ in spans]
        for text_idx in np.flatnonzero(list(map(len, spans))):
            text_bytes = words.data[
                words.text_offsets[text_idx] : words.text_offsets[text_idx + 1]
            ]
            char_offsets = np.append(0, np.cumsum(text_bytes & 0xC0 != 0x80))
            covered = set()
            for _, name, first, last, dice in sorted(spans[text_idx]):
                if covered.isdisjoint(range(first, last + 1)):
                    covered.update(range(first, last + 1))
                    byte_span = [
                        words.starts[first_words[first]],
                        words.ends[first_words[last] + 1],
                    ]
                    start, end = char_offsets[byte_span - words.text_offsets[text_idx]]
                    matches[text_idx].append((name, dice, start, end))
        return pa.array(matches, pa.list_(_MATCH))

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield text-template pairs that share enough distinct bigrams, with the hit positions."""
        bigram_ids = pc.index_in(hashes, self._bigrams).fill_null(-1).to_numpy()
        hits = np.flatnonzero(bigram_ids >= 0)
        counts = np.diff(self._offsets)[bigram_ids[hits]]
        template_ids = self._templates[
            concat_ranges(self._offsets[bigram_ids[hits]], counts)
        ]
        hits = np.repeat(hits, counts)
        pairs = (np.searchsorted(offsets, hits, "right") - 1) * len(
            self._names
        ) + template_ids

        distinct_hit_pairs = np.unique(
            pairs * len(self._bigrams) + bigram_ids[hits]
        ) // len(self._bigrams)
        candidates, overlaps = np.unique(distinct_hit_pairs, return_counts=True)
        candidates = candidates[
            overlaps >= self._least_shared[candidates % len(self._names)]
        ]
        order = np.argsort(pairs, kind="stable")
        starts, ends = (
            np.searchsorted(pairs[order], candidates, side)
            for side in ("left", "right")
        )
        for pair, start, end in zip(candidates.tolist(), starts, ends):
            yield *divmod(pair, len(self._names)), hits[order[start:end]]

    def _stretches(
        self, hashes: np.ndarray, hits: np.ndarray, template_idx: int
    ) -> Iterator[tuple[float, int, int, int]]:
        """Yield the highest-scoring span starting at each hit, if it meets the threshold."""
        min_overlap = self._least_shared[template_idx]
        max_length = int(
            self._lengths[template_idx] * (2 - self._threshold) / self._threshold + 1e-9
        )
        window_ends = np.searchsorted(hits, hits + max_length)
        for i in np.flatnonzero(window_ends - np.arange(len(hits)) >= min_overlap):
            hit_offsets = hits[i : window_ends[i]] - hits[i]
            is_new = np.zeros(hit_offsets[-1] + 1, bool)
            is_new[
                np.unique(hashes[hits[i] :][: len(is_new)], return_index=True)[1]
            ] = True
            overlaps = np.cumsum(is_new[hit_offsets])
            dice = (
                2
                * overlaps
                / (np.cumsum(is_new)[hit_offsets] + self._sizes[template_idx])
            )
            if dice[best := dice.argmax()] >= self._threshold:
                yield dice[best], overlaps[best], hits[i], hits[i + best]


def match_licenses(
    text: Column | str,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.9,
) -> Column:
    """Return the spans of ``text`` that match a template, as ``(license, dice, start, end)``.

    Matches are ranked by Dice coefficient times shared bigram count, descending, then by name and
    position. No match overlaps a higher-ranked one. ``start`` and ``end`` are character offsets.
    Texts are never truncated; null or empty texts have no matches.
    """
    matcher = LicenseMatcher(templates, threshold)

    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in in_slices(pa.record_batch({"text": texts}) for texts in batches):
            yield matcher.match(batch["text"])

    return arrow_udf(match, _MATCHES_SCHEMA)(text)


def scan_licenses(docs: DataFrame, **options) -> DataFrame:
    """Add ``matches`` for each row's ``text``, plus the top match's ``license`` and ``dice``.

    ``license`` and ``dice`` are null if nothing matches. Existing columns with these three names
    are replaced and all others are preserved. Rows are scanned independently, including
    duplicates. Empty input produces an empty result.
    """
    scanned_df = docs.withColumn("matches", match_licenses("text", **options))
    return scanned_df.withColumns(
        {name: get("matches", 0)[name] for name in ("license", "dice")}
    )


def run_scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document."""
    scanned_df = scan_licenses(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
    return scanned_df.select("doc_id", "license", "dice", "matches")
