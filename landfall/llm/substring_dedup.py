"""Deduplicate passages across a corpus, keeping the first occurrence of each.

Paragraphs are matched by MinHash banding, verified by exact Jaccard similarity and clustered into
connected components. This misses passages quoted inside a longer paragraph or made of short lines,
so every run of ``min_words`` words also gets a single-row MinHash and is verified by exact match.
The second pass examines only candidates with a collision of either kind.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from landfall.llm.arrays import (
    in_slices,
    to_list_array,
    splitmix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    positions_within_runs,
)
from landfall.llm.memory import releasing, limit_arrow_batch_size
from landfall.llm.repeats import Entries, repeated_keys
from landfall.llm.set_links import (
    exact_threshold,
    max_partner,
    filter_shared_tokens,
    find_similar_components,
)
from landfall.llm.tables import read_table, select_id_and_text
from landfall.llm.words import TokenizedTexts, to_sorted_sets, compute_set_digests
from landfall.operators.joins import salted_join
from landfall.sources.workspace import Workspace

_TEXT_KEY = ["doc_id", "text_hash"]

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_REMOVALS_SCHEMA = f"doc_id bigint, text_hash int, text string, removed_words bigint, removed_spans {_SPANS_SCHEMA}"
_PARAGRAPHS_SCHEMA = (
    "number bigint, first bigint, end bigint, digest binary, "
    "tokens array<bigint>, bands array<bigint>"
)

# Conservative estimate, as few corpora have shorter words. Only used to size a shuffle.
_BYTES_PER_WORD = 5


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Choose LSH ``(bands, rows)`` so a pair at the threshold collides with probability ``recall``.

    Uses the most rows per band that fit within ``max_hashes``, to minimize false positives.
    """
    if threshold == 1:
        return 1, max_hashes
    for rows in range(max_hashes, 0, -1):
        bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


@dataclass(frozen=True)
class PassageRules:
    """Passage deduplication settings. A paragraph is a line of at least ``min_words`` words."""

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.75
    recall: float = 0.995
    max_hashes: int = 64

    def paragraphs(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) word index of each paragraph."""
        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        boundaries = np.union1d(words.offsets, line_starts)
        is_paragraph = np.diff(boundaries) >= self.min_words
        return boundaries[:-1][is_paragraph], boundaries[1:][is_paragraph]

    def bands(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of LSH band keys for each list of shingles."""
        bands, rows = tune_bands(self.threshold, self.recall, self.max_hashes)
        multipliers = (
            splitmix64(np.arange(bands * rows)).astype(np.uint32).reshape(bands, rows)
            | 1
        )
        shingles32 = shingles.astype(np.uint32)
        keys = np.empty((len(offsets) - 1, bands), np.uint64)
        permuted = np.empty_like(shingles32)
        for band in range(bands):
            key = np.full(len(keys), band, np.uint64)
            for multiplier in multipliers[band]:
                np.multiply(shingles32, multiplier, out=permuted)
                key = splitmix64(key) + np.minimum.reduceat(permuted, offsets[:-1])
            keys[:, band] = key
        return keys.view(np.int64)

    def run_minima(self, words: TokenizedTexts) -> np.ndarray:
        """Compute the MinHash of the run of ``min_words`` words starting at each word.

        Shingles are half the run length so that common phrases do not cause collisions.
        """
        length = (self.min_words + 1) // 2
        count = max(len(words.hashes) - length + 1, 0)
        minima = words.run_hashes(slice(count), slice(length, length + count))
        window_size = 1
        while step := min(window_size, self.min_words - length + 1 - window_size):
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        return minima


def compute_passage_removals(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return the deduplicated text of each ``(doc_id, text)`` document that repeats a passage.

    The result has ``doc_id``, ``text_hash`` (Spark's ``hash`` of the original text), the new
    ``text``, ``removed_words``, and ``removed_spans`` as character offsets into the original text.
    For each passage, the earliest occurrence in the document with the smallest ``doc_id`` is kept.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL AND text IS NOT NULL")
    texts = texts.select("doc_id", F.hash("text").alias("text_hash"), "text")
    with limit_arrow_batch_size(docs.sparkSession), Workspace(
        docs.sparkSession
    ) as workspace:
        candidates = workspace.store(_find_candidate_docs(texts, rules, workspace))
        paragraphs = workspace.store(
            _find_duplicate_paragraphs(candidates, rules, workspace)
        )
        spans = paragraphs.unionByName(
            workspace.store(_find_duplicate_runs(candidates, rules))
        )
        spans_by_doc = spans.groupBy("number").agg(
            expr("collect_list(struct(first, end)) AS spans")
        )
        docs_with_spans = candidates.drop("colliding").join(spans_by_doc, "number")
        return workspace.result(
            docs_with_spans.mapInArrow(_remove_spans, _REMOVALS_SCHEMA)
        )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return every row of ``docs`` with duplicate passages removed from ``text``.

    Adds or overwrites ``removed_words`` and ``removed_spans`` and preserves all other columns.
    A text without duplicates is kept byte for byte regardless of length, and a fully duplicated
    text becomes empty. Rows with a null text or ID are unchanged and never count as a first
    occurrence. Rows with the same ID and text count as one document and get the same result.
    Empty input returns no rows. See :func:`compute_passage_removals` for which occurrence is kept.
    """
    removals = compute_passage_removals(docs, rules)
    keyed_docs = docs.select(
        "doc_id", F.hash("text").alias("text_hash"), struct("*").alias("row")
    )
    new_columns = {
        "text": coalesce("text", "row.text"),
        "removed_words": coalesce("removed_words", lit(0)),
        "removed_spans": coalesce("removed_spans", array().cast(_SPANS_SCHEMA)),
    }
    columns = {name: col("row")[name] for name in docs.columns} | new_columns
    joined = keyed_docs.join(removals, _TEXT_KEY, "left")
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _estimate_word_count(texts: DataFrame) -> int:
    return (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD


def _find_candidate_docs(
    texts: DataFrame, rules: PassageRules, workspace: Workspace
) -> DataFrame:
    """Return distinct documents with ``colliding`` MinHashes, assigning ``number`` in ID order."""

    def extract_minhashes(batch: pa.RecordBatch) -> Entries:
        words = TokenizedTexts(batch["text"])
        starts, ends = rules.paragraphs(words)
        bands = rules.bands(*words.shingles(starts, ends, rules.shingle_words))
        runs, offsets = words.run_starts(rules.min_words)
        minima = rules.run_minima(words)[runs]
        # Overlapping runs usually share a MinHash, which should not count as a collision.
        keep_mask = (
            positions_within_runs(minima + offsets_to_parent_indices(offsets))
            % rules.min_words
            == 0
        )
        rows = words.texts_at(
            np.append(np.repeat(starts, bands.shape[1]), runs[keep_mask])
        )
        return np.append(bands, minima[keep_mask]), *(
            batch[c].to_numpy()[rows] for c in _TEXT_KEY
        )

    num_bands, _ = tune_bands(rules.threshold, rules.recall, rules.max_hashes)
    expected_entries = _estimate_word_count(texts) * (num_bands + 4) // rules.min_words
    repeated = repeated_keys(texts, extract_minhashes, expected_entries).toDF(
        "key", *_TEXT_KEY, "is_first"
    )
    by_doc = repeated.repartition(*_TEXT_KEY).groupBy(_TEXT_KEY)
    collisions = by_doc.agg(collect_set("key").alias("colliding")).orderBy(_TEXT_KEY)
    numbered = workspace.store(
        collisions.withColumn("number", monotonically_increasing_id())
    )
    return texts.join(numbered, _TEXT_KEY).dropDuplicates(_TEXT_KEY)


def _collision_mask(minhashes: np.ndarray, candidates: pa.RecordBatch) -> np.ndarray:
    mask = pc.is_in(minhashes.ravel(), candidates["colliding"].flatten())
    return mask.to_numpy(zero_copy_only=False).reshape(minhashes.shape)


def _extract_candidate_paragraphs(
    candidates: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return one ``node`` per colliding paragraph, with its word span, shingles and band keys."""

    @releasing
    def extract_paragraphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            words = TokenizedTexts(batch["text"])
            starts, ends = rules.paragraphs(words)
            bands = rules.bands(*words.shingles(starts, ends, rules.shingle_words))
            counts = (collides := _collision_mask(bands, batch)).sum(axis=1)
            starts, ends, counts = (
                column[counts > 0] for column in (starts, ends, counts)
            )
            tokens, offsets = to_sorted_sets(
                *words.shingles(starts, ends, rules.shingle_words)
            )
            rows = words.texts_at(starts)
            yield pa.record_batch(
                {
                    "number": batch["number"].take(rows),
                    "first": starts - words.offsets[rows],
                    "end": ends - words.offsets[rows],
                    "digest": compute_set_digests(tokens, offsets),
                    "tokens": to_list_array(tokens, offsets),
                    "bands": to_list_array(bands[collides], counts_to_offsets(counts)),
                }
            )

    paragraphs = candidates.mapInArrow(extract_paragraphs, _PARAGRAPHS_SCHEMA)
    return paragraphs.withColumn("node", monotonically_increasing_id())


def _find_duplicate_paragraphs(
    candidates: DataFrame, rules: PassageRules, workspace: Workspace
) -> DataFrame:
    """Return word spans ``(number, first, end)`` for all but the first paragraph per cluster."""
    paragraphs = workspace.store(_extract_candidate_paragraphs(candidates, rules))
    position = struct("number", "first")
    agg_exprs = F.min("node").alias("node"), F.min(position).alias("place")
    distinct = workspace.store(paragraphs.groupBy("digest").agg(*agg_exprs))

    postings = paragraphs.join(distinct, "node").selectExpr(
        "node", "explode(bands) AS bucket"
    )
    shared_buckets = postings.groupBy("bucket").count().filter("count > 1")
    collisions = workspace.store(
        salted_join(postings, shared_buckets, ["bucket"], "left_semi")
    )
    sets = paragraphs.selectExpr("node", "bigint(size(tokens)) AS size", "tokens")
    threshold = exact_threshold(rules.threshold)
    sets = workspace.store(
        filter_shared_tokens(
            workspace.store(sets.join(collisions, "node", "left_semi")), threshold
        )
    )
    set_stats = sets.select("node", "size", "typicality", max_partner(threshold))
    components = find_similar_components(
        sets, workspace.store(collisions.join(set_stats, "node")), threshold
    )

    clustered = distinct.join(components, "node", "left")
    clustered = clustered.selectExpr(
        "digest", "place", "coalesce(component, node) AS cluster"
    )
    originals = clustered.groupBy("cluster").agg(F.min("place").alias("original"))
    originals = salted_join(clustered.drop("place"), originals, ["cluster"])
    spans = paragraphs.select("digest", "number", "first", "end")
    duplicates = salted_join(spans, originals, ["digest"]).filter(
        position != col("original")
    )
    return duplicates.select("number", "first", "end")


def _find_duplicate_runs(candidates: DataFrame, rules: PassageRules) -> DataFrame:
    """Return word spans ``(number, first, end)`` of ``min_words`` runs seen verbatim earlier."""

    def extract_run_hashes(batch: pa.RecordBatch) -> Entries:
        words = TokenizedTexts(batch["text"])
        starts, _ = words.run_starts(rules.min_words)
        starts = starts[_collision_mask(rules.run_minima(words)[starts], batch)]
        hashes = words.run_hashes(starts, starts + rules.min_words)
        rows = words.texts_at(starts)
        _, first_idx, inverse = np.unique(
            hashes + rows, return_index=True, return_inverse=True
        )
        distance = starts - starts[first_idx][inverse]
        entries = hashes, batch["number"].to_numpy()[rows], starts - words.offsets[rows]
        return tuple(
            column[(distance == 0) | (distance >= rules.min_words)]
            for column in entries
        )

    repeated = repeated_keys(
        candidates, extract_run_hashes, _estimate_word_count(candidates)
    )
    # Runs starting within ``min_words`` of each other overlap, so merge each group into one span.
    duplicates = repeated.filter("NOT is_first")
    groups = duplicates.groupBy(
        col("owner").alias("number"), expr(f"tag div {rules.min_words}")
    )
    spans = groups.agg(
        F.min("tag").alias("first"), (F.max("tag") + rules.min_words).alias("end")
    )
    return spans.select("number", "first", "end")


@releasing
def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in in_slices(batches):
        words = TokenizedTexts(batch["text"])
        base_offsets = np.repeat(
            words.offsets[:-1], batch["spans"].value_lengths().to_numpy()
        )
        depth_deltas = np.zeros(len(words.starts) + 1, np.int64)
        for positions, delta in zip(batch["spans"].flatten().flatten(), (1, -1)):
            np.add.at(depth_deltas, base_offsets + positions.to_numpy(), delta)
        is_removed = np.cumsum(depth_deltas) > 0

        results = []
        for row, text in enumerate(batch["text"].cast(pa.large_binary()).to_pylist()):
            word_slice = slice(*words.offsets[row : row + 2])
            byte_offset = words.text_offsets[row]
            starts = words.starts[word_slice] - byte_offset
            ends = words.ends[word_slice] - byte_offset
            results.append(
                _remove_marked_words(text, starts, ends, is_removed[word_slice])
            )
        texts, counts, spans = zip(*results)
        new_columns = {
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "removed_words": pa.array(counts, pa.int64()),
            "removed_spans": pa.array(spans, spans_type),
        }
        yield pa.record_batch({name: batch[name] for name in _TEXT_KEY} | new_columns)


def _remove_marked_words(
    text: bytes, starts: np.ndarray, ends: np.ndarray, is_removed: np.ndarray
) -> tuple[bytes, int, list[tuple[int, int]]]:
    """Return the text without the marked words, their count, and the removed character spans.

    Each removed span also includes the adjacent whitespace on the side with fewer line breaks.
    """
    word_spans = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).reshape(-1, 2)
    byte_offsets = []
    for start, end in word_spans.tolist():
        left = ends[start - 1] if start else 0
        right = starts[end] if end < len(starts) else len(text)
        if start and end < len(starts):
            if text.count(b"\n", left, starts[start]) >= text.count(
                b"\n", ends[end - 1], right
            ):
                left = starts[start]
            else:
                right = ends[end - 1]
        byte_offsets += [left, right]
    cleaned = b"".join(
        text[a:b]
        for a, b in zip([0, *byte_offsets[1::2]], [*byte_offsets[::2], len(text)])
    )
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    char_offsets = (
        byte_offsets - np.searchsorted(continuations, byte_offsets)
    ).tolist()
    return (
        cleaned,
        int(is_removed.sum()),
        list(zip(char_offsets[::2], char_offsets[1::2])),
    )


def run_remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate passages of 50 or more words removed."""
    return remove_repeated_passages(
        select_id_and_text(read_table(spark, data_dir, "documents"))
    )
