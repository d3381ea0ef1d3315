"""Exact Jaccard similarity self-join of documents on their word shingles.

Candidates are generated by prefix filtering with token combinations (Wang et al., "Local Similarity
Search for Unstructured Text", 2016). Shingles are globally ordered by ascending frequency, so
similar sets must have overlapping prefixes. A rare shingle in the prefix is a signature by itself.
Frequent shingles would create oversized buckets, so they are indexed only in pairs or triples, and
the prefix is extended to compensate.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    min_by,
    monotonically_increasing_id,
    struct,
)

from landfall.llm.arrays import (
    in_slices,
    splitmix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    positions_within_runs,
    concat_ranges,
    run_starts,
)
from landfall.llm.memory import releasing, limit_arrow_batch_size
from landfall.llm.repeats import Entries, repeated_keys
from landfall.llm.set_links import (
    exact_threshold,
    has_enough_shared_tokens,
    filter_shared_tokens,
    find_similar_components,
)
from landfall.llm.tables import read_table, select_id_and_text
from landfall.llm.words import TokenizedTexts, to_sorted_sets, compute_set_digests
from landfall.operators.joins import salted_join
from landfall.sources.workspace import Workspace

# Frequencies (in distinct sets) at which a shingle is indexed only in pairs, and only in triples.
CLASS_LOWER_BOUNDS = (32, 65_536)

_MAX_COMBINATIONS = 32
_TOKENS_PER_SLICE = 2**18

_TEXT_KEY = ["doc_id", "text_hash"]
_IS_ELIGIBLE = "doc_id IS NOT NULL AND size > 0"


def ngram_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    class_floors: Sequence[int] = CLASS_LOWER_BOUNDS,
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows into connected components by shingle set similarity.

    Text is split on ASCII whitespace, with A to Z lowercased. The result has one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id), ``text_hash``
    and ``kept``, which flags the component's representative text.

    A text with fewer than ``shingle_words`` words is a single shingle. A null or blank text has no
    shingles and forms its own component. Texts are never truncated. Rows with duplicate ids are
    each clustered by their own text. Rows with a null id are kept, with a null ``component_id``.
    Other columns are ignored, and empty input produces an empty result. The Jaccard ``threshold``
    is inclusive; ``class_floors`` affects only performance.
    """
    texts_df = select_id_and_text(docs).select(
        "doc_id", F.hash("text").alias("text_hash"), "text"
    )
    min_jaccard = exact_threshold(threshold)

    def build_shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(batch["text"])
        return to_sorted_sets(
            *words.shingles(words.offsets[:-1], words.offsets[1:], shingle_words)
        )

    @releasing
    def summarize_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            tokens, offsets = build_shingle_sets(batch)
            summary = batch.drop_columns("text").append_column(
                "size", pa.array(np.diff(offsets))
            )
            yield summary.append_column("digest", compute_set_digests(tokens, offsets))

    def extract_entries(batch: pa.RecordBatch) -> Entries:
        tokens, offsets = build_shingle_sets(batch)
        return tokens, *(
            np.repeat(batch[name].to_numpy(), np.diff(offsets)) for name in _TEXT_KEY
        )

    with limit_arrow_batch_size(docs.sparkSession), Workspace(
        docs.sparkSession
    ) as workspace:
        schema = "doc_id bigint, text_hash int, size bigint, digest binary"
        summary_df = workspace.store(texts_df.mapInArrow(summarize_sets, schema))
        distinct_df = workspace.store(
            _deduplicate_sets(summary_df.filter(_IS_ELIGIBLE))
        )
        total_shingles = summary_df.agg(F.sum("size")).first()[0] or 0
        repeated_df = workspace.store(
            repeated_keys(
                texts_df.filter("doc_id IS NOT NULL"), extract_entries, total_shingles
            )
        )
        candidates_df = workspace.store(
            _attach_shared_tokens(repeated_df, distinct_df).filter(
                has_enough_shared_tokens(min_jaccard)
            )
        )
        sets_df = workspace.store(filter_shared_tokens(candidates_df, min_jaccard))
        workspace.discard(repeated_df, candidates_df)

        postings_df = workspace.store(
            build_prefix_postings(sets_df, min_jaccard, class_floors)
        )
        return workspace.result(
            _assign_components(
                summary_df,
                distinct_df,
                find_similar_components(sets_df, postings_df, min_jaccard),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per component from :func:`ngram_components`, preserving all columns.

    Among rows with the same id and text, keep the one whose other columns sort first as a string.
    """
    representatives_df = ngram_components(docs, **options).filter("kept")
    keyed_df = docs.select(
        "doc_id", F.hash("text").alias("text_hash"), struct("*").alias("row")
    )
    first_row = min_by("row", col("row").dropFields("text").cast("string")).alias("row")
    deduped_df = (
        keyed_df.join(representatives_df, _TEXT_KEY, "left_semi")
        .groupBy(_TEXT_KEY)
        .agg(first_row)
    )
    return deduped_df.select("row.*").union(docs.filter("doc_id IS NULL"))


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Keep each distinct set's smallest text key and assign ``node`` ids in that key order."""
    sets_df = rows.groupBy("digest", "size").agg(
        F.min(struct(_TEXT_KEY)).alias("first")
    )
    return sets_df.orderBy("first", "digest").withColumn(
        "node", monotonically_increasing_id()
    )


def _attach_shared_tokens(repeated_df: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Collect the tokens of each distinct set that also occur in other rows."""
    tokens_df = repeated_df.selectExpr("owner AS doc_id", "tag AS text_hash", "key")
    joined_df = tokens_df.join(distinct_df.select("first.*", "node", "size"), _TEXT_KEY)
    sets_df = joined_df.groupBy(*_TEXT_KEY, "node", "size").agg(
        collect_set("key").alias("tokens")
    )
    return sets_df.select("node", "size", "tokens")


def _assign_components(
    rows: DataFrame, distinct_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Label each row with its component's representative, the text with the smallest key."""
    members_df = distinct_df.join(components_df, "node", "left")
    members_df = members_df.selectExpr("digest", "coalesce(component, node) AS node")
    representatives_df = salted_join(
        members_df, distinct_df.select("node", "first"), ["node"]
    )
    clustered_df = salted_join(
        rows.filter(_IS_ELIGIBLE), representatives_df.drop("node"), ["digest"]
    )
    ineligible_df = rows.filter(f"NOT ({_IS_ELIGIBLE})").withColumn(
        "first", struct(_TEXT_KEY)
    )
    return clustered_df.unionByName(ineligible_df).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "text_hash",
        "first <=> struct(doc_id, text_hash) AS kept",
    )


def build_prefix_postings(
    sets_df: DataFrame, threshold: Fraction, class_floors: Sequence[int]
) -> DataFrame:
    """Build prefix signature postings for the sets from :func:`filter_shared_tokens`.

    Any two similar sets share a signature. Lower thresholds put more tokens in each cell, so
    frequency classes that would produce too many combinations are merged into the class below.
    """
    while _combinations_per_token(len(class_floors) + 1, threshold) > _MAX_COMBINATIONS:
        class_floors = class_floors[:-1]

    @releasing
    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_offsets = counts_to_offsets(batch["size"].to_numpy())[:-1]
            boundaries = np.append(
                run_starts(token_offsets // _TOKENS_PER_SLICE), len(batch)
            )
            for start, end in zip(boundaries, boundaries[1:]):
                yield from _compute_signatures(
                    batch[start:end], threshold, class_floors
                ).to_batches()

    schema = (
        "node bigint, size bigint, typicality float, bucket bigint, max_partner bigint"
    )
    return sets_df.drop("sketch").mapInArrow(generate_signatures, schema)


def _combinations_per_token(k: int, threshold: Fraction) -> Fraction:
    """Estimate worst-case combinations per token when the highest class combines ``k`` tokens."""
    return (k * (k - 1) / threshold**2) ** (k - 1) / math.factorial(k)


def _compute_signatures(
    sets: pa.RecordBatch, threshold: Fraction, class_floors: Sequence[int]
) -> pa.Table:
    """Compute signatures at every power-of-two scale the smaller set of a similar pair could have.

    Tokens of class k are hashed into as many cells as the scale allows and combined only within a
    cell, which keeps the combination count proportional to the set size. If a set has n tokens in
    a cell and shares fewer than k, at least n - k + 1 are mismatches. The prefix ends once the
    mismatches would rule out the minimum overlap.
    """
    p, q = threshold.numerator, threshold.denominator
    sizes = sets["size"].to_numpy()
    counts = sets["tokens"].value_lengths().to_numpy()
    tokens = splitmix64(sets["tokens"].flatten().to_numpy())
    offsets = counts_to_offsets(counts)
    classes = (
        np.searchsorted(class_floors, sets["frequencies"].flatten().to_numpy(), "right")
        + 1
    )
    set_indices = offsets_to_parent_indices(offsets)
    min_overlaps = -(-sizes * p // q)
    # Maximum tokens per set that can be left out of all combinations, given one cell per class.
    max_uncombined = max(sum(range(len(class_floors) + 1)), 1)

    signatures = []
    scales, min_scales = (
        2 ** np.log2(n).astype(np.int64) for n in (sizes, min_overlaps)
    )
    while (is_active := scales >= min_scales).any():
        cell_counts = (np.maximum(-(-scales * p // q) - 1, 0) // max_uncombined)[
            set_indices
        ]
        arity = np.where(cell_counts > 0, classes, 1)
        cell_ids = tokens % np.maximum(cell_counts, 1).astype(np.uint64)
        cells = _TokenCells(
            tokens, splitmix64(set_indices * (len(class_floors) + 2) + arity) + cell_ids
        )

        ends_combination = cells.earlier >= arity - 1
        mismatches = counts_to_offsets(ends_combination)
        max_overlaps = (counts + mismatches[offsets[:-1]])[set_indices] - mismatches[
            :-1
        ]
        in_prefix = (
            ends_combination
            & (max_overlaps >= min_overlaps[set_indices])
            & is_active[set_indices]
        )
        for k in range(1, len(class_floors) + 2):
            last_indices, keys = cells.combinations(
                np.flatnonzero(in_prefix & (arity == k)), k
            )
            signatures.append(
                (
                    keys.view(np.int64),
                    set_indices[last_indices],
                    max_overlaps[last_indices],
                )
            )
        scales = scales // 2

    keys, row_indices, max_overlaps = map(np.concatenate, zip(*signatures))
    postings = pa.table(sets.select(["node", "size", "typicality"]).take(row_indices))
    postings = postings.append_column("bucket", pa.array(keys))
    with_limits = postings.append_column(
        "limit", pa.array(max_overlaps * (p + q) // p - sizes[row_indices])
    )
    deduped = with_limits.group_by(postings.column_names, use_threads=False).aggregate(
        [("limit", "max")]
    )
    return deduped.rename_columns({"limit_max": "max_partner"})


class _TokenCells:
    """Tokens grouped by cell in input order. ``earlier`` is each token's index within its cell."""

    def __init__(self, tokens: np.ndarray, cell_keys: np.ndarray):
        order = np.argsort(cell_keys, kind="stable")
        self._tokens = tokens
        self._grouped = tokens[order]
        self.earlier = np.empty_like(order)
        self._starts = np.empty_like(order)
        self.earlier[order] = positions_within_runs(cell_keys[order])
        self._starts[order] = np.arange(len(order)) - self.earlier[order]

    def combinations(
        self, last_indices: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum each selected token with every combination of k - 1 earlier tokens in its cell."""
        keys = self._tokens[last_indices]
        choices = self.earlier[last_indices]
        for _ in range(k - 1):
            last_indices = np.repeat(last_indices, choices)
            keys = np.repeat(keys, choices)
            choices = concat_ranges(0, choices)
            keys += self._grouped[self._starts[last_indices] + choices]
        return last_indices, keys


def run_ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingles at a Jaccard threshold of 0.75."""
    components_df = ngram_components(read_table(spark, data_dir, "documents"))
    return components_df.select("doc_id", "n_shingles", "component_id")
