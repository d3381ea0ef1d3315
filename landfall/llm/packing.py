"""Pack tokenized documents into as few training sequences as possible.

Documents are split only when they exceed the sequence capacity. The packing plan uses only the
histogram of piece lengths, whose size is bounded by the capacity regardless of corpus size. Spark
then numbers the pieces of each length and joins them to their planned slots.
"""

import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from landfall import settings
from landfall.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    in_slices,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
)
from landfall.llm.chunks import SPLIT_PATTERN, encode_by_chunks, resolve_tokenizer_path
from landfall.llm.memory import releasing, limit_arrow_batch_size
from landfall.llm.packing_plan import PackingPlan, plan_sequences
from landfall.llm.tables import read_table, select_id_and_text
from landfall.sources.workspace import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_byte_level_ranks(path: str) -> dict[bytes, int]:
    """Load the token-to-id mapping of a byte-level BPE from a ``tokenizers`` JSON file.

    Token ids must follow merge order, as in GPT-2, and the tokenizer must not alter the text.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    vocab = tokenizer["model"]["vocab"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    merge_ids = [
        vocab["".join(pair).replace(" ", "")] for pair in tokenizer["model"]["merges"]
    ]
    if tokenizer["normalizer"] or not is_plain or merge_ids != sorted(merge_ids):
        raise ValueError(
            f"{path} is not a plain byte-level BPE whose ids follow its merges"
        )

    # The format stores visible Latin-1 bytes as is and maps the rest to code points from U+0100.
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    byte_decoder = dict(enumerate(escaped_bytes, 0x100))
    special_tokens = {token["content"] for token in tokenizer["added_tokens"]}
    regular_tokens = (
        (token, id_) for token, id_ in vocab.items() if token not in special_tokens
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): id_
        for token, id_ in regular_tokens
    }


class _ChunkEncoder:
    """Encode a batch of chunks in one call, using a delimiter that cannot occur in a chunk."""

    _MARKER = " < >"

    def __init__(self, ranks: dict[bytes, int]):
        self._marker_id = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "chunks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={self._MARKER: self._marker_id},
        )

    def __call__(self, chunks: pa.Array) -> pa.ListArray:
        delimited = pc.binary_join_element_wise(chunks, b"", self._MARKER.encode())
        text = get_bytes_and_offsets(delimited)[0].tobytes().decode(errors="replace")
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").view(np.int32)
        ends = np.flatnonzero(ids == self._marker_id)
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row, append ``end_id``, and split to fit ``capacity``.

    The result has ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32
    values). Only a document's first piece can be shorter than ``capacity``.

    Null or empty text produces only ``end_id``, and special token strings are encoded as plain
    text. Duplicate rows and rows with a null id are processed normally. Other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(
        read_byte_level_ranks(tokenizer_path)
    )

    @releasing
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _ChunkEncoder(ranks.value)
        for batch in in_slices(batches):
            encoded = encode_by_chunks(batch["text"], encoder)
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            )
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                token_counts[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids.astype("<i4", copy=False), counts_to_offsets(lengths)
                    ),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Pieces are contiguous from offset 0 and no sequence exceeds ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are replaced. All other columns are preserved and must
    include ``doc_id`` and ``piece``, which break ties between equal lengths. A length outside 1 to
    ``capacity`` raises ``ValueError``. Empty input produces an empty result.
    """
    spark = pieces_df.sparkSession
    with limit_arrow_batch_size(spark):
        materialized_df = materialize(pieces_df.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    # Salt the row numbering window to avoid skew, since most pieces may have the same length.
    salt = pmod(F.hash("doc_id", "piece"), lit(settings.get_shuffle_partitions(spark)))
    salted_df = materialized_df.select(
        "length", salt.alias("lot"), struct("*").alias("row")
    )
    bucket_counts_df = salted_df.groupBy("length", "lot").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "row.doc_id", "row.piece"
    )
    numbered_df = salted_df.join(
        bucket_counts_df.withColumn("before", bucket_offset), ["length", "lot"]
    ).withColumn("number", col("before") + row_number().over(bucket_window) - 1)

    slots_df = _build_slot_ranges(spark, plan_sequences(length_counts, capacity))
    assigned_df = numbered_df.join(broadcast(slots_df), "length").filter(
        "first <= number AND number < end"
    )
    return assigned_df.selectExpr(
        "row.*",
        "sequence + (number - first) div copies AS sequence_id",
        "offset + (number - first) % copies * length AS offset",
    )


def _build_slot_ranges(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build a lookup table from piece number ranges to slots, with a few rows per length."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, num_sequences in plan.items():
        offset = 0
        for length, copies in Counter(lengths).items():
            start = assigned_counts[length]
            assigned_counts[length] += copies * num_sequences
            slots.append(
                (length, start, assigned_counts[length], sequence_id, offset, copies)
            )
            offset += copies * length
        sequence_id += num_sequences
    columns = list(np.array(slots, np.int64).reshape(-1, 6).T)
    names = ["length", "first", "end", "sequence", "offset", "copies"]
    return spark.createDataFrame(pa.table(columns, names))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces from :func:`tokenize_into_pieces` into one row per sequence.

    Each row has the concatenated token ``ids`` and the pieces' ``offsets`` and ``doc_ids``.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
        )
    )


def packing_manifest(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each piece's sequence assignment, with a CRC32 checksum in place of its token ids."""
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path or resolve_tokenizer_path("byte_bpe_50k.json")
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return packing_manifest(read_table(spark, data_dir, "documents"))
