"""Train a toxicity classifier on labelled documents, and score or filter a corpus with it."""

import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    expr,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from landfall.llm.arrays import in_slices
from landfall.llm.memory import releasing
from landfall.llm.tables import read_table, select_id_and_text
from landfall.llm.toxicity_model import ToxicityModel, fit

THRESHOLD = 0.7

# Hold out one third of the documents for evaluation. Their labels are never used in training.
HOLDOUT_PREDICATE = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 2_500,
    max_bytes: int = 8_000_000,
    steps: int = 100,
) -> ToxicityModel:
    """Train a classifier on ``docs`` using the binary ``toxic`` column of ``labels``.

    Training runs in a single task on a deterministic sample of untruncated texts. Each class is
    capped at ``max_texts`` texts and ``max_bytes`` in total, and texts over ``max_bytes // 20``
    bytes are skipped. Null IDs, texts and labels are ignored, and a document with conflicting
    labels counts as toxic. If either class has no texts, the model predicts the toxic base rate.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("is_toxic")
    )
    base_rate = valid_labels.agg(avg(col("is_toxic").cast("int"))).first()[0] or 0.0

    sampling_hash = xxhash64("doc_id")
    toxic, non_toxic = (
        valid_labels.filter(col("is_toxic") == label)
        .orderBy(sampling_hash)
        .limit(max_texts)
        for label in (True, False)
    )
    candidates = select_id_and_text(docs).join(
        broadcast(toxic.union(non_toxic)), "doc_id"
    )
    candidates = candidates.withColumn("text", make_valid_utf8("text"))
    candidates = candidates.filter(octet_length("text") <= max_bytes // 20)
    window = Window.partitionBy("is_toxic").orderBy(sampling_hash, "text")
    cumulative_bytes = F.sum(octet_length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = candidates.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= max_bytes
    )

    @releasing
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        table = table.sort_by([("is_toxic", "ascending"), ("so_far", "ascending")])
        model = fit(
            table["text"].combine_chunks(),
            table["is_toxic"].to_numpy(),
            base_rate,
            steps,
        )
        yield pa.record_batch({"model": [pickle.dumps(vars(model))]})

    model_row = sample.groupBy().applyInArrow(train, "model binary").first()
    return (
        ToxicityModel(**pickle.loads(model_row.model))
        if model_row
        else ToxicityModel(base_rate)
    )


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Return the probability (0 to 1) that a text is toxic, based on the text alone.

    Every window is scored, regardless of text length. Null texts and texts without words score 0.
    """

    @releasing
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in in_slices(pa.record_batch({"text": texts}) for texts in batches):
            yield pa.array(model.score(batch["text"]), pa.float64())

    return arrow_udf(score, "double")(make_valid_utf8(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only rows whose ``text`` scores strictly below ``threshold``.

    Retained rows are unchanged, including any extra columns. Each row is scored independently,
    even if it is a duplicate. Empty input returns no rows.
    """
    return docs.filter(toxicity_score(model, "text") < threshold)


def train_corpus_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the corpus's labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_PREDICATE}")
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag those in the holdout set."""
    score = toxicity_score(train_corpus_model(spark, data_dir), "text").alias("score")
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    scored = docs.select("doc_id", expr(HOLDOUT_PREDICATE).alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
