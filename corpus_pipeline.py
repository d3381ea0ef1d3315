"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last return the ``documents`` schema.
Every stage ignores extra columns, never truncates text, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.llm.ngram_join import drop_near_duplicates
from landfall.llm.packing import packing_manifest
from landfall.llm.substring_dedup import remove_repeated_passages
from landfall.llm.tables import read_table
from landfall.llm.toxicity import train_corpus_model, drop_toxic
from landfall.sources.workspace import Workspace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on corpus labels. Keep null and empty texts."""
    return drop_toxic(docs.select(DOCUMENT_COLUMNS), train_corpus_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster and deduplicate identical rows.

    Documents with no words or a null ID are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified texts. Other rows are unchanged, even if null or empty.
    """
    deduped_df = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    filtered_df = deduped_df.filter("removed_words = 0 OR text <> ''")
    n_chars = expr("if(removed_words = 0, n_chars, length(text))")
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence, treating null text as empty."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("ngram_jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, packing_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.discard(previous_docs)
        return workspace.result(packing_stage(spark, docs, sf_dir))
