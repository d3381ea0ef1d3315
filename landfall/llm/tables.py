"""Corpus tables, each stored as a Parquet file or directory named ``<name>.parquet``.

=============  =========================================================
``documents``  ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``     ``doc_id``, ``quality``, ``toxic``; 0 or 1, for some documents
``embeddings`` ``vec_id``, ``embedding``, ``label``
``pages``      ``page_id``, ``url``, ``html``
=============  =========================================================
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    doc_id = col(id_column).cast("bigint")
    text = col(text_column).cast("string")
    return docs.select(doc_id.alias("doc_id"), text.alias("text"))
