"""I/O helpers for CSV, text and Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from landfall import settings
from landfall.operators.skew import compute_salt, estimate_salt_buckets
from landfall.sources.workspace import replacing

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

UNNAMED_INDEX = "_c0"


def scan_csv(
    spark: SparkSession, path: str, multiline: bool = False, line_end: str | None = None
) -> DataFrame:
    """Read CSV files with headers, loading all columns as strings and empty fields as null.

    Column names are lowercased, and an unnamed first column becomes ``_c0``. A file with a
    different column order fails the read instead of being silently misread.

    ``multiline`` allows line breaks inside quoted fields. It makes files non-splittable, so use
    it for folders of moderately sized files rather than a single large file.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline)
    names = reader.csv(path, lineSep=line_end).columns
    schema = StructType(
        [StructField("" if n == UNNAMED_INDEX else n, StringType()) for n in names]
    )
    rows = reader.csv(path, schema=schema, enforceSchema=False, lineSep=line_end)
    return rows.toDF(*(name.lower() for name in names))


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder, in a format :func:`scan_csv` can read.

    Fields may contain line breaks, which makes files non-splittable, so rows per file are capped.
    """
    max_rows = settings.get_rows_per_task(rows.sparkSession)
    rows.write.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=max_rows).csv(
        path
    )


def scan_text(
    spark: SparkSession, path: str, column: str, line_end: str | None = None
) -> DataFrame:
    """Read text files as one row per line. Split on CR, LF or CRLF unless ``line_end`` is set."""
    return spark.read.text(path, lineSep=line_end).toDF(column)


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` and return a DataFrame backed by the new files.

    A failed write leaves the existing dataset intact; see :func:`replacing`.
    With ``partition_by``, small partitions get one file and skewed ones are salted across tasks.
    """
    writer = rows.write
    if partition_by:
        buckets = estimate_salt_buckets(rows, [partition_by])
        salted = rows.withColumn(
            "_salt", lit(0) if buckets is None else compute_salt(rows, buckets)
        )
        rebalanced = salted.hint("rebalance", partition_by, "_salt").drop("_salt")
        writer = rebalanced.write.partitionBy(partition_by)
    with replacing(rows.sparkSession, path) as staging_path:
        writer.parquet(staging_path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def append_parquet(rows: DataFrame, path: str, partition_by: str) -> None:
    """Append to a partitioned dataset in a few evenly sized files, leaving existing ones intact."""
    rebalanced = rows.hint("rebalance", partition_by)
    rebalanced.write.partitionBy(partition_by).parquet(path, mode="append")
