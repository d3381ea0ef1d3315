"""Parse arrival files from multiple senders, whose headers differ in column order and spelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, min_by, transform, when

from landfall.concurrency import run_concurrently
from landfall.functions.csv_fields import field_value, split_fields
from landfall.functions.records import arrival_date, record_key
from landfall.functions.text import ascii_lower
from landfall.functions.values import read_integer
from landfall.operators.joins import lookup_join
from landfall.operators.rows import select_with_pushdown_barrier, union_all
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import Workspace, create_scratch_folder

_TARGET_COLUMNS = ("cicid", "i94mode", "arrdate", "i94port", "visatype", "occup")


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line, field count and zero-based target column positions."""
    headers = lines.groupBy("file_name").agg(
        min_by("csv_line", "line_id").alias("header")
    )
    column_names = transform(
        split_fields("header"), lambda field: ascii_lower(field_value(field))
    )
    return headers.withColumn("names", column_names).selectExpr(
        "file_name",
        "header",
        "array_size(names) AS width",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {name}_at"
            for name in _TARGET_COLUMNS
        ),
    )


def parse_arrival_files(lines: DataFrame) -> DataFrame:
    """Parse each line using its file's header and set ``status`` to 'ok' or 'malformed'.

    A line is malformed if it or its header has invalid quoting, or if their field counts differ.
    Empty lines and repeated headers are skipped. Header metadata is attached with a lookup join,
    so a large file is parsed in parallel across all partitions that hold its lines.
    """
    data_lines = lookup_join(lines, _parse_file_headers(lines), ["file_name"])
    data_lines = data_lines.filter("csv_line <> '' AND csv_line <> header").drop(
        "header"
    )
    tokenized = select_with_pushdown_barrier(
        data_lines, "*", split_fields("csv_line").alias("fields")
    )
    has_expected_field_count = expr("coalesce(array_size(fields) = width, false)")

    values = (
        when(has_expected_field_count, field_value(get("fields", f"{name}_at"))).alias(
            name
        )
        for name in _TARGET_COLUMNS
    )
    status = when(has_expected_field_count, "ok").otherwise("malformed").alias("status")
    return tokenized.select("line_id", "file_name", status, "csv_line", *values).select(
        "line_id",
        "file_name",
        "status",
        record_key(),
        read_integer("i94mode").alias("i94mode"),
        arrival_date(),
        "i94port",
        "visatype",
        "occup",
        "csv_line",
    )


def read_arrival_files(
    lines: DataFrame, records_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid records, quarantine malformed lines with their raw text, and return both sets."""
    is_valid = col("status") == "ok"
    parsed = parse_arrival_files(lines).withColumn(
        "csv_line", when(~is_valid, col("csv_line"))
    )
    with Workspace(lines.sparkSession) as workspace:
        parsed = workspace.store(parsed)
        malformed = parsed.filter(~is_valid).select(
            "line_id", "file_name", "status", "csv_line"
        )
        outputs = run_concurrently(
            lines.sparkSession,
            lambda: write_parquet(
                parsed.filter(is_valid).drop("csv_line"), records_path
            ),
            lambda: write_parquet(malformed, quarantine_path),
        )
    return union_all(outputs).drop("csv_line")


def run_read_arrival_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered arrival files into a common schema and quarantine malformed lines."""
    output_dir = create_scratch_folder(spark)
    lines = InputTables(spark, data_dir).arrival_files
    return read_arrival_files(
        lines, f"{output_dir}/records", f"{output_dir}/quarantine"
    )
