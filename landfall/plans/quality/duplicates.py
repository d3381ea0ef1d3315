"""Detect duplicate keys and rows, and deduplicate border crossings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, lit, replace, xxhash64

from landfall.functions.records import admission_number, arrival_date, record_key
from landfall.functions.text import null_to_empty, normalize_code
from landfall.operators.aggregates import group_by_high_cardinality
from landfall.operators.joins import KeyFilter
from landfall.operators.rows import (
    explode_variants,
    select_with_pushdown_barrier,
    union_all,
)
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import materialize, create_scratch_folder

_CHECKED_SOURCES = (
    "arrival_records",
    "arrival_feed",
    "temperature_readings",
    "temperature_feed",
    "port_labels",
)

# Aggregation uses about 100 bytes per 8-byte hash, so hashes need smaller chunks than full rows.
_HASH_CHUNK_BYTES = 2 * 2**20


def duplicate_arrival_keys(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Find the keys that would be duplicated if the feed were appended to the extract.

    Keys are grouped both as strings (``basis`` ``raw``) and as integers (``typed``), where
    differently formatted values collide. Missing and unparseable keys are grouped under ``''``.
    Rows are counted first to size the shuffle.
    """
    keys = records.selectExpr("cicid", "true AS in_extract").unionByName(
        feed.selectExpr("cicid", "false AS in_extract")
    )
    key_variants = explode_variants(
        [
            {"basis": "raw", "key_text": null_to_empty("cicid")},
            {"basis": "typed", "key_text": null_to_empty(record_key().cast("string"))},
        ]
    )
    groups = group_by_high_cardinality(
        keys.select(key_variants, "in_extract"), ["basis", "key_text"], keys.count()
    )
    return groups.agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(if(in_extract, copies, 0)) AS extract_rows"),
    ).filter("row_count > 1")


def _pack_text_columns(df: DataFrame) -> DataFrame:
    """Pack all string columns into one binary column. Distinct rows remain distinct.

    Spark adds up to 15 bytes of overhead per field, which exceeds the size of most raw values.
    """

    def escape_column(name: str) -> Column:
        escaped = replace(replace(name, lit("~"), lit("~~")), lit("|"), lit("~|"))
        return coalesce(escaped, lit("~0"))

    string_columns = (
        escape_column(name) for name, dtype in df.dtypes if dtype == "string"
    )
    other_columns = (name for name, dtype in df.dtypes if dtype != "string")
    packed = df.select(concat_ws("|", *string_columns).cast("binary"), *other_columns)
    return packed.toDF(*(f"field_{i}" for i in range(len(packed.columns))))


def _find_duplicate_candidates(df: DataFrame, row_count: int) -> DataFrame:
    """Return all duplicate rows, plus a few false positives, by shuffling only row hashes."""
    # Spark cannot hash maps. Skipping them is safe because duplicates match on the other columns.
    hashable_columns = (name for name, dtype in df.dtypes if "map<" not in dtype)
    hashed = df.withColumn("_hash", xxhash64(lit(0), *hashable_columns))
    groups = group_by_high_cardinality(
        hashed.select("_hash"), ["_hash"], row_count, _HASH_CHUNK_BYTES
    )
    duplicate_filter = KeyFilter.of(
        groups.agg(F.sum("copies").alias("n")).filter("n > 1"), ["_hash"]
    )
    if duplicate_filter.words.isEmpty():
        return df.limit(0)
    candidates, _ = duplicate_filter.split(hashed)
    return candidates.drop("_hash")


def _build_duplicate_report(table_name: str, df: DataFrame) -> DataFrame:
    row_count = df.count()
    packed = _pack_text_columns(_find_duplicate_candidates(df, row_count))
    groups = group_by_high_cardinality(packed, packed.columns, row_count)
    metrics = groups.agg(F.sum("copies").alias("copies")).selectExpr(
        f"{row_count}L AS row_count",
        "row_count - coalesce(sum(copies - 1), 0) AS distinct_rows",
        "row_count - distinct_rows AS surplus_rows",
        "coalesce(max(copies), least(row_count, 1)) AS most_copies",
        "surplus_rows = 0 AS passed",
    )
    return metrics.select(lit(table_name).alias("table_name"), "*")


def duplicate_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the full-row duplicates in each table.

    The first scan finds duplicate row hashes. If there are any, a second scan fetches the candidate
    rows, and only these are shuffled and compared in full, so the counts are exact. Rows are
    counted first to size the shuffles. The tables must not change between scans.
    """
    return union_all(_build_duplicate_report(name, df) for name, df in tables.items())


def drop_double_entries(records: DataFrame) -> DataFrame:
    """Deduplicate crossings, keeping the first full record and the record count as ``entries``.

    The deduplication key is the normalized admission number, arrival date and port; records with
    an incomplete key are always kept. Only these three fields are shuffled to find duplicates,
    and only candidate duplicates are shuffled for the join.
    """
    dedup_key = {
        "_admission": admission_number(),
        "_day": arrival_date(),
        "_port": normalize_code("i94port"),
    }
    duplicates = materialize(
        select_with_pushdown_barrier(
            records, "row_no", *(expr.alias(name) for name, expr in dedup_key.items())
        )
        .filter("_admission IS NOT NULL AND _day IS NOT NULL AND _port <> ''")
        .groupBy(*dedup_key)
        .agg(F.min("row_no").alias("_first"), count("*").alias("entries"))
        .filter("entries > 1")
    )
    candidates, unique_records = KeyFilter.of(duplicates, list(dedup_key)).split(
        records.withColumns(dedup_key)
    )
    first_records = candidates.join(duplicates, list(dedup_key), "left").filter(
        "nvl(_first, row_no) = row_no"
    )
    deduplicated = union_all([unique_records, first_records])
    return deduplicated.select(
        *records.columns, coalesce("entries", lit(1)).alias("entries")
    )


def run_duplicate_arrival_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in the combined extract and feed."""
    inputs = InputTables(spark, data_dir)
    return duplicate_arrival_keys(inputs.arrival_records, inputs.arrival_feed)


def run_duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw source for full-row duplicates, ignoring the extract's row number."""
    inputs = InputTables(spark, data_dir)
    tables = {name: inputs.table(name).drop("row_no") for name in _CHECKED_SOURCES}
    return duplicate_row_counts(tables)


def run_drop_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated extract and list the retained records."""
    crossings = drop_double_entries(InputTables(spark, data_dir).arrival_records)
    written = write_parquet(crossings, f"{create_scratch_folder(spark)}/crossings")
    return written.select("row_no", record_key(), "entries")
