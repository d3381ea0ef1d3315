"""Load valid records and quarantine the rest, so that a few bad records do not fail a run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from landfall.concurrency import run_concurrently
from landfall.functions.records import (
    has_overlong_code,
    is_air_travel,
    is_new_record,
    port,
    record_key,
    visa_type,
)
from landfall.functions.values import read_integer
from landfall.operators import checks
from landfall.operators.joins import KeyFilter, salted_join
from landfall.operators.rows import select_with_pushdown_barrier, union_all
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import Workspace, create_scratch_folder

_ROW_ID_COLUMNS = ["origin_id", "_copy"]


def _candidates(records: DataFrame, feed: DataFrame, workspace: Workspace) -> DataFrame:
    """Union the extract with the feed's new records, tagged with ``origin`` and ``origin_id``.

    Duplicate messages match in every column, so each feed row gets a persisted ID, ``_copy``.
    """
    extract = records.withColumnRenamed("row_no", "origin_id").selectExpr(
        "*", "-1L AS _copy"
    )
    new_records = feed.filter(is_new_record()).withColumnRenamed(
        "delivery_id", "origin_id"
    )
    new_records = workspace.store(
        new_records.withColumn("_copy", monotonically_increasing_id())
    )
    return union_all(
        df.select(lit(origin).alias("origin"), "*")
        for origin, df in (("extract", extract), ("feed", new_records))
    )


def _row_validation_error() -> Column:
    """Return a record's first row-level validation error, or null if it has none."""
    return (
        when(isnull("_key"), "bad_key")
        .when(read_integer("i94mode").isNull(), "bad_mode")
        .when(has_overlong_code(), "too_long")
    )


def _assign_rejection_reasons(candidates: DataFrame) -> DataFrame:
    """Return each candidate's row ID, cleaned fields and rejection reason (null if accepted).

    Among valid records that share a key, the first is kept: extract before feed, then lowest ID.
    """
    validated = select_with_pushdown_barrier(
        candidates.withColumn("_key", record_key()),
        *_ROW_ID_COLUMNS,
        "_key",
        port(),
        visa_type(),
        is_air_travel().alias("by_air"),
        _row_validation_error().alias("reason"),
    )
    duplicate_keys = (
        validated.filter("reason IS NULL")
        .groupBy("_key")
        .agg(
            count("*").alias("_holders"),
            expr("min(origin_id) FILTER (WHERE _copy < 0) AS _first_row"),
            expr("min_by(_copy, origin_id) FILTER (WHERE _copy >= 0) AS _first_copy"),
        )
        .filter("_holders > 1")
    )
    is_first = "if(_copy < 0, origin_id = _first_row, _first_row IS NULL AND _copy = _first_copy)"
    reason = f"coalesce(reason, if(_holders > 1 AND NOT {is_first}, 'repeated_key', NULL)) AS reason"
    joined = salted_join(validated, duplicate_keys, ["_key"], "left")
    return joined.selectExpr(
        *_ROW_ID_COLUMNS, "_key AS cicid", "i94port", "visatype", "by_air", reason
    )


def quarantine_arrivals(
    records: DataFrame, feed: DataFrame, immigration_path: str, quarantine_path: str
) -> DataFrame:
    """Write the accepted air arrivals, and quarantine the full rejected rows with their ``reason``.

    Each candidate is validated once on a few columns; only rejected rows are fetched in full.
    Returns the written quarantine dataset. Raises ``QualityError`` if row counts do not reconcile.
    """
    with Workspace(records.sparkSession) as workspace:
        candidates = _candidates(records, feed, workspace)
        validated = workspace.store(_assign_rejection_reasons(candidates))
        accepted = validated.filter("reason IS NULL")
        arrivals = accepted.filter("by_air").select("cicid", "i94port", "visatype")
        reasons = validated.filter("reason IS NOT NULL").select(
            *_ROW_ID_COLUMNS, "reason"
        )
        prefiltered, _ = KeyFilter.of(reasons, _ROW_ID_COLUMNS).split(candidates)
        rejected = prefiltered.join(reasons, _ROW_ID_COLUMNS).select(
            *candidates.columns, "reason"
        )
        loaded, quarantined = run_concurrently(
            records.sparkSession,
            lambda: write_parquet(arrivals, immigration_path),
            lambda: write_parquet(rejected.drop("_copy"), quarantine_path),
        )
        accounted_for = [loaded, accepted.filter("NOT by_air"), quarantined]
        checks.enforce_checks(
            checks.check_row_counts_reconcile(candidates, accounted_for, "immigration")
        )
    return quarantined


def run_quarantine_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the extract and the feed, and list the rejected ones."""
    inputs = InputTables(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    rejected = quarantine_arrivals(
        inputs.arrival_records,
        inputs.arrival_feed,
        f"{output_dir}/immigration",
        f"{output_dir}/quarantine",
    )
    return rejected.selectExpr("origin", "origin_id", "cicid AS raw_cicid", "reason")
