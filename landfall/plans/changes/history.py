"""Build the version history (SCD Type 2) of each arrival record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from landfall.functions.records import (
    departure_date,
    is_deletion,
    port,
    record_key,
    visa_type,
)
from landfall.functions.values import read_integer
from landfall.operators.aggregates import latest_per_key
from landfall.operators.rows import select_with_pushdown_barrier, union_all
from landfall.operators.sequences import SkewAwareWindow
from landfall.operators.skew import find_hot_keys
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import create_scratch_folder


def _record_state() -> Column:
    return struct(
        port(), visa_type(), read_integer("i94mode").alias("i94mode"), departure_date()
    )


def _build_change_events(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one change event per key and timestamp.

    ``sent_at`` is null for extract rows, and ``state`` is null for deletes.
    """
    extract_events = select_with_pushdown_barrier(
        records, record_key(), col("row_no").alias("id"), _record_state().alias("state")
    )
    feed_events = select_with_pushdown_barrier(
        feed,
        record_key(),
        "sent_at",
        col("delivery_id").alias("id"),
        when(~is_deletion(), _record_state()).alias("state"),
    )
    events = union_all([extract_events, feed_events]).filter("cicid IS NOT NULL")
    return latest_per_key(events, ["cicid", "sent_at"], ["id"]).drop("id")


def arrival_versions(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per record version, valid from ``valid_from`` until ``valid_to``.

    Messages that repeat the current state are ignored, and a delete closes a version without
    opening another. ``valid_from`` is null for the extract's version, and ``valid_to`` is null for
    the current version.
    """
    # The extract contributes at most one event per key, so only the feed can cause skew.
    is_hot_key = find_hot_keys(feed.select(record_key()).dropna(), ["cicid"])
    lag_window = SkewAwareWindow(
        "cicid", ["sent_at"], previous={"state_before": "state"}
    )
    version_window = SkewAwareWindow(
        "cicid",
        ["sent_at"],
        following={"valid_to": "sent_at"},
        running_sum={"version": "starts"},
    )
    changes = (
        lag_window.over(_build_change_events(records, feed), is_hot_key)
        .filter("state IS DISTINCT FROM state_before")
        .selectExpr("cicid", "sent_at", "state", "int(state IS NOT NULL) AS starts")
    )
    versions = version_window.over(changes, is_hot_key).filter("starts = 1")
    return versions.selectExpr(
        "cicid",
        "int(version) AS version_no",
        "state.*",
        "sent_at AS valid_from",
        "valid_to",
    )


def run_arrival_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every record in the extract and the feed."""
    inputs = InputTables(spark, data_dir)
    versions = arrival_versions(inputs.arrival_records, inputs.arrival_feed)
    return write_parquet(versions, f"{create_scratch_folder(spark)}/arrival_versions")
