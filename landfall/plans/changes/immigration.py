"""Apply inserts, updates and deletes from the change feed to the immigration table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.records import (
    is_air_travel,
    is_deletion,
    port,
    record_key,
    visa_type,
)
from landfall.operators.aggregates import latest_per_key
from landfall.operators.joins import KeyFilter
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.sources.inputs import InputTables
from landfall.sources.versions import VersionedDataset
from landfall.sources.workspace import create_scratch_folder

_SENDING_ORDER = ["sent_at", "delivery_id"]


def build_initial_versions(records: DataFrame) -> DataFrame:
    """Build the initial snapshot from each key's last extract row, if it is an air arrival."""
    parsed = select_with_pushdown_barrier(
        records,
        "row_no",
        record_key(),
        port(),
        visa_type(),
        is_air_travel().alias("is_live"),
    )
    latest = latest_per_key(parsed.filter("cicid IS NOT NULL"), ["cicid"], ["row_no"])
    return (
        latest.filter("is_live")
        .drop("row_no")
        .selectExpr(
            "*", "CAST(NULL AS timestamp_ntz) AS sent_at", "bigint(NULL) AS delivery_id"
        )
    )


def merge_feed(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the feed, keeping the last-sent version of each key regardless of delivery order.

    A key that is deleted, or updated to another travel mode, keeps a tombstone row that is not
    ``is_live``. Without it, an older message in a later feed would restore the record. Target
    rows whose keys are not in the feed pass through without a shuffle.
    """
    is_live = (is_air_travel() & ~is_deletion()).alias("is_live")
    messages = select_with_pushdown_barrier(
        feed, record_key(), port(), visa_type(), is_live, *_SENDING_ORDER
    )
    messages = messages.filter("cicid IS NOT NULL")
    candidates, unaffected = KeyFilter.of(messages, ["cicid"]).split(target)
    latest = latest_per_key(candidates.unionByName(messages), ["cicid"], _SENDING_ORDER)
    return unaffected.unionByName(latest)


def get_current_arrivals(snapshot: DataFrame) -> DataFrame:
    """Return the current air arrivals. ``delivery_id`` is null for rows from the extract."""
    return snapshot.filter(col("is_live")).select(
        "cicid", "i94port", "visatype", "delivery_id"
    )


def upsert_immigration(table: VersionedDataset, feed: DataFrame) -> DataFrame:
    """Merge the feed into the stored table and return its current arrivals.

    The previous version stays readable until the new one is complete. The merge is idempotent.
    """
    return get_current_arrivals(table.replace(merge_feed(table.read(), feed)))


def run_upsert_immigration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the immigration table from the extract, then merge the feed into it."""
    inputs = InputTables(spark, data_dir)
    table = VersionedDataset(spark, f"{create_scratch_folder(spark)}/immigration")
    table.replace(build_initial_versions(inputs.arrival_records))
    return upsert_immigration(table, inputs.arrival_feed)
