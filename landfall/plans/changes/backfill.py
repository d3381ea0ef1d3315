"""Backfill late-arriving records into an arrivals dataset partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
)

from landfall.functions import records as fields
from landfall.operators.aggregates import top_per_key
from landfall.operators.joins import Lookup
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.sources.files import append_parquet, write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import materialize, create_scratch_folder

# The batch column identifies the batch that added a row, and is null for the initial load.
_SCHEMA = (
    "cicid bigint, i94port string, visatype string, batch string, arrival_month string"
)


def select_keyed_air_arrivals(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select air arrivals with a valid key, including their month and ``extra_columns``."""
    columns = (
        fields.record_key(),
        fields.port(),
        fields.visa_type(),
        fields.arrival_month(),
    )
    return select_with_pushdown_barrier(
        records.filter(fields.is_air_travel()), *columns, *extra_columns
    ).filter("cicid IS NOT NULL")


def write_partitioned_by_month(records: DataFrame, path: str) -> None:
    """Write the initial load from the extract, partitioned by arrival month."""
    initial_load = select_keyed_air_arrivals(records).withColumn(
        "batch", expr("string(NULL)")
    )
    write_parquet(initial_load, path, partition_by="arrival_month")


def append_new_arrivals(arrivals: DataFrame, path: str, batch_id: str) -> None:
    """Append the earliest-sent arrival for each key that is not yet in any partition.

    The write is append-only and touches only the affected partitions. Replaying a batch is a no-op.
    """
    stored = arrivals.sparkSession.read.schema(_SCHEMA).parquet(path)
    incoming = Lookup.of(
        top_per_key(arrivals, ["cicid"], ["sent_at", "delivery_id"], 1, "rank")
    )
    # Use the batch as the lookup side of the join to avoid shuffling the stored keys.
    existing_keys = incoming.attach(
        stored.select("cicid"), ["cicid"], "left_semi"
    ).distinct()
    new_rows = incoming.rows.join(existing_keys, "cicid", "left_anti").withColumn(
        "batch", lit(batch_id)
    )
    append_parquet(new_rows.select(stored.columns), path, partition_by="arrival_month")


def backfill_arrival_months(feed: DataFrame, path: str) -> DataFrame:
    """Append new feed records in one batch per ``sent_at`` quarter and return counts per month."""
    late_arrivals = select_keyed_air_arrivals(
        feed.filter(fields.is_new_record()), "sent_at", "delivery_id"
    )
    late_arrivals = materialize(
        late_arrivals.withColumn("quarter", expr("trunc(date(sent_at), 'quarter')"))
    )
    for quarter in sorted(late_arrivals.agg(collect_set("quarter")).first()[0]):
        append_new_arrivals(
            late_arrivals.filter(col("quarter") == quarter), path, quarter.isoformat()
        )

    stored = feed.sparkSession.read.schema(_SCHEMA).parquet(path)
    return stored.groupBy("arrival_month").agg(
        count_if(isnull("batch")).alias("rows_before"),
        count("batch").alias("rows_added"),
        count("*").alias("rows_after"),
        count_distinct("batch").alias("batches"),
    )


def run_backfill_arrival_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract partitioned by month, then backfill late-arriving records in batches."""
    inputs = InputTables(spark, data_dir)
    path = f"{create_scratch_folder(spark)}/arrivals"
    write_partitioned_by_month(inputs.arrival_records, path)
    return backfill_arrival_months(inputs.arrival_feed, path)
