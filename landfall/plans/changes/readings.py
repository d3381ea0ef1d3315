"""Upsert new and revised temperature readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from landfall.concurrency import run_concurrently
from landfall.operators.aggregates import latest_per_key
from landfall.operators.joins import KeyFilter, Lookup
from landfall.operators.rows import union_all
from landfall.plans.staging.temperatures import (
    CLIMATE_STATISTICS,
    compute_city_climate,
    select_city_readings,
    aggregate_city_readings,
)
from landfall.sources.inputs import READING_FIELDS, SCHEMAS, InputTables
from landfall.sources.versions import PartitionedDataset, VersionedDataset
from landfall.sources.workspace import create_scratch_folder

# Composite key that identifies the reading a feed message applies to.
READING_KEY = ["dt", "city", "country", "latitude", "longitude"]


def _with_join_key(df: DataFrame, *columns: str) -> DataFrame:
    """Add a null-safe join ``key``. Nulls compare equal inside a struct."""
    return df.withColumn("key", struct(*columns))


def _apply_revisions(
    readings: DataFrame, feed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`merge_readings` result split into unshuffled rows and merged rows."""
    latest_revisions = latest_per_key(feed, READING_KEY, ["sent_at", "delivery_id"])
    candidates, unaffected = KeyFilter.of(feed, READING_KEY).split(readings)
    unmatched = _with_join_key(candidates, *READING_KEY).join(
        _with_join_key(latest_revisions, *READING_KEY), "key", "left_anti"
    )
    merged = union_all(
        df.select(READING_FIELDS) for df in (unmatched, latest_revisions)
    )
    return unaffected.select(READING_FIELDS), merged


def merge_readings(readings: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed. A key's latest message replaces all its rows, even if its value is null."""
    return union_all(_apply_revisions(readings, feed))


def get_readings_dataset(spark: SparkSession, path: str) -> PartitionedDataset:
    """Return the readings dataset, partitioned by year (first four consecutive ``dt`` digits)."""
    year_expr = "coalesce(try_cast(regexp_extract(dt, '[0-9]{4}', 0) AS int), 0)"
    return PartitionedDataset(spark, path, SCHEMAS["temperature_readings"], year_expr)


def refresh_city_climate(
    readings: PartitionedDataset, climate: VersionedDataset, feed: DataFrame
) -> DataFrame:
    """Merge the feed into the stored readings and recompute the climate of the affected cities.

    Only the year partitions present in the feed are rewritten. Returns the climate table with each
    city marked ``new``, ``changed`` or ``same``. Rerun to recover from an interrupted run.
    """
    previous_climate = _with_join_key(climate.read(), "city")
    unaffected_readings, revised_readings = _apply_revisions(
        readings.read(readings.parts_of(feed)), feed
    )
    readings.replace_parts(revised_readings, kept=unaffected_readings)
    merged = readings.read()

    affected_cities = Lookup.of(
        _with_join_key(select_city_readings(feed), "city").select("key").distinct()
    )
    affected_readings = affected_cities.attach(
        _with_join_key(select_city_readings(merged), "city"), ["key"], "left_semi"
    )
    recomputed_climate = aggregate_city_readings(
        affected_readings.drop("key").distinct()
    )
    unaffected_climate = affected_cities.attach(
        previous_climate, ["key"], "left_anti"
    ).drop("key")
    updated_climate = climate.replace(
        unaffected_climate.unionByName(recomputed_climate)
    )

    statistics = struct(*CLIMATE_STATISTICS)
    change_type = (
        when(isnull("earlier"), "new")
        .when(col("earlier") == statistics, "same")
        .otherwise("changed")
    )
    return (
        _with_join_key(updated_climate, "city")
        .join(
            previous_climate.select("key", statistics.alias("earlier")), "key", "left"
        )
        .select(*updated_climate.columns, change_type.alias("change_type"))
    )


def run_refresh_city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings and their February climate statistics, then refresh both from the feed."""
    inputs = InputTables(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    history = inputs.temperature_readings
    readings = get_readings_dataset(spark, f"{output_dir}/readings")
    climate = VersionedDataset(spark, f"{output_dir}/temperature")
    run_concurrently(
        spark,
        lambda: readings.replace_parts(history),
        lambda: climate.replace(compute_city_climate(history)),
    )
    return refresh_city_climate(readings, climate, inputs.temperature_feed)
