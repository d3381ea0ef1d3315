"""Standalone data quality checks for the warehouse load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.functions.records import is_air_travel
from landfall.functions.text import null_to_empty
from landfall.operators import checks
from landfall.operators.aggregates import find_duplicate_keys
from landfall.operators.keys import add_surrogate_key
from landfall.operators.rows import union_all
from landfall.plans.changes.readings import READING_KEY
from landfall.plans.staging.arrivals import clean_arrivals
from landfall.plans.staging.datasets import build_cleaned_datasets
from landfall.plans.staging.temperatures import select_city_readings
from landfall.plans.star.facts import (
    join_arrivals_to_cities,
    build_port_city_lookup,
    build_port_and_climate_dimensions,
)
from landfall.plans.star.schema import (
    AIRPORTCODE,
    DIMENSIONS,
    FACT,
    IMMIGRATION,
    TEMPERATURE,
)
from landfall.sources.inputs import SCHEMAS, InputTables


def count_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each input table."""
    inputs = InputTables(spark, data_dir)
    return union_all(
        inputs.table(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for name in SCHEMAS
    )


def find_duplicate_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site and date keys that have more than one reading."""
    return find_duplicate_keys(
        InputTables(spark, data_dir).temperature_readings, READING_KEY
    )


def report_raw_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw ``cicid`` is unique within the extract and within the feed."""
    inputs = InputTables(spark, data_dir)
    return union_all(
        checks.check_unique_key(
            inputs.table(name), name, [null_to_empty("cicid")], "unique_raw_cicid"
        )
        for name in ("arrival_records", "arrival_feed")
    )


def report_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the cleaned air arrivals and US February readings for duplicate rows."""
    inputs = InputTables(spark, data_dir)
    cleaned_dfs = {
        "immigration": clean_arrivals(inputs.arrival_records),
        "temperature": select_city_readings(inputs.temperature_readings),
    }
    return union_all(
        checks.check_no_duplicate_rows(df, name) for name, df in cleaned_dfs.items()
    )


def report_empty_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dimension is non-empty after cleaning."""
    datasets = build_cleaned_datasets(InputTables(spark, data_dir))
    return union_all(
        checks.check_not_empty(datasets[name], table.name)
        for name, table in DIMENSIONS.items()
    )


def report_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type, nullability, length and key violations for the four star schema tables.

    Arrivals are validated with their raw keys so that unparseable keys are reported.
    """
    inputs = InputTables(spark, data_dir)
    ports, climate = build_port_and_climate_dimensions(inputs)
    facts = join_arrivals_to_cities(
        clean_arrivals(inputs.arrival_records), build_port_city_lookup(ports, climate)
    )
    dfs_by_table = {
        IMMIGRATION: inputs.arrival_records.filter(is_air_travel()),
        TEMPERATURE: climate,
        AIRPORTCODE: ports,
        FACT: add_surrogate_key(facts, FACT.key).withColumn("load_no", lit(1)),
    }
    return union_all(
        checks.check_constraints(df, table) for table, df in dfs_by_table.items()
    )


def report_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact join produces at most one row per arrival."""
    inputs = InputTables(spark, data_dir)
    port_city_lookup = build_port_city_lookup(
        *build_port_and_climate_dimensions(inputs)
    )
    facts = join_arrivals_to_cities(
        clean_arrivals(inputs.arrival_records), port_city_lookup
    )
    return checks.check_unique_key(facts, "fact", ["cicid"], "unique_cicid")
