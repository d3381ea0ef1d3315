"""Dry-run validation of the next load against the warehouse's table constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from landfall.operators.checks import check_constraints
from landfall.operators.rows import union_all
from landfall.plans.staging.arrivals import clean_arrivals
from landfall.plans.staging.labels import parse_port_codes
from landfall.plans.staging.temperatures import compute_city_climate
from landfall.plans.star.schema import AIRPORTCODE, IMMIGRATION, TEMPERATURE
from landfall.sources.inputs import InputTables


def check_table_constraints(
    records: DataFrame, readings: DataFrame, port_labels: DataFrame
) -> DataFrame:
    """Count the violations per dimension and constraint that loading these raw rows would cause.

    Type checks are omitted: cleaning casts every column, so they cannot fail.
    """
    return union_all(
        [
            check_constraints(clean_arrivals(records), IMMIGRATION),
            check_constraints(compute_city_climate(readings), TEMPERATURE),
            check_constraints(parse_port_codes(port_labels), AIRPORTCODE),
        ]
    ).filter("check_name <> 'type'")


def run_check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations that loading the feeds and the latest port list would cause."""
    inputs = InputTables(spark, data_dir)
    editions = inputs.port_label_editions
    latest_edition_date = editions.agg(F.max("edition_date")).scalar()
    return check_table_constraints(
        union_all([inputs.arrival_records, inputs.arrival_feed]),
        union_all([inputs.temperature_readings, inputs.temperature_feed]),
        editions.filter(col("edition_date") == latest_edition_date),
    )
