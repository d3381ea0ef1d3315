"""Individual steps that transform raw temperature readings into climate statistics."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.temperatures import read_hundredths, to_degrees
from landfall.functions.text import is_missing
from landfall.functions.values import round_number
from landfall.operators.aggregates import group_stats
from landfall.plans.staging.temperatures import (
    select_city_readings,
    is_in_country,
    is_in_month,
)
from landfall.sources.inputs import InputTables

# Readable replacements for the source file's cryptic or overly long column names.
READABLE_COLUMN_NAMES = {
    "dt": "reading_date",
    "averagetemperature": "temperature",
    "averagetemperatureuncertainty": "uncertainty",
}


def rename_reading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with readable column names."""
    return InputTables(spark, data_dir).temperature_readings.withColumnsRenamed(
        READABLE_COLUMN_NAMES
    )


def drop_site_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the uncertainty and coordinate columns, which city climate statistics do not use."""
    readings = InputTables(spark, data_dir).temperature_readings
    return readings.drop("averagetemperatureuncertainty", "latitude", "longitude")


def filter_us_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings taken in the US."""
    return InputTables(spark, data_dir).temperature_readings.filter(is_in_country())


def filter_february_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings taken in February."""
    return InputTables(spark, data_dir).temperature_readings.filter(is_in_month())


def flag_null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings whose temperature is a null sentinel such as ``NaN``."""
    missing_flag = is_missing("averagetemperature")
    return drop_site_details(spark, data_dir).withColumn("is_missing", missing_flag)


def round_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``temp_c``: the temperature rounded to two decimal places, or null if unparseable."""
    rounded_temp = round_number("averagetemperature").cast("double")
    return drop_site_details(spark, data_dir).withColumn("temp_c", rounded_temp)


def deduplicate_city_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated US February readings."""
    distinct_readings = select_city_readings(
        InputTables(spark, data_dir).temperature_readings
    ).distinct()
    return distinct_readings.select(
        "dt", "city", to_degrees("hundredths").alias("temp_c")
    )


def compute_country_temperature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, mean and max raw temperature per country to sanity-check the unit."""
    readings = InputTables(spark, data_dir).temperature_readings
    parsed_readings = readings.withColumn(
        "hundredths", read_hundredths("averagetemperature")
    )
    return group_stats(parsed_readings, ["country"], "hundredths")
