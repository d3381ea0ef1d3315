"""Stage the temperature dataset: per-city statistics for one calendar month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from landfall.functions.temperatures import read_hundredths
from landfall.operators import checks
from landfall.operators.aggregates import group_stats
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.raw_files import export_raw_files
from landfall.sources.workspace import materialize, create_scratch_folder

UNITED_STATES = "United States"
FEBRUARY = 2

CLIMATE_STATISTICS = ("min_temp", "avg_temp", "max_temp")


def is_in_country(country: str = UNITED_STATES) -> Column:
    """Return whether a reading's country exactly matches ``country``."""
    return col("country") == country


def is_in_month(month: int = FEBRUARY) -> Column:
    """Return whether a reading's date string contains a date in ``month`` of any year."""
    date_text = col("dt")
    month_token = f"-{month:02d}-"
    # The cheap substring check skips the regex for about 11 of every 12 rows.
    return date_text.contains(month_token) & date_text.rlike(
        f"[0-9]{{4}}{month_token}[0-9]{{2}}"
    )


def select_city_readings(
    readings: DataFrame, country: str = UNITED_STATES, month: int = FEBRUARY
) -> DataFrame:
    """Filter readings by country and month, and select ``dt``, ``city`` and ``hundredths``.

    Coordinates are dropped, so identical readings from two sites in a city become duplicates.
    """
    return readings.filter(is_in_country(country) & is_in_month(month)).select(
        "dt",
        nullif("city", lit("")).alias("city"),
        read_hundredths("averagetemperature").alias("hundredths"),
    )


def aggregate_city_readings(distinct_readings: DataFrame) -> DataFrame:
    """Aggregate the already deduplicated output of :func:`select_city_readings` by city."""
    return group_stats(distinct_readings, ["city"], "hundredths").drop("readings")


def compute_city_climate(
    readings: DataFrame, country: str = UNITED_STATES, month: int = FEBRUARY
) -> DataFrame:
    """Compute each city's minimum, mean and maximum temperature for the month across all years.

    Duplicate readings count once. Grouping is by exact name, so same-named cities are combined.
    """
    return aggregate_city_readings(
        select_city_readings(readings, country, month).distinct()
    )


def stage_climate(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the same statistics as :func:`compute_city_climate`.

    Checks that no duplicate readings remain before writing.
    """
    distinct_readings = materialize(select_city_readings(readings).distinct())
    checks.enforce_checks(
        checks.check_no_duplicate_rows(distinct_readings, "temperature")
    )
    return write_parquet(aggregate_city_readings(distinct_readings), path)


def run_city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the temperatures CSV into each US city's February minimum, mean and maximum."""
    raw = export_raw_files(InputTables(spark, data_dir), "temperature_readings")
    return stage_climate(
        raw.temperatures(), f"{create_scratch_folder(spark)}/temperature.parquet"
    )
