"""Detect outlier readings, such as those with a wrong sign or unit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    expr,
    inline,
    month,
    size,
    sort_array,
    struct,
)

from landfall.functions.temperatures import to_degrees
from landfall.operators.joins import lookup_join
from landfall.plans.climate.series import SITE_KEY_COLUMNS, reading_month, site_months
from landfall.plans.staging.temperatures import (
    compute_city_climate,
    is_in_country,
    is_in_month,
)
from landfall.sources.inputs import InputTables


def _median(sorted_array: str) -> Column:
    """Return a sorted array's median. Halves and quarters of a hundredth are exact as doubles."""
    lower_index = f"int((size({sorted_array}) - 1) div 2)"
    upper_index = f"int(size({sorted_array}) div 2)"
    return expr(f"({sorted_array}[{lower_index}] + {sorted_array}[{upper_index}]) / 2")


def detect_reading_outliers(
    readings: DataFrame,
    min_years: int = 5,
    min_degrees: int = 5,
    mad_multiplier: int = 6,
) -> DataFrame:
    """Return monthly readings that are outliers for their site and calendar month.

    An outlier deviates from the median by more than both ``min_degrees`` and ``mad_multiplier``
    times the median absolute deviation (MAD), which is robust to outliers. Each group has one
    value per year, so at most 500 values.
    """
    monthly_stats = (
        site_months(readings)
        .groupBy(*SITE_KEY_COLUMNS, month("reading_month").alias("month_no"))
        .agg(
            sort_array(collect_list(struct("hundredths", "reading_month"))).alias(
                "years"
            )
        )
        .filter(size("years") >= min_years)
        .withColumn("median", _median("years.hundredths"))
        .selectExpr(
            "*",
            "sort_array(transform(years, y -> abs(y.hundredths - median))) AS offsets",
        )
        .withColumn("spread", _median("offsets"))
    )
    return (
        monthly_stats.select(*SITE_KEY_COLUMNS, inline("years"), "median", "spread")
        .filter(
            f"abs(hundredths - median) > greatest({100 * min_degrees}, {mad_multiplier} * spread)"
        )
        .select(
            *SITE_KEY_COLUMNS,
            "reading_month",
            to_degrees("hundredths").alias("temp_c"),
            to_degrees("median").alias("median_temp"),
            to_degrees("spread").alias("spread"),
        )
    )


def compute_screened_city_climate(readings: DataFrame) -> DataFrame:
    """Compute February climate statistics for US cities, excluding outliers.

    Site months flagged by :func:`detect_reading_outliers` are dropped, because a single reading in
    Fahrenheit or with a missing sign could determine the minimum or maximum. The result has the
    same columns as the warehouse's temperature table.
    """
    february_readings = readings.filter(is_in_country() & is_in_month())
    join_keys = [*SITE_KEY_COLUMNS, "reading_month"]
    readings_with_month = february_readings.withColumn("reading_month", reading_month())
    outliers = detect_reading_outliers(february_readings).select(join_keys)
    return compute_city_climate(
        lookup_join(readings_with_month, outliers, join_keys, "left_anti")
    )


def run_reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the readings that would distort a city's minimum and maximum."""
    return detect_reading_outliers(InputTables(spark, data_dir).temperature_readings)


def run_screened_city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the February climate statistics with outliers excluded."""
    return compute_screened_city_climate(
        InputTables(spark, data_dir).temperature_readings
    )
