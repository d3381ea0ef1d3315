"""Detect and impute missing months within each site's time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, col, element_at, expr, lead, month

from landfall.functions.months import month_index
from landfall.functions.temperatures import to_degrees
from landfall.plans.climate.series import (
    SITE_KEY_COLUMNS,
    site_months,
    compute_site_normals,
)
from landfall.sources.inputs import InputTables


def _find_gap_starts(series: DataFrame) -> DataFrame:
    """Return the last row before each gap, with the gap length and the next reading."""
    site_window = Window.partitionBy(*SITE_KEY_COLUMNS).orderBy("reading_month")
    return (
        series.withColumn("next_month", lead("reading_month").over(site_window))
        .withColumn("next_hundredths", lead("hundredths").over(site_window))
        .withColumn(
            "gap_months", month_index("next_month") - month_index("reading_month") - 1
        )
        .filter("gap_months > 0")
    )


def find_reading_gaps(readings: DataFrame) -> DataFrame:
    """Return each site's gaps. Absent, null and unparseable readings all count as missing."""
    return _find_gap_starts(site_months(readings)).select(
        *SITE_KEY_COLUMNS,
        add_months("reading_month", 1).alias("gap_start"),
        add_months("next_month", -1).alias("gap_end"),
        "gap_months",
    )


def fill_reading_gaps(readings: DataFrame) -> DataFrame:
    """Impute each missing month as its climate normal plus the linearly interpolated anomaly.

    Interpolating raw temperatures would ignore seasonality. The estimate is null if the site has
    no readings for that calendar month.
    """
    # Repartition by site once so that the gaps, the normals and their join share a single shuffle.
    series = site_months(readings).repartition(*SITE_KEY_COLUMNS)

    def get_normal(month_column: str) -> Column:
        return element_at("normals", month(month_column))

    missing_months = (
        _find_gap_starts(series)
        .join(compute_site_normals(series), SITE_KEY_COLUMNS)
        .withColumn("months_back", expr("explode(sequence(1, gap_months))"))
        .withColumn("months_ahead", expr("gap_months + 1 - months_back"))
        .withColumn("missing_month", add_months("reading_month", "months_back"))
    )
    previous_anomaly = to_degrees("hundredths") - get_normal("reading_month")
    next_anomaly = to_degrees("next_hundredths") - get_normal("next_month")
    anomaly = previous_anomaly + (next_anomaly - previous_anomaly) * expr(
        "months_back / (gap_months + 1)"
    )
    return missing_months.select(
        *SITE_KEY_COLUMNS,
        col("missing_month").alias("reading_month"),
        "months_back",
        "months_ahead",
        (get_normal("missing_month") + anomaly).alias("filled_temp"),
    )


def run_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each site's series."""
    return find_reading_gaps(InputTables(spark, data_dir).temperature_readings)


def run_fill_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing months in each site's series."""
    return fill_reading_gaps(InputTables(spark, data_dir).temperature_readings)
