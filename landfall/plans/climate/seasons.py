"""Temperature statistics per calendar month, by city and by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    month,
    percentile_approx,
    regexp_extract,
)

from landfall.functions.temperatures import read_hundredths
from landfall.functions.values import read_date, read_decimal
from landfall.operators.aggregates import group_stats
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.sources.inputs import InputTables

_DATE_MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])-[0-9]{2}"

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def monthly_city_climate(readings: DataFrame) -> DataFrame:
    """Compute the warehouse's climate statistics per country, city and calendar month."""
    parsed = select_with_pushdown_barrier(
        readings,
        "dt",
        expr("nullif(country, '') AS country"),
        expr("nullif(city, '') AS city"),
        regexp_extract("dt", _DATE_MONTH_PATTERN, 1).alias("month_no"),
        read_hundredths("averagetemperature").alias("hundredths"),
    )
    with_month = parsed.filter("month_no <> ''").withColumn(
        "month_no", col("month_no").try_cast("int")
    )
    return group_stats(
        with_month.distinct(), ["country", "city", "month_no"], "hundredths"
    )


def approx_temperature_quantiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per country and calendar month.

    Uses mergeable, bounded-size sketches, so memory use does not depend on a country's size.
    Each estimate's rank is off by at most ``rank_error`` times the group's reading count.
    """
    parsed = select_with_pushdown_barrier(
        readings,
        "country",
        month(read_date("dt")).alias("month_no"),
        read_decimal("averagetemperature").alias("value"),
    )
    estimates = percentile_approx(
        "value", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        parsed.dropna()
        .groupBy("country", "month_no")
        .agg(
            count("*").alias("readings"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def run_monthly_city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the February climate table to all countries and calendar months."""
    return monthly_city_climate(InputTables(spark, data_dir).temperature_readings)


def run_approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's temperature range using outlier-robust quantiles."""
    return approx_temperature_quantiles(
        InputTables(spark, data_dir).temperature_readings
    )
