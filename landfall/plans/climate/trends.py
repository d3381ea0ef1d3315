"""Annual temperature anomalies and long-term warming trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, regr_slope, year

from landfall.functions.geo import latitude_cosine
from landfall.functions.temperatures import to_degrees
from landfall.functions.values import read_latitude
from landfall.plans.climate.series import SITE_KEY_COLUMNS, site_months, with_anomaly
from landfall.sources.inputs import InputTables


def country_temperature_anomalies(readings: DataFrame) -> DataFrame:
    """Compute the mean anomaly per country and year, relative to each site's own normals.

    Sites are weighted by the cosine of their latitude, which is proportional to grid cell area.
    """
    # Repartition by site so the normals window and the yearly aggregation share one shuffle.
    site_years = (
        with_anomaly(site_months(readings).repartition(*SITE_KEY_COLUMNS))
        .groupBy(*SITE_KEY_COLUMNS, year("reading_month").alias("reading_year"))
        .agg(count("*").alias("months"), F.sum("anomaly").alias("total"))
        .withColumn("weight", latitude_cosine(read_latitude("latitude")))
    )
    return site_years.groupBy("country", "reading_year").agg(
        expr("count(*) AS sites"),
        expr("sum(months) AS site_months"),
        expr("try_divide(sum(weight * total), sum(weight * months)) AS anomaly"),
    )


def compute_site_warming_trend(readings: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute each site's least-squares trend in degrees per decade.

    Only years with all twelve months are used, because a missing winter would look like warming.
    """
    complete_years = (
        site_months(readings)
        .groupBy(*SITE_KEY_COLUMNS, year("reading_month").alias("year"))
        .agg(count("*").alias("months"), to_degrees(avg("hundredths")).alias("annual"))
        .filter("months = 12")
    )
    return (
        complete_years.groupBy(*SITE_KEY_COLUMNS)
        .agg(
            count("*").alias("complete_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            avg("annual").alias("mean_temp"),
            (10 * regr_slope("annual", "year")).alias("trend_per_decade"),
        )
        .filter(col("complete_years") >= min_years)
    )


def run_country_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's annual temperature anomaly."""
    return country_temperature_anomalies(
        InputTables(spark, data_dir).temperature_readings
    )


def run_site_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the warming rate of each measuring site."""
    return compute_site_warming_trend(InputTables(spark, data_dir).temperature_readings)
