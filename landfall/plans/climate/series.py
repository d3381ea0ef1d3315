"""Monthly temperature time series per site, used by the other climate jobs.

A series has at most 6,000 rows, one per valid month, regardless of the site's raw row count. This
bound makes per-site windows and arrays safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, trunc

from landfall.functions.temperatures import read_hundredths, rounded_mean, to_degrees
from landfall.functions.values import has_valid_coordinates, read_date
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import create_scratch_folder

# A site is identified by these four raw string columns, without normalization.
SITE_KEY_COLUMNS = ["country", "city", "latitude", "longitude"]


def reading_month() -> Column:
    """Truncate the reading date to the first day of its month."""
    return trunc(read_date("dt"), "month").alias("reading_month")


def compute_monthly_means(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average the distinct valid temperatures per key and ``reading_month``, as ``hundredths``.

    ``variants`` counts the distinct values. Duplicate readings do not affect the result.
    """
    value = read_hundredths("averagetemperature").alias("value")
    parsed = select_with_pushdown_barrier(readings, *keys, reading_month(), value)
    return (
        parsed.filter("reading_month IS NOT NULL AND value IS NOT NULL")
        .distinct()
        .groupBy(*keys, "reading_month")
        .agg(
            rounded_mean(F.sum("value"), count("*")).alias("hundredths"),
            count("*").alias("variants"),
        )
    )


def site_months(readings: DataFrame) -> DataFrame:
    """Apply :func:`compute_monthly_means` to sites with a country, city and valid coordinates."""
    named = readings.filter("country IS NOT NULL AND city IS NOT NULL")
    return compute_monthly_means(
        named.filter(has_valid_coordinates("latitude", "longitude")), SITE_KEY_COLUMNS
    )


def compute_site_normals(series: DataFrame) -> DataFrame:
    """Compute each site's ``normals``: January to December means in degrees, null where missing."""
    monthly_means = (
        expr(f"avg(if(month_no = {month}, hundredths, NULL))") for month in range(1, 13)
    )
    by_site = series.withColumn("month_no", F.month("reading_month")).groupBy(
        *SITE_KEY_COLUMNS
    )
    return by_site.agg(array(*map(to_degrees, monthly_means)).alias("normals"))


def with_anomaly(series: DataFrame) -> DataFrame:
    """Add ``anomaly``, the deviation in degrees from the site's mean for that calendar month."""
    normal = avg("hundredths").over(
        Window.partitionBy(*SITE_KEY_COLUMNS, F.month("reading_month"))
    )
    return series.withColumn("anomaly", to_degrees(col("hundredths") - normal))


def site_monthly_series(readings: DataFrame) -> DataFrame:
    """Return the cleaned series in degrees. Outliers are kept; see ``detect_reading_outliers``."""
    temp_c = to_degrees("hundredths").alias("temp_c")
    return site_months(readings).select(
        *SITE_KEY_COLUMNS, "reading_month", temp_c, "variants"
    )


def run_site_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one temperature per measuring site and month to Parquet."""
    series = site_monthly_series(InputTables(spark, data_dir).temperature_readings)
    return write_parquet(series, f"{create_scratch_folder(spark)}/site_series")
