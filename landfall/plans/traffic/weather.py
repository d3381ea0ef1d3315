"""Monthly temperature at the time of each arrival, as opposed to the city's long-term climate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.records import arrival_date, is_air_travel, port
from landfall.functions.temperatures import to_degrees
from landfall.operators.asof import build_monthly_timelines, value_as_of
from landfall.operators.joins import KeyFilter, lookup_join
from landfall.plans.changes.readings import merge_readings
from landfall.plans.climate.series import compute_monthly_means
from landfall.plans.staging.labels import parse_port_codes
from landfall.plans.staging.temperatures import is_in_country
from landfall.sources.inputs import InputTables


def arrival_weather(
    records: DataFrame,
    ports: DataFrame,
    readings: DataFrame,
    feed: DataFrame | None = None,
) -> DataFrame:
    """As-of join air arrivals to their port city's temperature for that month or the latest prior.

    Revisions from ``feed`` are merged into ``readings`` after both are filtered to port cities.
    Each port holds its city's full time series in one row, so arrivals need only one lookup join.
    """
    port_cities = ports.filter("city IS NOT NULL").select("code", "city").distinct()
    city_filter = KeyFilter.of(port_cities, ["city"])
    city_readings, _ = city_filter.split(readings.filter(is_in_country()))
    if feed is not None:
        revisions, _ = city_filter.split(feed.filter(is_in_country()))
        city_readings = merge_readings(city_readings, revisions)
    monthly_means = compute_monthly_means(city_readings, ["city"]).drop("variants")
    timelines = build_monthly_timelines(monthly_means, "city", "reading_month")
    port_timelines = port_cities.join(timelines, "city", "left")

    arrivals = records.filter(is_air_travel()).select(
        "row_no", port().alias("code"), arrival_date()
    )
    return (
        lookup_join(arrivals, port_timelines, ["code"])
        .withColumn("latest", value_as_of("arrival_date"))
        .select(
            "row_no",
            "city",
            "arrival_date",
            "latest.reading_month",
            to_degrees(col("latest.hundredths")).alias("temp_c"),
        )
    )


def run_arrival_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join arrivals to the temperature history, with the feed's revisions merged in."""
    inputs = InputTables(spark, data_dir)
    records = inputs.arrival_records
    ports = parse_port_codes(inputs.port_labels)
    return arrival_weather(
        records, ports, inputs.temperature_readings, inputs.temperature_feed
    )
