"""Diagnose and repair mismatches when joining ports to climate data on exact city name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, isnotnull

from landfall.functions.text import plain_name
from landfall.operators.aggregates import count_by, top_per_key
from landfall.operators.point_sets import compute_set_diameters
from landfall.operators.similar_names import find_similar_names
from landfall.plans.climate.geography import positions
from landfall.plans.staging.labels import parse_port_codes
from landfall.plans.staging.temperatures import compute_city_climate, is_in_country
from landfall.plans.star.facts import (
    count_air_arrivals_by_code,
    build_port_and_climate_dimensions,
)
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import checkpoint_dataframe


def find_ambiguous_city_names(
    records: DataFrame, ports: DataFrame, readings: DataFrame, max_span_km: float = 100
) -> DataFrame:
    """Find city names whose climate row combines distant sites or joins to ports in several states.

    ``facts`` is the number of affected fact table rows.
    """
    sites = checkpoint_dataframe(
        positions(readings.filter(is_in_country() & isnotnull("city")), "city")
    )
    port_city_stats = (
        ports.join(count_air_arrivals_by_code(records), "code", "left")
        .groupBy("city")
        .agg(
            count_distinct("statename").alias("states"),
            F.sum("arrivals").alias("facts"),
        )
    )
    return (
        compute_city_climate(readings)
        .join(count_by(sites, "city", name="positions"), "city", "left")
        .join(compute_set_diameters(sites, "city"), "city", "left")
        .join(port_city_stats, "city", "left")
        .selectExpr("city", "positions", "span_m / 1000 AS span_km", "states", "facts")
        .fillna(0)
        .filter((col("span_km") > max_span_km) | (col("states") > 1))
    )


def _find_ports_without_climate(ports: DataFrame, climate: DataFrame) -> DataFrame:
    return ports.filter("city IS NOT NULL").join(climate, "city", "left_anti")


def match_normalized_city_names(
    ports: DataFrame, climate: DataFrame, readings: DataFrame
) -> DataFrame:
    """Match ports without a climate row on city name, ignoring case, padding and punctuation.

    If several cities share a normalized name, the one with the most readings is selected.
    """
    candidates = (
        climate.join(count_by(readings.filter(is_in_country()), "city"), "city")
        .select(
            plain_name("city").alias("plain"),
            expr("city AS matched_city"),
            "avg_temp",
            "n",
        )
        .filter("plain <> ''")
    )
    best_matches = top_per_key(
        candidates, ["plain"], [desc("n"), "matched_city"], 1, "rank"
    )
    return (
        _find_ports_without_climate(ports.select("code", "city").distinct(), climate)
        .withColumn("plain", plain_name("city"))
        .join(best_matches, "plain", "left")
        .select("code", "city", "matched_city", "avg_temp")
    )


def repair_port_cities(
    records: DataFrame, ports: DataFrame, readings: DataFrame
) -> DataFrame:
    """Run :func:`match_normalized_city_names` and add each port's air arrival count."""
    matches = match_normalized_city_names(
        ports, checkpoint_dataframe(compute_city_climate(readings)), readings
    )
    return matches.join(count_air_arrivals_by_code(records), "code", "left").fillna(
        {"arrivals": 0}
    )


def suggest_city_matches(
    ports: DataFrame, climate: DataFrame, max_edits: int = 3, max_suggestions: int = 3
) -> DataFrame:
    """Suggest the closest climate cities by edit distance for each unmatched port city."""

    def normalize_names(df: DataFrame, city_col: str, normalized_col: str) -> DataFrame:
        normalized = df.selectExpr(
            f"city AS {city_col}", f"lower(trim(city)) AS {normalized_col}"
        )
        return normalized.filter(col(normalized_col) != "")

    climate_cities = checkpoint_dataframe(climate.select("city"))
    unmatched_cities = _find_ports_without_climate(
        ports.select("city").distinct(), climate_cities
    )
    unmatched_names = normalize_names(unmatched_cities, "port_city", "name")
    candidates = normalize_names(climate_cities, "climate_city", "candidate")
    fuzzy_matches = find_similar_names(
        unmatched_names.select("name"), candidates.select("candidate"), max_edits
    )
    suggestions = fuzzy_matches.join(unmatched_names, "name").join(
        candidates, "candidate"
    )
    best_matches = top_per_key(
        suggestions,
        ["port_city"],
        ["edits", "climate_city"],
        max_suggestions,
        "choice_no",
    )
    return best_matches.select("port_city", "choice_no", "climate_city", "edits")


def run_ambiguous_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that refer to more than one location."""
    inputs = InputTables(spark, data_dir)
    ports = parse_port_codes(inputs.port_labels)
    return find_ambiguous_city_names(
        inputs.arrival_records, ports, inputs.temperature_readings
    )


def run_repair_port_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover arrivals dropped by the climate join because of city name formatting."""
    inputs = InputTables(spark, data_dir)
    ports = parse_port_codes(inputs.port_labels)
    return repair_port_cities(
        inputs.arrival_records, ports, inputs.temperature_readings
    )


def run_suggest_city_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three climate cities for each misspelled port city."""
    return suggest_city_matches(
        *build_port_and_climate_dimensions(InputTables(spark, data_dir))
    )
