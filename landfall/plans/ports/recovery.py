"""Recover arrivals dropped by the exact-match fact join, using only unambiguous corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.text import normalize_code
from landfall.operators.aggregates import top_per_key
from landfall.operators.joins import lookup_join
from landfall.plans.ports.city_names import match_normalized_city_names
from landfall.plans.ports.collapsed import resolve_final_port_codes
from landfall.plans.staging.arrivals import clean_arrivals
from landfall.plans.staging.labels import parse_port_codes
from landfall.plans.staging.temperatures import compute_city_climate
from landfall.plans.star.facts import FACT_GRAIN, build_port_city_lookup
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import checkpoint_dataframe


def recover_lost_facts(
    records: DataFrame, labels: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return one fact row per unmatched air arrival that matches after up to three corrections.

    - ``code_tidied``: the port code is trimmed and uppercased.
    - ``port_followed``: a closed port is replaced by its final successor.
    - ``city_respelt``: the port's city is matched ignoring case and punctuation.

    Fuzzy matches are excluded, so the result is safe to pass to ``append_facts``.
    """
    ports = parse_port_codes(labels)
    climate = checkpoint_dataframe(compute_city_climate(readings))
    exact_lookup = build_port_city_lookup(ports, climate)
    normalized_matches = match_normalized_city_names(ports, climate, readings).filter(
        "matched_city IS NOT NULL"
    )
    cities = checkpoint_dataframe(
        exact_lookup.rows.selectExpr(
            "code", "city", "false AS city_respelt"
        ).unionByName(
            normalized_matches.selectExpr(
                "code", "matched_city AS city", "true AS city_respelt"
            )
        )
    )
    identity_mapping = cities.selectExpr(
        "code AS tidy", "code", "false AS port_followed"
    )
    successor_mapping = resolve_final_port_codes(labels).selectExpr(
        "code AS tidy", "final_code AS code", "true AS port_followed"
    )
    candidates = identity_mapping.unionByName(successor_mapping).join(cities, "code")
    best_matches = top_per_key(
        candidates, ["tidy"], ["port_followed", "city_respelt", "city"], 1, "rank"
    )

    arrivals = clean_arrivals(records).withColumn("code", col("i94port"))
    unmatched = exact_lookup.attach(arrivals, ["code"], "left_anti").drop("code")
    recovered = lookup_join(
        unmatched.withColumn("tidy", normalize_code("i94port")), best_matches, ["tidy"]
    )
    return recovered.selectExpr(
        *FACT_GRAIN,
        "i94port",
        "tidy <> i94port AS code_tidied",
        "port_followed",
        "city_respelt"
    )


def run_recover_lost_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows that safe corrections to port codes and city names would add."""
    inputs = InputTables(spark, data_dir)
    return recover_lost_facts(
        inputs.arrival_records, inputs.port_labels, inputs.temperature_readings
    )
