"""Audit the fact join for dropped rows and fan-out, both of which are silent in an inner join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from landfall.functions.records import arrival_month, is_air_travel, port
from landfall.functions.text import contains_any
from landfall.operators.aggregates import count_by, global_sum
from landfall.plans.staging.labels import (
    PLACEHOLDER_LABELS,
    parse_label_code,
    parse_port_codes,
)
from landfall.plans.staging.temperatures import compute_city_climate
from landfall.plans.star.facts import (
    count_air_arrivals_by_code,
    build_port_and_climate_dimensions,
)
from landfall.sources.inputs import InputTables


def _count_rows_per_code(ports: DataFrame, climate: DataFrame, *keys: str) -> DataFrame:
    """Count each code's ``port_rows`` and the matching ``climate_rows`` that each yield a fact."""
    cities = climate.selectExpr("city", "true AS has_climate")
    return (
        ports.join(cities, "city", "left")
        .groupBy(*keys, "code")
        .agg(count("*").alias("port_rows"), count("has_climate").alias("climate_rows"))
    )


def reconcile_fact(
    records: DataFrame, ports: DataFrame, climate: DataFrame
) -> DataFrame:
    """Reconcile raw and fact row counts per arrival month, counting dropped records by reason."""
    counts = count_by(
        records, arrival_month(), is_air_travel().alias("by_air"), port().alias("code")
    )
    return (
        counts.join(_count_rows_per_code(ports, climate), "code", "left")
        .groupBy("arrival_month")
        .agg(
            expr("sum(n) AS raw_rows"),
            expr("sum(if(by_air, 0, n)) AS not_air"),
            expr("sum(if(by_air AND port_rows IS NULL, n, 0)) AS no_port"),
            expr("sum(if(by_air AND climate_rows = 0, n, 0)) AS no_climate"),
            expr("sum(if(by_air AND climate_rows > 0, n, 0)) AS matched"),
            expr(
                "sum(if(by_air AND climate_rows > 0, n * climate_rows, 0)) AS fact_rows"
            ),
        )
    )


def unmatched_ports(
    records: DataFrame, port_labels: DataFrame, climate: DataFrame
) -> DataFrame:
    """Return the port codes that yield no facts, with the reason and share of all air arrivals."""
    counts = count_air_arrivals_by_code(records)
    placeholders = port_labels.filter(contains_any("label_line", PLACEHOLDER_LABELS))
    placeholders = placeholders.select(
        parse_label_code(), lit(True).alias("is_placeholder")
    ).distinct()
    reason = (
        when(col("code") == "", "missing")
        .when(isnotnull("port_rows"), "no_climate")
        .when(col("is_placeholder"), "placeholder")
        .otherwise("unknown")
    )
    return (
        counts.join(
            _count_rows_per_code(parse_port_codes(port_labels), climate), "code", "left"
        )
        .filter("coalesce(climate_rows, 0) = 0")
        .join(placeholders, "code", "left")
        .select(
            col("code").alias("i94port"),
            reason.alias("reason"),
            "arrivals",
            (col("arrivals") / global_sum(counts, "arrivals")).alias("share"),
        )
    )


def join_fanout_audit(
    records: DataFrame, editions: DataFrame, climate: DataFrame
) -> DataFrame:
    """Count the extra fact rows that join fan-out would add per label edition and duplicate code."""
    return (
        _count_rows_per_code(parse_port_codes(editions), climate, "edition_date")
        .filter("port_rows > 1")
        .join(count_air_arrivals_by_code(records), "code", "left")
        .fillna({"arrivals": 0})
        .select("edition_date", "code", "port_rows", "climate_rows", "arrivals")
        .withColumn("surplus_facts", expr("arrivals * greatest(climate_rows - 1, 0)"))
    )


def run_reconcile_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw records against the fact table by month."""
    inputs = InputTables(spark, data_dir)
    return reconcile_fact(
        inputs.arrival_records, *build_port_and_climate_dimensions(inputs)
    )


def run_unmatched_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ports dropped by the fact join."""
    inputs = InputTables(spark, data_dir)
    climate = compute_city_climate(inputs.temperature_readings)
    return unmatched_ports(inputs.arrival_records, inputs.port_labels, climate)


def run_join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table fan-out that loading each label edition unvalidated would cause."""
    inputs = InputTables(spark, data_dir)
    climate = compute_city_climate(inputs.temperature_readings)
    return join_fanout_audit(
        inputs.arrival_records, inputs.port_label_editions, climate
    )
