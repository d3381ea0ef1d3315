"""Individual transformation steps from raw arrival records to facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.records import is_air_travel, record_key
from landfall.operators.joins import lookup_join
from landfall.operators.keys import add_surrogate_key
from landfall.operators.rows import cast_integers
from landfall.plans.staging.arrivals import clean_arrivals
from landfall.plans.staging.labels import parse_port_codes
from landfall.plans.staging.temperatures import CLIMATE_STATISTICS
from landfall.plans.star.facts import (
    FACT_GRAIN,
    join_arrivals_to_cities,
    build_port_city_lookup,
    build_port_and_climate_dimensions,
)
from landfall.sources.inputs import InputTables

# The only source fields that the star schema needs.
STAR_FIELDS = ["cicid", "i94port", "i94mode", "visatype"]


def select_star_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fields that the star schema needs from every record, as raw strings."""
    return InputTables(spark, data_dir).arrival_records.select("row_no", *STAR_FIELDS)


def fill_nulls_with_empty_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema fields with null strings replaced by ``''``, as in the key check."""
    return select_star_fields(spark, data_dir).fillna("")


def cast_integer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema fields with the key and travel mode cast to integers."""
    return cast_integers(select_star_fields(spark, data_dir), ["cicid", "i94mode"])


def compare_raw_and_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw star schema fields with the typed key and the air travel filter result."""
    derived_columns = {"typed_cicid": record_key(), "by_air": is_air_travel()}
    return select_star_fields(spark, data_dir).withColumns(derived_columns)


def _get_air_arrivals(inputs: InputTables) -> DataFrame:
    return clean_arrivals(inputs.arrival_records).withColumn("code", col("i94port"))


def join_arrivals_to_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join air arrivals to their port's city and state, dropping unmatched arrivals."""
    inputs = InputTables(spark, data_dir)
    joined = lookup_join(
        _get_air_arrivals(inputs), parse_port_codes(inputs.port_labels), ["code"]
    )
    return joined.select("cicid", "visatype", "code", "city", "statename")


def join_arrivals_to_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join air arrivals to their port city's climate statistics, dropping unmatched arrivals."""
    inputs = InputTables(spark, data_dir)
    ports, climate = build_port_and_climate_dimensions(inputs)
    joined = lookup_join(
        _get_air_arrivals(inputs), ports.join(climate, "city"), ["code"]
    )
    return joined.select(
        "cicid", "visatype", "code", "city", "statename", *CLIMATE_STATISTICS
    )


def number_facts_by_arrival_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys in arrival key order, so that two builds can be compared row by row."""
    inputs = InputTables(spark, data_dir)
    city_lookup = build_port_city_lookup(*build_port_and_climate_dimensions(inputs))
    facts = join_arrivals_to_cities(clean_arrivals(inputs.arrival_records), city_lookup)
    return add_surrogate_key(facts, "factid", order_by=FACT_GRAIN)
