"""Parse the port and country code lookup tables from their label files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count_distinct,
    expr,
    get,
    lit,
    split,
    substring_index,
)

from landfall.functions.states import state_name
from landfall.functions.text import remove_chars, title_case
from landfall.functions.values import read_integer
from landfall.operators.rows import filter_excluding
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.raw_files import export_raw_files
from landfall.sources.workspace import create_scratch_folder

# Labels that mark a code as unused or closed.
PLACEHOLDER_LABELS = ("No PORT Code", "Collapsed")


def parse_label_code() -> Column:
    """Extract the code from a line like ``'ABC' = 'CITY, ST'``."""
    return remove_chars(substring_index("label_line", "=", 1), "' \t").alias("code")


def parse_label_tokens() -> Column:
    """Split a line's label on commas, usually into city and state, without stripping quotes."""
    return split(get(split("label_line", "="), 1), ",")


def parse_label_city() -> Column:
    """Extract the city in title case, preserving space padding."""
    return title_case(remove_chars(get(parse_label_tokens(), 0), "'\t")).alias("city")


def parse_label_state() -> Column:
    """Extract the state name, or null for DC, territories and foreign locations."""
    return state_name(remove_chars(get(parse_label_tokens(), 1), "' ")).alias(
        "statename"
    )


def parse_port_codes(labels: DataFrame) -> DataFrame:
    """Parse each non-placeholder ``label_line`` into ``code``, ``city`` and ``statename``.

    Rows are not corrected or deduplicated, because the load checks and port audits need to see
    the source data as is. Other columns of ``labels`` are passed through.
    """
    passthrough_columns = [name for name in labels.columns if name != "label_line"]
    ports = filter_excluding(labels, "label_line", PLACEHOLDER_LABELS)
    return ports.select(
        *passthrough_columns,
        parse_label_code(),
        parse_label_city(),
        parse_label_state(),
    )


def parse_country_codes(labels: DataFrame) -> DataFrame:
    """Parse lines like ``123 = 'NAME'`` into one row per country code.

    If a code has several names, the first in sort order is used. ``names`` is the distinct count.
    """
    label_text = expr("substr(label_line, instr(label_line, '=') + 1)")
    entries = labels.filter(col("label_line").contains("=")).select(
        read_integer(substring_index("label_line", "=", 1)).alias("country_code"),
        btrim(label_text, lit(" '")).alias("name"),
    )
    return (
        entries.filter("country_code IS NOT NULL AND name <> ''")
        .groupBy("country_code")
        .agg(F.min("name").alias("country_name"), count_distinct("name").alias("names"))
    )


def run_parse_port_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the port label file and write the dataset mapping each code to its city and state."""
    raw = export_raw_files(InputTables(spark, data_dir), "port_labels")
    ports = parse_port_codes(raw.port_labels())
    return write_parquet(ports, f"{create_scratch_folder(spark)}/codes.parquet")


def run_parse_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension that maps citizenship and residence codes to country names."""
    countries = parse_country_codes(InputTables(spark, data_dir).country_labels)
    return write_parquet(countries, f"{create_scratch_folder(spark)}/countries.parquet")
