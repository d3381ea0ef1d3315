"""String transformations from label parsing, applied to the large tables' text and code columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, posexplode, regexp_replace, split

from landfall.functions.states import state_name
from landfall.functions.text import remove_chars, title_case
from landfall.operators.rows import filter_excluding
from landfall.sources.inputs import InputTables

# Placeholder strings that exporters write for missing values.
_NULL_SENTINELS = ("NULL", "NaN")


def drop_lines_with_null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the raw CSV lines that contain a null sentinel."""
    return filter_excluding(
        InputTables(spark, data_dir).arrival_files, "csv_line", _NULL_SENTINELS
    )


def explode_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each occupation into one row per comma-separated part, with a zero-based index."""
    parts = posexplode(split("occup", ",")).alias("part_no", "part")
    return InputTables(spark, data_dir).arrival_records.select("row_no", parts)


def split_reading_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each reading's date on hyphens into year, month and day. Missing parts are null."""
    parts = split("dt", "-")
    column_names = ("year_text", "month_text", "day_text")
    part_cols = (
        get(parts, index).alias(name) for index, name in enumerate(column_names)
    )
    return InputTables(spark, data_dir).temperature_readings.select(
        "city", "dt", *part_cols
    )


def strip_port_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's port code before and after removing quotes, spaces and tabs."""
    code = remove_chars("i94port", "' \t").alias("code")
    return InputTables(spark, data_dir).arrival_records.select(
        "row_no", "i94port", code
    )


def normalize_occupation_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive spaces and tabs in each record's occupation to a single space."""
    occupation = regexp_replace("occup", r"[ \t]+", " ").alias("occup")
    return InputTables(spark, data_dir).arrival_records.select("row_no", occupation)


def format_cities_as_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's city along with the title-cased form used for port labels.

    A city whose two forms differ can never match a port.
    """
    city_label = title_case("city").alias("as_labelled")
    return InputTables(spark, data_dir).temperature_readings.select(
        "dt", "city", city_label
    )


def match_destination_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the state name for each record's destination, or null if there is no exact match."""
    state = state_name("i94addr").alias("statename")
    return InputTables(spark, data_dir).arrival_records.select(
        "row_no", "i94addr", state
    )
