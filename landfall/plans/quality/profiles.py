"""Column profiles of the raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from landfall.functions.text import is_missing
from landfall.functions.values import read_integer
from landfall.operators.aggregates import count_by, count_values, most_frequent
from landfall.operators.rows import explode_variants
from landfall.plans.staging.temperatures import is_in_country, is_in_month
from landfall.sources.inputs import ARRIVAL_FIELDS, InputTables


def profile_missing(df: DataFrame, include_nulls: bool = False) -> DataFrame:
    """Return one row with each string column's missing-value count under the same column name."""
    return df.agg(
        *(count_if(is_missing(c, include_nulls)).alias(c) for c in df.columns)
    )


def profile_row_sets(df: DataFrame, row_sets: Mapping[str, Column]) -> DataFrame:
    """Count rows, sentinel values such as ``NaN``, and nulls per column and named row set.

    A single scan aggregates the rows by missing-value pattern, and all counts derive from that.
    """
    pattern_counts = count_by(
        df,
        *(predicate.alias(f"in_{name}") for name, predicate in row_sets.items()),
        *(when(isnotnull(c), is_missing(c)).alias(c) for c in df.columns),
    )

    def count_rows(row_set: str, condition: str = "true") -> Column:
        return expr(f"coalesce(sum(if(in_{row_set} AND {condition}, n, 0)), 0)")

    return pattern_counts.agg(
        explode_variants(
            {
                "row_set": name,
                "column_name": column,
                "row_count": count_rows(name),
                "missing_count": count_rows(name, f"`{column}`"),
                "null_count": count_rows(name, f"`{column}` IS NULL"),
            }
            for name in row_sets
            for column in df.columns
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact statistics for choosing the data type and width of each string column.

    The values of all columns are counted in one scan and one shuffle, and each distinct value is
    evaluated once. Rows are counted first to size the shuffle.
    """
    value_counts = count_values(df, columns)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")))

    profiles = value_counts.groupBy("column_no").agg(
        count_rows_where(isnull("value")).alias("null_count"),
        count_rows_where(is_missing("value")).alias("missing_count"),
        count_rows_where(read_integer("value").isNotNull()).alias("integer_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
        most_frequent("value", "n").alias("top_value"),
        F.max(when(isnotnull("value"), col("n"))).alias("top_count"),
    )
    # Return a row for every column, even if the table is empty.
    column_names = df.sparkSession.tvf.posexplode(lit(list(columns))).toDF(
        "column_no", "column_name"
    )
    count_columns = [name for name in profiles.columns if name.endswith("_count")]
    return (
        column_names.join(profiles, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_columns)
    )


def run_profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing-value sentinels in each field of the arrival extract."""
    return profile_missing(
        InputTables(spark, data_dir).arrival_records.select(ARRIVAL_FIELDS)
    )


def run_profile_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in all readings and in the subset that feeds the warehouse."""
    row_sets = {"all": lit(True), "us_february": is_in_country() & is_in_month()}
    return profile_row_sets(InputTables(spark, data_dir).temperature_readings, row_sets)


def run_profile_arrival_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the arrival extract."""
    return profile_columns(InputTables(spark, data_dir).arrival_records, ARRIVAL_FIELDS)
