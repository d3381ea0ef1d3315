"""Row-level transformations; none of them triggers a shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.functions.text import ColumnOrName, contains_any
from landfall.functions.values import read_integer


def select_with_pushdown_barrier(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``columns`` and block predicate pushdown, so later filters reuse the computed values.

    Catalyst pushes a filter below a projection by inlining the expressions it references, which
    would re-parse a string for every reference. It does not push filters through a generator. The
    generator also blocks column pruning, so select only what is needed.
    """
    return df.select(*columns).selectExpr("inline(array(struct(*)))")


def explode_variants(
    variants: Iterable[Mapping[str, Column | str | int | None]],
) -> Column:
    """Return a generator column that emits one row per mapping of output names to values."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    nulls = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*nulls).where(lit(False))


def literal_rows(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Embed a few rows in the plan as a local relation, so reading them triggers no Spark job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_report(report: DataFrame) -> DataFrame:
    """Collect a small report to the driver and rebuild it with :func:`literal_rows`."""
    return literal_rows(report.sparkSession, report.collect(), report.schema)


def cast_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given string columns to integers; unparseable values become null."""
    return df.withColumns({name: read_integer(name) for name in columns})


def filter_excluding(
    df: DataFrame, column: str, substrings: Iterable[str]
) -> DataFrame:
    """Keep the rows where ``column`` contains none of the literal ``substrings``."""
    return df.where(~contains_any(column, substrings))
