"""Build input tables from Python rows. Missing fields default to null."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from landfall.functions.values import SAS_EPOCH
from landfall.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, given a flat DDL schema or an input table name."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from Python rows using :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_sas_date(day: date) -> str:
    """Format a date as days since the SAS epoch, matching the arrival files."""
    return f"{(day - SAS_EPOCH).days}.0"


def format_port_label(code: str, label: str) -> str:
    """Format a code and label as a line of the port label file."""
    return f"   '{code}'\t=\t'{label}'"


def make_temperature_reading(
    dt,
    temperature,
    city,
    latitude="40.00N",
    longitude="100.00W",
    country="United States",
):
    """Build a ``temperature_readings`` row."""
    return {
        "dt": dt,
        "averagetemperature": temperature,
        "city": city,
        "country": country,
        "latitude": latitude,
        "longitude": longitude,
    }
