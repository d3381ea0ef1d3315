"""Read-only data quality checks for arbitrary catalog tables."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from landfall.concurrency import run_concurrently
from landfall.operators.checks import QualityError
from landfall.operators.rows import literal_rows, materialize_report, union_all
from landfall.plans.changes.readings import READING_KEY
from landfall.sources.inputs import InputTables
from landfall.sources.warehouse import scratch_warehouse

_CHECK_RESULT_SCHEMA = "status string, row_count bigint, repeated_keys bigint"


class TableRequest(NamedTuple):
    """A table that must exist, be non-empty and be unique on ``key``."""

    database: str
    table: str
    key: Sequence[str]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _check_table(spark: SparkSession, request: TableRequest) -> DataFrame:
    database = _quote_identifier(request.database)
    if not spark.catalog.databaseExists(database):
        return literal_rows(spark, [("no_database", None, None)], _CHECK_RESULT_SCHEMA)
    if not spark.catalog.tableExists(
        qualified_name := f"{database}.{_quote_identifier(request.table)}"
    ):
        return literal_rows(spark, [("no_table", None, None)], _CHECK_RESULT_SCHEMA)
    keys = (
        col(_quote_identifier(column)).alias(f"key_{i}")
        for i, column in enumerate(request.key)
    )
    counts = spark.table(qualified_name).groupBy(*keys).count()
    return counts.selectExpr(
        "CASE WHEN count(*) = 0 THEN 'empty' WHEN max(count) > 1 THEN 'repeated_key'"
        " ELSE 'passed' END AS status",
        "coalesce(sum(count), 0) AS row_count",
        "count_if(count > 1) AS repeated_keys",
    )


def check_named_tables(
    spark: SparkSession, requests: Sequence[TableRequest], enforce: bool = False
) -> DataFrame:
    """Check every requested table, even if others fail. Null is treated as a regular key value.

    ``status`` is the first that applies of 'no_database', 'no_table', 'empty', 'repeated_key' and
    'passed'. With ``enforce``, any failure raises a ``QualityError`` that names the table.
    """
    report = materialize_report(
        union_all(
            _check_table(spark, request).select(
                lit(request_no).alias("request_no"),
                lit(request.table).alias("table_name"),
                "*",
            )
            for request_no, request in enumerate(requests, 1)
        )
    )
    failures = report.filter("status <> 'passed'").selectExpr(
        "table_name", "status AS check_name", "coalesce(repeated_keys, 0) AS observed"
    )
    if enforce and not failures.isEmpty():
        raise QualityError(failures.collect())
    return report


def run_check_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save three input tables and an empty one, then check them and two nonexistent tables."""
    inputs = InputTables(spark, data_dir)
    table_names = ("arrival_records", "arrival_feed", "temperature_readings")
    tables = {name: inputs.table(name) for name in table_names}
    tables["no_rows"] = inputs.arrival_records.select("cicid").limit(0)
    table_keys = dict.fromkeys([*tables, "absent"], ["cicid"])
    table_keys |= {"arrival_feed": ["delivery_id"], "temperature_readings": READING_KEY}
    with scratch_warehouse(spark) as warehouse:
        database = warehouse.database
        write_tasks = (
            partial(df.write.saveAsTable, f"{database}.{name}")
            for name, df in tables.items()
        )
        run_concurrently(spark, *write_tasks)
        requests = [
            TableRequest(database, name, key) for name, key in table_keys.items()
        ]
        return check_named_tables(
            spark, [*requests, requests[0]._replace(database=f"no_{database}")]
        )
