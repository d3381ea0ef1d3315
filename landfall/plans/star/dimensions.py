"""Load the dimension tables from the staging directory."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from landfall.concurrency import run_concurrently
from landfall.operators import checks
from landfall.operators.rows import literal_rows, union_all
from landfall.plans.staging.datasets import get_dataset_path, stage_tables
from landfall.plans.star.schema import AIRPORTCODE, DIMENSIONS, IMMIGRATION, TEMPERATURE
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.warehouse import TableSpec, Warehouse, scratch_warehouse
from landfall.sources.workspace import create_scratch_folder

log = logging.getLogger(__name__)


def read_staged(spark: SparkSession, staged_dir: str) -> dict[TableSpec, DataFrame]:
    """Read each dimension's staged dataset without enforcing a schema."""
    return {
        table: spark.read.parquet(get_dataset_path(staged_dir, dataset))
        for dataset, table in DIMENSIONS.items()
    }


def validate(staged: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Report whether each dataset is non-empty and how many rows violate table constraints."""
    return checks.run_checks(
        checks.check_loadable(df, table) for table, df in staged.items()
    )


def replace_tables(
    warehouse: Warehouse, datasets: Mapping[TableSpec, DataFrame]
) -> None:
    """Overwrite multiple tables concurrently."""
    load_tasks = (
        partial(warehouse.replace, table, df) for table, df in datasets.items()
    )
    run_concurrently(warehouse.spark, *load_tasks)


def load_dimensions(warehouse: Warehouse, staged_dir: str) -> dict[str, int]:
    """Overwrite each dimension with its staged dataset, unless any row violates a constraint.

    A table whose dataset is rejected is left unchanged, and the others still load. Returns the
    invalid row count for each rejected dataset, keyed by table name.
    """
    staged = read_staged(warehouse.spark, staged_dir)
    warehouse.create(*staged)
    failed_checks = checks.failures(
        validate(staged).filter("check_name = 'constraints'")
    )
    if failed_checks:
        log.warning("not loaded: %s", checks.format_failures(failed_checks))
    invalid_counts = {check.table_name: check.observed for check in failed_checks}
    valid_datasets = {
        table: df for table, df in staged.items() if table.name not in invalid_counts
    }
    replace_tables(warehouse, valid_datasets)
    return invalid_counts


class ReloadResult(NamedTuple):
    """The result of a table reload. ``status`` is 'loaded', 'bad_rows' or 'bad_columns'."""

    status: str
    offered_rows: int
    mistyped_rows: int | None = None
    broken_rows: int | None = None


def reload_table(warehouse: Warehouse, table: TableSpec, path: str) -> ReloadResult:
    """Overwrite one table with the Parquet dataset at ``path`` if it passes validation.

    Strings are parsed as numbers for numeric columns. Rows that fail to parse count as
    ``mistyped_rows``; any remaining rows that violate a constraint count as ``broken_rows``.
    """
    df = warehouse.spark.read.parquet(path)
    if table.lacking_in(df):
        result = ReloadResult("bad_columns", df.count())
    else:
        row_count, type_error_count, invalid_count, *_ = checks.count_violations(
            df, table
        )[0].first()
        result = ReloadResult(
            "bad_rows" if invalid_count else "loaded",
            row_count,
            type_error_count,
            invalid_count - type_error_count,
        )
    if result.status == "loaded":
        warehouse.replace(table, df)
    else:
        log.warning("%s was not loaded into %s: %s", path, table.name, result)
    return result


def run_reload_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt single-table reloads from matching datasets, the raw feed and a mismatched one."""
    inputs = InputTables(spark, data_dir)
    staged_dir = stage_tables(inputs, create_scratch_folder(spark))
    raw_feed = inputs.arrival_feed.select(*IMMIGRATION.columns)
    write_parquet(raw_feed, get_dataset_path(staged_dir, "feed"))
    load_attempts = [
        (IMMIGRATION, "immigration"),
        (TEMPERATURE, "temperature"),
        (IMMIGRATION, "feed"),
        (AIRPORTCODE, "codes"),
        (TEMPERATURE, "codes"),
        (IMMIGRATION, "immigration"),
    ]
    report = []
    with scratch_warehouse(spark) as warehouse:
        for load_no, (table, dataset) in enumerate(load_attempts, 1):
            result = reload_table(
                warehouse, table, get_dataset_path(staged_dir, dataset)
            )
            report.append((load_no, table.name, *result, warehouse.read(table).count()))
    count_columns_ddl = ", ".join(
        f"{kind}_rows bigint" for kind in ("offered", "mistyped", "broken", "table")
    )
    return literal_rows(
        spark,
        report,
        f"load_no int, table_name string, status string, {count_columns_ddl}",
    )


def run_load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the three dimensions twice; the load must be idempotent."""
    staged_dir = stage_tables(
        InputTables(spark, data_dir), create_scratch_folder(spark)
    )
    with scratch_warehouse(spark) as warehouse:
        load_dimensions(warehouse, staged_dir)
        load_dimensions(warehouse, staged_dir)
        return union_all(
            warehouse.read(table).selectExpr(f"'{table.name}' AS table_name", "*")
            for table in DIMENSIONS.values()
        )
