"""Data quality checks that run after every load."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import checks
from landfall.plans.staging.datasets import build_cleaned_datasets
from landfall.plans.star.dimensions import replace_tables
from landfall.plans.star.facts import (
    extract_new_arrivals,
    append_arrivals,
    load_port_city_lookup,
)
from landfall.plans.star.schema import DIMENSIONS, FACT, IMMIGRATION, TABLES
from landfall.sources.inputs import InputTables
from landfall.sources.warehouse import TableSpec, Warehouse, scratch_warehouse


def check_warehouse(
    warehouse: Warehouse,
    not_empty: Sequence[TableSpec] = TABLES,
    unique_cicid: Sequence[TableSpec] = (FACT,),
    enforce: bool = False,
) -> DataFrame:
    """Check that ``not_empty`` tables have rows and ``unique_cicid`` tables have unique arrivals.

    A duplicate arrival indicates a duplicate port code or a load that ran twice. Every check is
    reported; with ``enforce``, a failure raises ``QualityError`` identifying the table and check.
    """
    not_empty_checks = (
        checks.check_not_empty(warehouse.read(table), table.name) for table in not_empty
    )
    uniqueness_checks = (
        checks.check_unique_key(
            warehouse.read(table), table.name, ["cicid"], "unique_cicid"
        )
        for table in unique_cicid
    )
    report = checks.run_checks([*not_empty_checks, *uniqueness_checks])
    return checks.enforce_checks(report) if enforce else report


def check_fact_links(warehouse: Warehouse, enforce: bool = False) -> DataFrame:
    """Check referential integrity by counting facts with no matching arrival, city or port.

    The tables declare no foreign keys, so appending facts or reloading one dimension can leave
    orphaned facts that joins to that dimension silently drop.
    """
    report = checks.run_checks(
        checks.check_foreign_key(
            warehouse.read(FACT), FACT.name, warehouse.read(table), table.key
        )
        for table in DIMENSIONS.values()
    )
    return checks.enforce_checks(report) if enforce else report


def _check_after_each_load(
    inputs: InputTables, check_fn: Callable[[Warehouse], DataFrame]
) -> DataFrame:
    """Run ``check_fn`` after an unvalidated full load and after appending the feed's new facts."""
    datasets = {
        DIMENSIONS[name]: df for name, df in build_cleaned_datasets(inputs).items()
    }
    with scratch_warehouse(inputs.spark) as warehouse:
        replace_tables(warehouse, datasets)
        city_lookup = load_port_city_lookup(warehouse)
        append_arrivals(warehouse, warehouse.read(IMMIGRATION), city_lookup)
        refresh_report = check_fn(warehouse).selectExpr("'refreshed' AS stage", "*")
        append_arrivals(
            warehouse, extract_new_arrivals(inputs.arrival_feed), city_lookup
        )
        return refresh_report.unionByName(
            check_fn(warehouse).selectExpr("'appended' AS stage", "*")
        )


def run_check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for empty tables and duplicate arrivals after a full load and after an append."""
    return _check_after_each_load(InputTables(spark, data_dir), check_warehouse)


def run_check_fact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for orphaned facts after a full load and after an append."""
    return _check_after_each_load(InputTables(spark, data_dir), check_fact_links)
