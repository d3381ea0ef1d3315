"""Full refresh of the star schema from the staging directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import checks
from landfall.operators.joins import lookup_join
from landfall.plans.staging.datasets import stage_tables
from landfall.plans.staging.temperatures import CLIMATE_STATISTICS
from landfall.plans.star.dimensions import read_staged, replace_tables, validate
from landfall.plans.star.facts import (
    ALL_FACTS,
    FACT_GRAIN,
    FactScope,
    append_arrivals,
    load_port_city_lookup,
)
from landfall.plans.star.gate import check_warehouse
from landfall.plans.star.schema import (
    AIRPORTCODE,
    FACT,
    IMMIGRATION,
    TABLES,
    TEMPERATURE,
)
from landfall.sources.inputs import InputTables
from landfall.sources.warehouse import Warehouse, scratch_warehouse
from landfall.sources.workspace import create_scratch_folder


def load_facts(warehouse: Warehouse, load_no: int | None = None) -> None:
    """Build facts from the stored dimensions and append them to the fact table."""
    append_arrivals(
        warehouse,
        warehouse.read(IMMIGRATION),
        load_port_city_lookup(warehouse),
        load_no,
    )


def refresh_star(
    warehouse: Warehouse, staged_dir: str, enforce: bool = False
) -> DataFrame:
    """Recreate and load all four tables, and return a report of every check that ran.

    The staged data is validated before anything is dropped, so invalid input leaves the
    warehouse unchanged. With ``enforce``, a failed check raises ``QualityError``.
    """
    staged = read_staged(warehouse.spark, staged_dir)
    report = validate(staged)
    if not checks.failures(report):
        warehouse.reset(*TABLES)
        replace_tables(warehouse, staged)
        load_facts(warehouse)
        report = report.unionByName(check_warehouse(warehouse, not_empty=[FACT]))
    return checks.enforce_checks(report) if enforce else report


def join_facts_to_dimensions(
    warehouse: Warehouse, scope: FactScope = ALL_FACTS
) -> DataFrame:
    """Join the stored facts in ``scope`` to their visa type, port state and city climate."""
    port_climate = warehouse.read(AIRPORTCODE).join(warehouse.read(TEMPERATURE), "city")
    immigration = scope.within(
        warehouse.read(IMMIGRATION).withColumnRenamed("i94port", "code")
    )
    arrivals = scope.within(warehouse.read(FACT)).join(
        immigration.drop("code"), "cicid"
    )
    return lookup_join(arrivals, port_climate, ["code", "city"]).select(
        "factid", *FACT_GRAIN, "visatype", "statename", *CLIMATE_STATISTICS
    )


def run_refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged datasets, rebuild all four tables, and return the check results."""
    staged_dir = stage_tables(
        InputTables(spark, data_dir), create_scratch_folder(spark)
    )
    with scratch_warehouse(spark) as warehouse:
        return refresh_star(warehouse, staged_dir)
