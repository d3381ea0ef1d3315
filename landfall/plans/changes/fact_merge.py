"""Merge changes into the fact table, preserving the surrogate keys that other systems reference."""

from pyspark.sql import DataFrame, SparkSession

from landfall.concurrency import run_concurrently
from landfall.operators.rows import union_all
from landfall.plans.changes.immigration import run_upsert_immigration
from landfall.plans.staging.arrivals import clean_arrivals
from landfall.plans.star.facts import (
    ALL_FACTS,
    FACT_GRAIN,
    FactScope,
    append_facts,
    join_arrivals_to_cities,
    assign_fact_keys,
    build_port_city_lookup,
    build_port_and_climate_dimensions,
)
from landfall.plans.star.schema import FACT
from landfall.sources.inputs import InputTables
from landfall.sources.warehouse import Warehouse, scratch_warehouse
from landfall.sources.workspace import Workspace


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Return distinct facts with no null grain columns, so they can be matched across loads."""
    return facts.select(FACT_GRAIN).dropna().distinct()


def merge_fact_changes(
    warehouse: Warehouse, facts: DataFrame, scope: FactScope = ALL_FACTS
) -> DataFrame:
    """Synchronize the fact table with ``facts`` and return the applied deletes and inserts.

    The table must already be deduplicated by :func:`deduplicate_facts`. Unchanged facts keep their
    ``factid``, and inserted facts get a key that has never been used. If all differences are known
    to fall within a ``scope``, pass it to avoid shuffling the remaining facts.
    """
    target, out_of_scope = scope.split(warehouse.read(FACT))
    source = deduplicate_facts(scope.within(facts)).selectExpr("*", "true AS is_wanted")
    with Workspace(warehouse.spark) as workspace:
        joined = workspace.store(target.join(source, FACT_GRAIN, "full"))
        unchanged = joined.filter("is_wanted AND factid IS NOT NULL").select(
            *target.columns
        )
        deletes = workspace.result(joined.filter("is_wanted IS NULL"))
        new_facts = joined.filter("factid IS NULL")
        inserts = workspace.result(
            assign_fact_keys(warehouse, new_facts, repeatable=True)
        )
        warehouse.replace(FACT, union_all([out_of_scope, unchanged, inserts]))
    return union_all(
        df.selectExpr(f"'{change_type}' AS change_type", "factid", *FACT_GRAIN)
        for change_type, df in (("delete", deletes), ("insert", inserts))
    )


def run_merge_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from the extract, merge in the feed, and return the resulting changes."""
    inputs = InputTables(spark, data_dir)
    cities = build_port_city_lookup(*build_port_and_climate_dimensions(inputs))
    initial_facts = deduplicate_facts(
        join_arrivals_to_cities(clean_arrivals(inputs.arrival_records), cities)
    )
    with scratch_warehouse(spark) as warehouse:
        _, arrivals = run_concurrently(
            spark,
            lambda: append_facts(warehouse, initial_facts),
            lambda: run_upsert_immigration(spark, data_dir),
        )
        return merge_fact_changes(warehouse, join_arrivals_to_cities(arrivals, cities))
