"""Constraint validation and rollback for individual fact table loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct

from landfall.operators import checks
from landfall.operators.aggregates import count_by
from landfall.operators.joins import lookup_join
from landfall.operators.rows import literal_rows, union_all
from landfall.plans.staging.arrivals import clean_arrivals
from landfall.plans.staging.labels import parse_port_codes
from landfall.plans.star.facts import (
    FACT_GRAIN,
    append_facts,
    load_extract_and_feed,
    join_arrivals_to_cities,
    build_port_city_lookup,
    build_port_and_climate_dimensions,
)
from landfall.plans.star.schema import FACT
from landfall.sources.inputs import InputTables
from landfall.sources.warehouse import Warehouse, scratch_warehouse
from landfall.sources.workspace import Workspace, materialize


def _build_fact_constraints(facts: DataFrame) -> dict:
    """Build the constraint violation conditions for the caller-supplied fact columns."""
    conditions = checks.build_violation_conditions(facts, FACT)
    return {
        (check, name): is_violated
        for (check, name), is_violated in conditions.items()
        if name in FACT_GRAIN
    }


def filter_valid_facts(facts: DataFrame) -> DataFrame:
    """Return the rows that pass the row-level checks in :func:`validate_and_append_facts`."""
    return facts.filter(~greatest(*_build_fact_constraints(facts).values()))


def validate_and_append_facts(
    warehouse: Warehouse, facts: DataFrame | str, enforce: bool = False
) -> DataFrame:
    """Validate and append a DataFrame or SQL query with ``cicid``, ``city`` and ``code``.

    The batch is materialized once, so the same rows are validated and written. Any type, null or
    length violation rejects the whole batch. The report has one row per constraint and one for the
    stored table's primary key. Each shows whether the batch was ``accepted`` and the current row
    count in ``table_rows``.
    With ``enforce``, a failure raises ``QualityError`` identifying the column and constraint.
    """
    if isinstance(facts, str):
        facts = warehouse.spark.sql(facts)
    with Workspace(warehouse.spark) as workspace:
        batch = workspace.store(facts.select(FACT_GRAIN))
        constraints = _build_fact_constraints(batch)
        violation_counts = dict(
            zip(constraints, batch.agg(*map(count_if, constraints.values())).first())
        )
        if accepted := not any(violation_counts.values()):
            append_facts(warehouse, batch, repeatable=True)

    key_counts = count_by(warehouse.read(FACT), FACT.key)
    table_rows, violation_counts["primary_key", FACT.key] = key_counts.selectExpr(
        "coalesce(sum(n), 0)",
        f"coalesce(sum(n) FILTER (WHERE n > 1 OR {FACT.key} IS NULL), 0)",
    ).first()
    report = literal_rows(
        warehouse.spark,
        [
            (FACT.name, *constraint, n, n == 0, accepted, table_rows)
            for constraint, n in violation_counts.items()
        ],
        "table_name string, check_name string, column_name string, observed bigint,"
        " passed boolean, accepted boolean, table_rows bigint",
    )
    return checks.enforce_checks(report) if enforce else report


def undo_fact_load(warehouse: Warehouse, load_no: int) -> DataFrame:
    """Delete and return the facts from one load. Their surrogate keys are never reused."""
    existing_facts = warehouse.read(FACT)
    is_target_load = col("load_no").eqNullSafe(load_no)
    deleted_facts = materialize(existing_facts.filter(is_target_load))
    warehouse.replace(FACT, existing_facts.filter(~is_target_load))
    return deleted_facts


def run_enforce_fact_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt three validated fact loads: the extract, the raw feed and the feed's valid rows."""
    inputs = InputTables(spark, data_dir)
    port_cities = (
        parse_port_codes(inputs.port_label_editions)
        .select("code", "city")
        .dropna()
        .distinct()
    )
    messages = inputs.arrival_feed.selectExpr("cicid", "i94port AS code")
    raw_facts = lookup_join(messages, port_cities, ["code"], "left")
    city_lookup = build_port_city_lookup(*build_port_and_climate_dimensions(inputs))
    batches = (
        join_arrivals_to_cities(clean_arrivals(inputs.arrival_records), city_lookup),
        raw_facts,
        filter_valid_facts(raw_facts),
    )
    with scratch_warehouse(spark) as warehouse:
        return union_all(
            validate_and_append_facts(warehouse, batch).select(
                lit(batch_no).alias("batch_no"), "*"
            )
            for batch_no, batch in enumerate(batches, 1)
        ).drop("table_name", "passed")


def run_undo_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the feed load, which contains duplicates, and reload each new arrival once."""
    with scratch_warehouse(spark) as warehouse:
        load_extract_and_feed(warehouse, InputTables(spark, data_dir))
        deleted_facts = undo_fact_load(warehouse, 2)
        deduplicated = deleted_facts.groupBy("cicid").agg(
            F.min(struct("city", "code")).alias("place")
        )
        new_facts = deduplicated.join(
            warehouse.read(FACT).select("cicid").distinct(), "cicid", "left_anti"
        )
        append_facts(warehouse, new_facts.select("cicid", "place.*"))
        return warehouse.read(FACT)
