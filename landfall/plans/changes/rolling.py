"""Incrementally load the four star schema tables from messages, readings and port editions."""

import hashlib
import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull

from landfall.concurrency import run_concurrently
from landfall.functions.records import record_key
from landfall.operators import checks
from landfall.operators.aggregates import find_duplicate_keys
from landfall.operators.joins import KeyFilter, lookup_join
from landfall.plans.changes.fact_merge import merge_fact_changes
from landfall.plans.changes.immigration import (
    build_initial_versions,
    get_current_arrivals,
    upsert_immigration,
)
from landfall.plans.changes.readings import get_readings_dataset, refresh_city_climate
from landfall.plans.ports.editions import validate_editions
from landfall.plans.staging.labels import parse_port_codes
from landfall.plans.staging.temperatures import compute_city_climate
from landfall.plans.star.facts import (
    ALL_FACTS,
    FACT_GRAIN,
    FactScope,
    join_arrivals_to_cities,
    load_port_city_lookup,
)
from landfall.plans.star.gate import check_warehouse
from landfall.plans.star.refresh import join_facts_to_dimensions
from landfall.plans.star.schema import AIRPORTCODE, IMMIGRATION, TABLES, TEMPERATURE
from landfall.sources.folders import Folder
from landfall.sources.inputs import InputTables
from landfall.sources.versions import VersionedDataset
from landfall.sources.warehouse import TableSpec, Warehouse, scratch_warehouse
from landfall.sources.workspace import create_scratch_folder

log = logging.getLogger(__name__)

_QUARTER_ENDS = (
    date(2016, 4, 1),
    date(2016, 7, 1),
    date(2016, 10, 1),
    date(2017, 1, 1),
)


class IncrementalStarLoader:
    """Applies incremental loads to a warehouse in numbered rounds.

    ``folder`` stores the full source state, including rows quarantined for constraint violations,
    and the fact history. Every step is idempotent, so an interrupted round can be retried.
    Completed rounds are skipped.

    A round shuffles only the facts whose arrival or port it affects. If the tables have changed
    since the last completed round, it falls back to comparing all facts.
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        self.warehouse, spark = warehouse, warehouse.spark
        self._folder = Folder(spark, folder)
        self._readings = get_readings_dataset(spark, f"{folder}/readings")
        self._arrivals, self._climate, self._ports, self.history = (
            VersionedDataset(spark, f"{folder}/{name}")
            for name in ("arrivals", "climate", "ports", "history")
        )

    def start(
        self, records: DataFrame, readings: DataFrame, port_labels: DataFrame
    ) -> DataFrame:
        """Run the initial load (round 0) of the extract, temperature history and port list."""

        def load_arrivals() -> DataFrame:
            return get_current_arrivals(
                self._arrivals.replace(build_initial_versions(records))
            )

        def load_climate() -> DataFrame:
            self._readings.replace_parts(readings)
            return self._climate.replace(compute_city_climate(readings))

        def load_ports() -> DataFrame:
            undated_labels = port_labels.selectExpr(
                "date(NULL) AS edition_date", "label_line"
            )
            return self._ports.replace(parse_port_codes(undated_labels))

        return self._apply(0, None, load_arrivals, load_climate, load_ports)

    def apply_round(
        self,
        round_number: int,
        messages: DataFrame,
        revisions: DataFrame,
        editions: DataFrame,
    ) -> DataFrame:
        """Apply one round of changes to the tables and return the data quality report."""
        return self._apply(
            round_number,
            messages,
            partial(upsert_immigration, self._arrivals, messages),
            partial(refresh_city_climate, self._readings, self._climate, revisions),
            partial(self._newest_ports, editions),
        )

    def set_aside(self, table: TableSpec) -> VersionedDataset:
        """Return the dimension rows that the last round quarantined for constraint violations."""
        return VersionedDataset(
            self.warehouse.spark, f"{self._folder.path}/set_aside/{table.name}"
        )

    def _apply(
        self,
        round_number: int,
        messages: DataFrame | None,
        *update_fns: Callable[[], DataFrame],
    ) -> DataFrame:
        warehouse = self.warehouse
        completion_markers = self._folder / "finished"
        if not (completion_markers / str(round_number)).exists():
            self._update_tables(round_number, messages, *update_fns)
            completion_markers.mark(str(round_number))
        report = check_warehouse(warehouse)
        if failures := checks.failures(report):
            log.warning(
                "after round %d: %s", round_number, checks.format_failures(failures)
            )
        return report

    def _update_tables(
        self,
        round_number: int,
        messages: DataFrame | None,
        *update_fns: Callable[[], DataFrame],
    ) -> None:
        warehouse = self.warehouse
        sync_markers = self._folder / "in_step"
        affected_keys, scope = None, ALL_FACTS
        if messages is not None and (sync_markers / self._fingerprint()).exists():
            quarantined_keys = self.set_aside(IMMIGRATION).read().select("cicid")
            affected_keys = KeyFilter.of(
                messages.select(record_key()).union(quarantined_keys), ["cicid"]
            )
            previous_cities = load_port_city_lookup(warehouse).rows

        load_args = zip(
            (IMMIGRATION, TEMPERATURE, AIRPORTCODE),
            update_fns,
            (affected_keys, None, None),
        )
        run_concurrently(
            warehouse.spark, *(partial(self._load, *args) for args in load_args)
        )
        cities = load_port_city_lookup(warehouse)
        if affected_keys:
            changed_ports = (
                previous_cities.union(cities.rows)
                .groupBy("code", "city")
                .count()
                .filter("count = 1")
            )
            scope = FactScope((affected_keys, KeyFilter.of(changed_ports, ["code"])))
        merge_fact_changes(
            warehouse,
            join_arrivals_to_cities(warehouse.read(IMMIGRATION), cities),
            scope,
        )
        self._record(round_number, scope)
        sync_markers.mark(self._fingerprint())

    def _fingerprint(self) -> str:
        """Return a hash that changes with every write to the arrivals, the history or a table."""
        datasets = (self._arrivals, self.history, *map(self.warehouse.versions, TABLES))
        versions = (dataset.current() for dataset in datasets)
        files = [version and (version.name, version.names()) for version in versions]
        return hashlib.sha256(repr(files).encode()).hexdigest()

    def _newest_ports(self, editions: DataFrame) -> DataFrame:
        ports = self._ports.read()
        accepted = validate_editions(editions).filter("accepted")
        active_date = ports.agg(F.max("edition_date")).scalar()
        latest_date, active_date = accepted.agg(
            F.max("edition_date"), active_date
        ).first()
        if (
            latest_date is None
            or active_date is not None
            and latest_date <= active_date
        ):
            return ports
        labels = editions.filter(col("edition_date") == latest_date)
        return self._ports.replace(parse_port_codes(labels))

    def _load(
        self,
        table: TableSpec,
        update_fn: Callable[[], DataFrame],
        keys_to_check: KeyFilter | None,
    ) -> None:
        """Load valid rows and quarantine the rest.

        If ``keys_to_check`` is given, all other keys are assumed to be unique.
        """
        df = table.conform(update_fn())
        candidates = keys_to_check.split(df)[0] if keys_to_check else df
        df = lookup_join(
            df, find_duplicate_keys(candidates, [table.key]), [table.key], "left"
        )
        is_invalid = greatest(
            isnotnull("n"), *checks.build_violation_conditions(df, table).values()
        )
        self.set_aside(table).replace(df.filter(is_invalid).drop("n"))
        self.warehouse.replace(table, df.filter(~is_invalid))

    def _record(self, round_number: int, scope: FactScope) -> None:
        """Close the history rows of deleted facts and open rows for inserted facts."""
        current_facts = join_facts_to_dimensions(self.warehouse, scope).selectExpr(
            "factid",
            *FACT_GRAIN,
            f"{round_number} AS added_round",
            "int(NULL) AS removed_round",
            "visatype",
            "avg_temp",
        )
        history = (
            self.history.read() if self.history.current() else current_facts.limit(0)
        )
        previous_facts, out_of_scope = scope.split(history)
        merge_exprs = {
            name: f"coalesce(now.{name}, before.{name})"
            for name in current_facts.columns
        } | {
            "added_round": "least(now.added_round, before.added_round)",
            "removed_round": f"if(now.factid IS NULL, nvl(before.removed_round, {round_number}), NULL)",
        }
        joined = current_facts.alias("now").join(
            previous_facts.alias("before"), "factid", "full"
        )
        merged = joined.selectExpr(
            *(f"{sql} AS {name}" for name, sql in merge_exprs.items())
        )
        self.history.replace(
            merged.unionByName(self._with_current_climate(out_of_scope))
        )

    def _with_current_climate(self, history: DataFrame) -> DataFrame:
        """Refresh ``avg_temp`` in the history rows of facts that have not been deleted."""
        ports, climate = map(self.warehouse.read, (AIRPORTCODE, TEMPERATURE))
        latest_temps = climate.join(ports, "city", "left_semi").selectExpr(
            "city", "avg_temp AS latest"
        )
        avg_temp = expr("if(removed_round IS NULL, latest, avg_temp)")
        joined = lookup_join(history, latest_temps, ["city"], "left")
        return joined.withColumn("avg_temp", avg_temp).drop("latest")


def run_roll_star_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feeds and port editions one quarter at a time and return the fact history."""
    inputs = InputTables(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        loader = IncrementalStarLoader(warehouse, create_scratch_folder(spark))
        loader.start(
            inputs.arrival_records, inputs.temperature_readings, inputs.port_labels
        )
        for round_number, (start, end) in enumerate(
            pairwise([None, *_QUARTER_ENDS, None]), 1
        ):
            loader.apply_round(
                round_number,
                _filter_date_range(inputs.arrival_feed, "sent_at", start, end),
                _filter_date_range(inputs.temperature_feed, "sent_at", start, end),
                _filter_date_range(
                    inputs.port_label_editions, "edition_date", start, end
                ),
            )
        return loader.history.read()


def _filter_date_range(
    df: DataFrame, column: str, start: date | None, end: date | None
) -> DataFrame:
    df = df.filter(col(column) >= start) if start else df
    return df.filter(col(column) < end) if end else df
