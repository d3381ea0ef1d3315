"""Ingest each arrival file into the star schema exactly once, tracking the status of every line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from landfall.functions.records import has_overlong_code, port, visa_type
from landfall.operators.aggregates import count_by
from landfall.operators.joins import Lookup, lookup_join
from landfall.operators.rows import union_all
from landfall.plans.staging.arrivals import clean_arrivals
from landfall.plans.staging.delivered_files import parse_arrival_files
from landfall.plans.star.facts import (
    append_arrivals,
    append_facts,
    join_arrivals_to_cities,
    build_port_city_lookup,
    build_port_and_climate_dimensions,
)
from landfall.plans.star.schema import FACT, IMMIGRATION
from landfall.sources.inputs import InputTables
from landfall.sources.warehouse import Warehouse, scratch_warehouse
from landfall.sources.workspace import Workspace, create_scratch_folder
from landfall.streaming.sinks import BatchFolderSink

LINE_STATUSES = ("malformed", "not_air", "rejected", "repeated", "loaded")


class FileIngest:
    """Loads files into a warehouse and records the status of each line under ``folder``.

    A run persists the line statuses, updates the tables, and finally commits its files to the
    ledger. If it is interrupted, the next run resumes it from the persisted statuses.
    """

    def __init__(self, warehouse: Warehouse, cities: Lookup, folder: str):
        self.warehouse, self.cities = warehouse, cities
        self._lines = BatchFolderSink(
            warehouse.spark,
            f"{folder}/lines",
            f"file_name string, line_id bigint, fate string, csv_line string, {IMMIGRATION.ddl}",
        )
        counts_ddl = ", ".join(f"{name} bigint" for name in (*LINE_STATUSES, "facts"))
        self.ledger = BatchFolderSink(
            warehouse.spark, f"{folder}/ledger", f"file_name string, {counts_ddl}"
        )

    def take(self, lines: DataFrame) -> None:
        """Ingest ``(line_id, file_name, csv_line)`` rows, skipping files already in the ledger."""
        run_ids = self._lines.batches()
        for pending_run_id in sorted(set(run_ids) - set(self.ledger.batches())):
            self._load(pending_run_id, is_resumed=True)
        ingested_files = self.ledger.read().select("file_name")
        with Workspace(self.warehouse.spark) as workspace:
            line_statuses = self._fates(
                lookup_join(lines, ingested_files, ["file_name"], "left_anti"),
                workspace,
            )
            self._lines.write(line_statuses, len(run_ids))
        self._load(len(run_ids), is_resumed=False)

    def quarantine(self) -> DataFrame:
        """Return the raw malformed, rejected and duplicate lines, each with its ``reason``."""
        quarantined = self._lines.read().filter("csv_line IS NOT NULL")
        return quarantined.selectExpr(
            "file_name", "line_id", "fate AS reason", "csv_line"
        )

    def _fates(self, lines: DataFrame, workspace: Workspace) -> DataFrame:
        """Classify each line, adding a placeholder row per file to track files with no data."""
        validation_status = (
            when(col("status") == "malformed", "malformed")
            .when(~col("i94mode").eqNullSafe(1), "not_air")
            .when(isnull("cicid") | has_overlong_code(), "rejected")
        )
        columns = "file_name", "line_id", "csv_line", "cicid", port(), visa_type()
        parsed = workspace.store(
            parse_arrival_files(lines).select(*columns, validation_status.alias("fate"))
        )
        lines_to_load = (
            parsed.filter("fate IS NULL")
            .groupBy("cicid")
            .agg(F.min(struct("file_name", "line_id"))["line_id"].alias("line_id"))
            .join(
                self.warehouse.read(IMMIGRATION).select("cicid").distinct(),
                "cicid",
                "left_anti",
            )
            .selectExpr("line_id", "'loaded' AS won")
        )
        classified = parsed.join(lines_to_load, "line_id", "left")
        classified = classified.withColumn(
            "fate", expr("coalesce(fate, won, 'repeated')")
        )
        quarantined_line = expr("if(fate IN ('loaded', 'not_air'), NULL, csv_line)")
        files = lines.select("file_name").distinct()
        return union_all([classified.withColumn("csv_line", quarantined_line), files])

    def _load(self, run_id: int, is_resumed: bool) -> None:
        lines = self._lines.read([run_id])
        warehouse = self.warehouse
        accepted = lines.filter("fate = 'loaded'")
        if is_resumed:
            missing_arrivals, arrivals_without_facts = (
                accepted.join(
                    warehouse.read(table).select("cicid").distinct(),
                    "cicid",
                    "left_anti",
                )
                for table in (IMMIGRATION, FACT)
            )
            warehouse.append(IMMIGRATION, missing_arrivals)
            append_facts(
                warehouse, join_arrivals_to_cities(arrivals_without_facts, self.cities)
            )
        else:
            warehouse.append(IMMIGRATION, accepted)
            append_arrivals(warehouse, accepted, self.cities)

        port_counts = count_by(accepted, "file_name", col("i94port").alias("code"))
        fact_counts = self.cities.attach(port_counts, ["code"]).withColumn(
            "fate", lit("facts")
        )
        counts_by_file = union_all(
            [count_by(lines, "file_name", "fate"), fact_counts]
        ).groupBy("file_name")
        sum_exprs = (
            expr(f"sum(if(fate = '{name}', n, 0)) AS {name}")
            for name in (*LINE_STATUSES, "facts")
        )
        self.ledger.write(counts_by_file.agg(*sum_exprs), run_id)


def run_ingest_arrival_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, ingest the first file and then all files, and return the ledger."""
    inputs = InputTables(spark, data_dir)
    lines = inputs.arrival_files
    cities = build_port_city_lookup(*build_port_and_climate_dimensions(inputs))
    with scratch_warehouse(spark) as warehouse:
        warehouse.replace(IMMIGRATION, clean_arrivals(inputs.arrival_records))
        append_arrivals(warehouse, warehouse.read(IMMIGRATION), cities)
        ingest = FileIngest(warehouse, cities, create_scratch_folder(spark))
        ingest.take(
            lines.filter(col("file_name") == lines.agg(F.min("file_name")).first()[0])
        )
        ingest.take(lines)
        return ingest.ledger.read()
