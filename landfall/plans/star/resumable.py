"""Resumable end-to-end pipeline from raw files to a validated star schema."""

import logging
import time
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.checks import QualityError, enforce_checks
from landfall.plans.staging.datasets import stage_sources
from landfall.plans.star.dimensions import read_staged, replace_tables, validate
from landfall.plans.star.gate import check_warehouse
from landfall.plans.star.refresh import join_facts_to_dimensions, load_facts
from landfall.plans.star.schema import FACT, TABLES
from landfall.sources.folders import Folder
from landfall.sources.inputs import InputTables
from landfall.sources.raw_files import RawFiles, export_raw_files
from landfall.sources.warehouse import Warehouse, scratch_warehouse
from landfall.sources.workspace import create_scratch_folder

log = logging.getLogger(__name__)


class RunStopped(Exception):
    """Raised when a run is deliberately stopped during a task."""


@dataclass(frozen=True)
class RunRecord:
    """Track a run's completed tasks with marker files, so that a restart skips them.

    ``stop_during`` names a task after which the run aborts, before its marker is written.
    This simulates a crash at the worst possible point for recovery.
    """

    folder: Folder
    retries: int = 3
    retry_delay_s: float = 5.0
    stop_during: str | None = None

    def once(self, task: str, action: Callable[[], object]) -> None:
        """Run a task unless it has already completed. ``action`` must be idempotent.

        Errors are retried, except for ``QualityError``: the same data would fail the check again.
        """
        marker = f"{task}.done"
        if (self.folder / marker).exists():
            log.info("%s is already done", task)
            return
        for retries_left in range(self.retries, -1, -1):
            try:
                action()
                break
            except Exception as error:
                if isinstance(error, QualityError) or not retries_left:
                    raise
                log.warning("%s failed and will be tried again: %s", task, error)
                time.sleep(self.retry_delay_s)
        if task == self.stop_during:
            raise RunStopped(task)
        self.folder.mark(marker)


def _get_attempt_marker(warehouse: Warehouse) -> str:
    """Build a marker name that identifies a fact load by its source and target table versions."""
    versions = (warehouse.versions(table).current() for table in TABLES)
    return "-".join(
        ["load_facts.begun", *(version.name for version in versions if version)]
    )


def _has_single_complete_load(warehouse: Warehouse) -> bool:
    """Return whether the fact table contains exactly one complete load.

    Keys are reserved before any rows are written, so the key counter gives the expected row count.
    """
    reserved_key_count, last_load_no = warehouse.counters(FACT) or (0, 0)
    return (
        last_load_no == 1
        and reserved_key_count > 0
        and warehouse.read(FACT).count() == reserved_key_count
    )


def _finish_fact_load(warehouse: Warehouse, checkpoint_folder: Folder) -> None:
    """Reload the facts, unless this run already inserted them all from the same dimensions."""
    if (
        checkpoint_folder / _get_attempt_marker(warehouse)
    ).exists() and _has_single_complete_load(warehouse):
        log.info("an earlier attempt has inserted all the facts")
        return
    warehouse.reset(FACT)
    # Reserve load number 1 now, so a load appended after a crash is not mistaken for this one.
    warehouse.advance_counters(FACT, 0, 1)
    checkpoint_folder.mark(_get_attempt_marker(warehouse))
    load_facts(warehouse, load_no=1)


def build_star(
    raw: RawFiles, staged_dir: str, warehouse: Warehouse, record: RunRecord
) -> None:
    """Stage, validate, load and check. Call again with the same ``record`` checkpoint to resume.

    Raises ``QualityError`` before any table is modified if the input data fails validation.
    """
    read_staged_datasets = partial(read_staged, warehouse.spark, staged_dir)
    record.once("stage_sources", lambda: stage_sources(raw, staged_dir, enforce=True))
    record.once("validate", lambda: enforce_checks(validate(read_staged_datasets())))
    record.once("create_tables", lambda: warehouse.reset(*TABLES))
    record.once(
        "load_dimensions", lambda: replace_tables(warehouse, read_staged_datasets())
    )
    record.once("load_facts", lambda: _finish_fact_load(warehouse, record.folder))
    record.once("check_warehouse", lambda: check_warehouse(warehouse, enforce=True))


def run_resume_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash during the fact load, resume the build, and return the joined facts."""
    raw = export_raw_files(InputTables(spark, data_dir))
    scratch_folder = Folder(spark, create_scratch_folder(spark))
    staged_dir = (scratch_folder / "staged").path
    checkpoint_folder = scratch_folder / "progress"
    with scratch_warehouse(spark) as warehouse:
        build = partial(build_star, raw, staged_dir, warehouse)
        try:
            with suppress(RunStopped):
                build(RunRecord(checkpoint_folder, stop_during="load_facts"))
            build(RunRecord(checkpoint_folder))
        except QualityError as error:
            log.warning("the star was not built: %s", error)
        return join_facts_to_dimensions(warehouse)
