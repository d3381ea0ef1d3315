"""The staging directory: the three cleaned datasets from which the warehouse is loaded."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.concurrency import run_concurrently
from landfall.operators.checks import QualityError
from landfall.operators.rows import explode_variants, union_all
from landfall.plans.staging.arrivals import clean_arrivals, stage_arrivals
from landfall.plans.staging.labels import parse_port_codes
from landfall.plans.staging.temperatures import compute_city_climate, stage_climate
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.raw_files import RawFiles, export_raw_files
from landfall.sources.workspace import create_scratch_folder

DATASETS = ("immigration", "temperature", "codes")


def get_dataset_path(staged_dir: str, dataset: str) -> str:
    """Return the Parquet path for one of the ``DATASETS``."""
    return f"{staged_dir}/{dataset}.parquet"


def stage_sources(
    raw_files: RawFiles, staged_dir: str, enforce: bool = False
) -> DataFrame:
    """Clean and write arrivals, temperatures and port labels to ``staged_dir``, in that order.

    Returns each ``dataset`` with its ``status`` and ``staged_rows``. If the arrivals fail
    validation, nothing is written, so a failed check never leaves data from two batches in the
    directory. With ``enforce``, the failure raises :class:`QualityError`.
    """
    arrivals = stage_arrivals(
        raw_files.arrivals(), get_dataset_path(staged_dir, "immigration")
    )
    if arrivals.failures:
        if enforce:
            raise QualityError(arrivals.failures)
        statuses = explode_variants(
            {
                "dataset": name,
                "status": "failed" if name == "immigration" else "skipped",
            }
            for name in DATASETS
        )
        return raw_files.spark.range(1).select(
            statuses, expr("bigint(NULL) AS staged_rows")
        )

    climate = stage_climate(
        raw_files.temperatures(), get_dataset_path(staged_dir, "temperature")
    )
    ports = write_parquet(
        parse_port_codes(raw_files.port_labels()), get_dataset_path(staged_dir, "codes")
    )
    return union_all(
        df.selectExpr(
            f"'{name}' AS dataset", "'written' AS status", "count(*) AS staged_rows"
        )
        for name, df in zip(DATASETS, (arrivals.rows, climate, ports))
    )


def build_cleaned_datasets(inputs: InputTables) -> dict[str, DataFrame]:
    """Build the three datasets directly from the input tables, skipping the staging checks."""
    return {
        "immigration": clean_arrivals(inputs.arrival_records),
        "temperature": compute_city_climate(inputs.temperature_readings),
        "codes": parse_port_codes(inputs.port_labels),
    }


def stage_tables(inputs: InputTables, staged_dir: str) -> str:
    """Write :func:`build_cleaned_datasets` output to ``staged_dir``; checks run at load time."""
    write_tasks = (
        partial(write_parquet, df, get_dataset_path(staged_dir, name))
        for name, df in build_cleaned_datasets(inputs).items()
    )
    run_concurrently(inputs.spark, *write_tasks)
    return staged_dir


def run_stage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three cleaning jobs from raw files to Parquet, and report on each dataset."""
    return stage_sources(
        export_raw_files(InputTables(spark, data_dir)), create_scratch_folder(spark)
    )
