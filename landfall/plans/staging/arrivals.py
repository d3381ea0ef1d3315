"""The immigration dataset: one row per air arrival."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull

from landfall.functions.records import is_air_travel, port, record_key, visa_type
from landfall.functions.text import null_to_empty
from landfall.operators import checks
from landfall.operators.aggregates import count_by
from landfall.sources.inputs import InputTables
from landfall.sources.raw_files import export_raw_files
from landfall.sources.workspace import replacing, create_scratch_folder

log = logging.getLogger(__name__)

_COLUMNS = ["cicid", "i94port", "visatype"]


def clean_arrivals(records: DataFrame) -> DataFrame:
    """Return ``cicid``, ``i94port`` and ``visatype`` for air arrivals, without deduplicating."""
    return records.filter(is_air_travel()).select(record_key(), port(), visa_type())


@dataclass(frozen=True)
class StagedArrivals:
    """The cleaned rows and any failed checks that blocked the write."""

    rows: DataFrame
    failures: list[Row]


def stage_arrivals(records: DataFrame, path: str) -> StagedArrivals:
    """Overwrite the dataset at ``path`` with the air arrivals, unless a key or row is duplicated.

    Key uniqueness is checked on the raw string across all travel modes, since any duplicate means
    the extract was built incorrectly. The cleaned rows are checked again because differently
    formatted keys can collide after casting.

    Valid records are parsed, shuffled and written once: one aggregation counts keys and rows, and
    both checks are observed during a write to a temporary path, which is published if they pass.
    """
    spark = records.sparkSession
    is_raw = isnotnull("raw_cicid")
    projected = records.select(
        null_to_empty("cicid").alias("raw"),
        record_key(),
        port(),
        visa_type(),
        is_air_travel().alias("by_air"),
    )
    stack_expr = "stack(2, raw, NULL, NULL, NULL, NULL, cicid, i94port, visatype)"
    stacked = projected.selectExpr(
        "by_air", f"{stack_expr} AS (raw_cicid, {', '.join(_COLUMNS)})"
    )
    counts = count_by(stacked.filter(is_raw | col("by_air")), "raw_cicid", *_COLUMNS)

    is_duplicate = col("n") > 1
    observation = Observation()
    observed = counts.observe(
        observation,
        count_if(is_duplicate & is_raw).alias("unique_raw_cicid"),
        count_if(is_duplicate & ~is_raw).alias("distinct_rows"),
    )
    cleaned = observed.filter(~is_raw).select(_COLUMNS)
    try:
        with replacing(spark, path) as temp_path:
            cleaned.write.parquet(temp_path)
            checks.enforce_no_violations("immigration", observation.get)
    except checks.QualityError as error:
        log.warning("%s is left as it was: %s", path, error)
        return StagedArrivals(clean_arrivals(records), error.failures)
    return StagedArrivals(spark.read.schema(cleaned.schema).parquet(path), [])


def run_clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the arrivals CSV to air arrivals, and write them if all keys and rows are unique."""
    raw_files = export_raw_files(InputTables(spark, data_dir), "arrival_records")
    return stage_arrivals(
        raw_files.arrivals(), f"{create_scratch_folder(spark)}/immigration.parquet"
    ).rows
