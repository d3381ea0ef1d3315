"""Stratified sampling of arrivals for manual audits."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.records import is_air_travel, port, visa_type
from landfall.operators.sampling import stratified_sample
from landfall.sources.inputs import InputTables


def sample_arrivals_by_port(
    records: DataFrame, rate_denominator: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of air arrivals, stratified so that every port appears.

    The sample weights for each port sum to its air arrival count.
    """
    air_arrivals = records.filter(is_air_travel()).select("row_no", port(), visa_type())
    return stratified_sample(air_arrivals, "i94port", "row_no", rate_denominator, seed)


def run_sample_arrivals_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted one percent sample of the air arrivals."""
    return sample_arrivals_by_port(InputTables(spark, data_dir).arrival_records)
