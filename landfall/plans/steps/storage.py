"""Round trips through each file format and table operation to verify that rows are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from landfall.plans.staging.arrivals import clean_arrivals
from landfall.plans.star.facts import extract_new_arrivals
from landfall.plans.star.schema import IMMIGRATION
from landfall.sources.files import scan_text, write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.raw_files import export_raw_files
from landfall.sources.warehouse import scratch_warehouse
from landfall.sources.workspace import create_scratch_folder


def round_trip_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to CSV and read them back. Empty fields become null."""
    return export_raw_files(
        InputTables(spark, data_dir), "temperature_readings"
    ).temperatures()


def round_trip_lines_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw arrival CSV lines to text files and read them back."""
    path = f"{create_scratch_folder(spark)}/lines"
    InputTables(spark, data_dir).arrival_files.select("csv_line").write.text(path)
    return scan_text(spark, path, "csv_line", line_end="\n")


def round_trip_arrivals_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleaned air arrivals as Parquet and read them back."""
    arrivals = clean_arrivals(InputTables(spark, data_dir).arrival_records)
    return write_parquet(
        arrivals, f"{create_scratch_folder(spark)}/immigration.parquet"
    )


def load_immigration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged dataset into an empty immigration table and return its contents."""
    with scratch_warehouse(spark) as warehouse:
        warehouse.append(IMMIGRATION, round_trip_arrivals_parquet(spark, data_dir))
        return warehouse.read(IMMIGRATION)


def overwrite_immigration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's arrivals, overwrite them with the staged dataset and return the table."""
    with scratch_warehouse(spark) as warehouse:
        warehouse.append(
            IMMIGRATION, extract_new_arrivals(InputTables(spark, data_dir).arrival_feed)
        )
        warehouse.replace(IMMIGRATION, round_trip_arrivals_parquet(spark, data_dir))
        return warehouse.read(IMMIGRATION)


def append_to_immigration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract's arrivals, append the feed's arrivals and return the table."""
    inputs = InputTables(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        warehouse.append(IMMIGRATION, clean_arrivals(inputs.arrival_records))
        warehouse.append(IMMIGRATION, extract_new_arrivals(inputs.arrival_feed))
        return warehouse.read(IMMIGRATION)


def count_rows_before_and_after_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in a loaded immigration table before and after it is recreated."""
    with scratch_warehouse(spark) as warehouse:

        def count_rows(stage: str) -> DataFrame:
            df = warehouse.read(IMMIGRATION)
            return df.agg(lit(stage).alias("stage"), count("*").alias("row_count"))

        warehouse.append(
            IMMIGRATION, clean_arrivals(InputTables(spark, data_dir).arrival_records)
        )
        loaded_count = count_rows("loaded")
        warehouse.reset(IMMIGRATION)
        return loaded_count.unionByName(count_rows("reset"))
