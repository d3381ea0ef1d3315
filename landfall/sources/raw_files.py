"""Import and export of raw files in the format delivered by upstream publishers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from landfall.concurrency import run_concurrently
from landfall.functions.values import read_integer
from landfall.operators.rows import no_rows, union_all
from landfall.sources.files import (
    UNNAMED_INDEX,
    scan_csv,
    scan_text,
    write_csv,
    write_parquet,
)
from landfall.sources.inputs import SCHEMAS, InputTables
from landfall.sources.workspace import create_scratch_folder

# Maps table column names to arrivals CSV headers where the two differ.
_ARRIVAL_CSV_HEADERS = {"row_no": "", "i94count": "count"}


@dataclass(frozen=True)
class RawFiles:
    """Reader for two CSV sources and a label file. Each name may be a file, folder or glob."""

    spark: SparkSession
    folder: str
    arrivals_name: str = "arrivals.csv"
    temperatures_name: str = "temperatures.csv"
    port_labels_name: str = "port_labels.txt"
    multiline: bool = False
    line_end: str | None = None

    def _csv(self, name: str) -> DataFrame:
        return scan_csv(
            self.spark, f"{self.folder}/{name}", self.multiline, self.line_end
        )

    def arrivals(self) -> DataFrame:
        """Read the arrival records with all columns as strings."""
        return self._csv(self.arrivals_name)

    def temperatures(self) -> DataFrame:
        """Read the temperature readings with all columns as strings."""
        return self._csv(self.temperatures_name)

    def port_labels(self) -> DataFrame:
        """Read the port label file as one row per line."""
        path = f"{self.folder}/{self.port_labels_name}"
        return scan_text(self.spark, path, "label_line", self.line_end)


def import_raw_files(raw: RawFiles, data_dir: str) -> InputTables:
    """Ingest the raw files into the three corresponding input tables, leaving values unchanged.

    Missing columns are filled with null. If the arrivals have no index, row IDs are generated.
    """
    arrivals = raw.arrivals()
    has_index = UNNAMED_INDEX in arrivals.columns
    row_no = read_integer(UNNAMED_INDEX) if has_index else monotonically_increasing_id()
    tables = {
        "arrival_records": arrivals.withColumn("row_no", row_no),
        "temperature_readings": raw.temperatures(),
        "port_labels": raw.port_labels(),
    }
    header_to_column = {header: name for name, header in _ARRIVAL_CSV_HEADERS.items()}
    for table, df in tables.items():
        empty_df = no_rows(raw.spark, StructType.fromDDL(SCHEMAS[table]))
        aligned_df = union_all([empty_df, df.withColumnsRenamed(header_to_column)])
        write_parquet(
            aligned_df.select(empty_df.columns), f"{data_dir}/{table}.parquet"
        )
    return InputTables(raw.spark, data_dir)


def export_raw_files(inputs: InputTables, *tables: str) -> RawFiles:
    """Export the given input tables (all three by default) as raw files in a scratch folder."""
    raw = RawFiles(
        inputs.spark, create_scratch_folder(inputs.spark), multiline=True, line_end="\n"
    )
    exporters = {
        "arrival_records": lambda: write_csv(
            inputs.arrival_records.withColumnsRenamed(_ARRIVAL_CSV_HEADERS),
            f"{raw.folder}/{raw.arrivals_name}",
        ),
        "temperature_readings": lambda: write_csv(
            inputs.temperature_readings, f"{raw.folder}/{raw.temperatures_name}"
        ),
        "port_labels": lambda: inputs.port_labels.write.text(
            f"{raw.folder}/{raw.port_labels_name}"
        ),
    }
    run_concurrently(inputs.spark, *(exporters[table] for table in tables or exporters))
    return raw
