"""Raw input tables, one Parquet file or folder each, with source fields as unparsed strings."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# The fields of an arrival record, in file order.
ARRIVAL_FIELDS = (
    "cicid i94yr i94mon i94cit i94res i94port arrdate i94mode i94addr depdate i94bir i94visa "
    "i94count dtadfile visapost occup entdepa entdepd entdepu matflag biryear dtaddto gender "
    "insnum airline admnum fltno visatype"
).split()

# The fields of a monthly temperature reading, in file order.
READING_FIELDS = (
    "dt averagetemperature averagetemperatureuncertainty city country latitude longitude"
).split()

_ARRIVAL_SCHEMA = ", ".join(f"{name} string" for name in ARRIVAL_FIELDS)
_READING_SCHEMA = ", ".join(f"{name} string" for name in READING_FIELDS)
_ENVELOPE_SCHEMA = "delivery_id bigint, sent_at timestamp_ntz"

SCHEMAS = {
    "arrival_records": f"row_no bigint, {_ARRIVAL_SCHEMA}",
    "arrival_feed": f"{_ENVELOPE_SCHEMA}, change_kind string, {_ARRIVAL_SCHEMA}",
    "arrival_files": "line_id bigint, file_name string, csv_line string",
    "temperature_readings": _READING_SCHEMA,
    "temperature_feed": f"{_ENVELOPE_SCHEMA}, {_READING_SCHEMA}",
    "port_labels": "label_line string",
    "port_label_editions": "edition_date date, label_line string",
    "country_labels": "label_line string",
}


@dataclass(frozen=True)
class InputTables:
    """Reader for the input tables stored in ``folder`` as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema to avoid a schema inference job."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def arrival_records(self) -> DataFrame:
        """The yearly extract of border crossings. ``row_no`` is unique; ``cicid`` should be."""
        return self.table("arrival_records")

    @cached_property
    def arrival_feed(self) -> DataFrame:
        """Change feed of inserts, updates and deletes. Duplicates share a ``delivery_id``."""
        return self.table("arrival_feed")

    @cached_property
    def arrival_files(self) -> DataFrame:
        """Delivered CSV files of additional records, one row per unparsed line."""
        return self.table("arrival_files")

    @cached_property
    def temperature_readings(self) -> DataFrame:
        """Monthly mean temperatures by measurement site, with no primary key."""
        return self.table("temperature_readings")

    @cached_property
    def temperature_feed(self) -> DataFrame:
        """Change feed of new and revised readings. Duplicates share a ``delivery_id``."""
        return self.table("temperature_feed")

    @cached_property
    def port_labels(self) -> DataFrame:
        """The lines of the port label file, a lookup that does not grow with arrival volume."""
        return self.table("port_labels")

    @cached_property
    def port_label_editions(self) -> DataFrame:
        """Subsequent full snapshots of the port label file, by effective date."""
        return self.table("port_label_editions")

    @cached_property
    def country_labels(self) -> DataFrame:
        """The lines of the country label file."""
        return self.table("country_labels")
