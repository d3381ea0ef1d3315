"""Stage all arrivals with typed numbers and dates, for queries the star schema cannot answer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from landfall.functions import records as fields
from landfall.functions.months import month_label
from landfall.functions.values import read_integer
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import create_scratch_folder

_INTEGER_COLUMNS = (
    "cicid",
    "i94cit",
    "i94res",
    "i94mode",
    "i94bir",
    "i94visa",
    "admnum",
)
_RAW_DATE_COLUMNS = ("arrdate", "depdate", "dtadfile", "dtaddto")
_PARSED_DATE_COLUMNS = (
    "arrival_date",
    "departure_date",
    "filed_date",
    "admitted_until",
)

# Sentinel used instead of the admitted-until date when a stay has no fixed end.
_OPEN_ENDED = "D/S"


def _count_non_null_sql(*column_names: str) -> str:
    return " + ".join(f"int({name} IS NOT NULL)" for name in column_names)


def type_arrivals(records: DataFrame) -> DataFrame:
    """Parse every record into typed columns, regardless of travel mode.

    Unparseable values become null and are counted per row in ``unreadable_count``. Values that
    parse successfully are kept even if they are implausible.
    """
    typed = records.select(
        "row_no",
        *(read_integer(name).alias(name) for name in _INTEGER_COLUMNS),
        fields.arrival_date(),
        fields.departure_date(),
        fields.filed_date(),
        fields.admitted_until(),
        col("dtaddto").eqNullSafe(_OPEN_ENDED).alias("open_ended"),
        fields.port(),
        fields.visa_type(),
        expr(_count_non_null_sql(*_INTEGER_COLUMNS, *_RAW_DATE_COLUMNS)).alias("given"),
    )
    parse_error_count_sql = f"given - int(open_ended) - ({_count_non_null_sql(*_INTEGER_COLUMNS, *_PARSED_DATE_COLUMNS)})"
    return typed.withColumns(
        {
            "arrival_month": month_label("arrival_date"),
            "unreadable_count": expr(parse_error_count_sql),
        }
    ).drop("given")


def write_typed_arrivals(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path`` with the typed records, partitioned by arrival month."""
    return write_parquet(type_arrivals(records), path, partition_by="arrival_month")


def run_type_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract as a typed table partitioned by arrival month."""
    records = InputTables(spark, data_dir).arrival_records
    return write_typed_arrivals(records, f"{create_scratch_folder(spark)}/arrivals")
