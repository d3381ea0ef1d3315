"""Validate, load and track changes across editions of the port label file."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    expr,
    lead,
    lit,
    max_by,
)

from landfall.functions.records import arrival_date
from landfall.operators.aggregates import top_per_key
from landfall.operators.rows import union_all
from landfall.plans.staging.labels import parse_port_codes
from landfall.plans.star.facts import count_air_arrivals_by_code
from landfall.plans.star.schema import AIRPORTCODE
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.warehouse import Warehouse, scratch_warehouse
from landfall.sources.workspace import checkpoint_dataframe, create_scratch_folder


def validate_editions(editions: DataFrame) -> DataFrame:
    """Check that each edition has ports, no duplicate codes and no values over the length limit."""
    max_lengths = AIRPORTCODE.max_lengths
    too_long_sql = " OR ".join(
        f"length({column}) > {limit}" for column, limit in max_lengths.items()
    )
    metrics = (
        parse_port_codes(editions)
        .groupBy("edition_date", "code")
        .agg(count("*").alias("n"), expr(f"count_if({too_long_sql}) AS too_long"))
        .groupBy("edition_date")
        .agg(
            expr("sum(n) AS parsed_rows"),
            expr("count_if(n > 1) AS repeated_codes"),
            expr("sum(too_long) AS long_rows"),
        )
    )
    with_metrics = (
        editions.select("edition_date").distinct().join(metrics, "edition_date", "left")
    )
    is_valid = expr("parsed_rows > 0 AND repeated_codes = 0 AND long_rows = 0")
    return with_metrics.fillna(0).withColumn("accepted", is_valid)


def reload_port_editions(warehouse: Warehouse, editions: DataFrame) -> DataFrame:
    """Load editions in date order. Invalid ones are skipped, leaving the last valid one in place.

    Returns each edition's validation result, with the table's live edition and row count after it.
    """
    validation_results = checkpoint_dataframe(validate_editions(editions))
    ports = checkpoint_dataframe(parse_port_codes(editions))

    def count_table_rows(edition_date) -> DataFrame:
        return warehouse.read(AIRPORTCODE).agg(
            lit(edition_date).cast("date").alias("loaded"),
            count("*").alias("live_rows"),
        )

    count_dfs = [count_table_rows(None)]
    for edition_date in sorted(
        validation_results.filter("accepted")
        .agg(collect_set("edition_date"))
        .first()[0]
    ):
        warehouse.replace(
            AIRPORTCODE, ports.filter(col("edition_date") == edition_date)
        )
        count_dfs.append(count_table_rows(edition_date))

    last_accepted = expr(
        "max(if(accepted, edition_date, NULL)) OVER (ORDER BY edition_date)"
    )
    report = validation_results.withColumn("live_edition", last_accepted)
    row_counts = checkpoint_dataframe(union_all(count_dfs))
    return report.join(row_counts, expr("live_edition <=> loaded")).drop("loaded")


def port_history(editions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per code and run of editions with the same location.

    ``valid_to`` is exclusive, and null for rows current in the latest edition. If an edition lists
    several locations for a code, the first by city and state is kept.
    """
    date_window = Window.orderBy("edition_date")
    edition_calendar = (
        editions.select("edition_date")
        .distinct()
        .withColumn("edition_no", F.row_number().over(date_window))
        .withColumn("next_date", lead("edition_date").over(date_window))
    )
    location_cols = ["city", "statename"]
    deduplicated_ports = top_per_key(
        parse_port_codes(editions).filter("code <> ''"),
        ["code", "edition_date"],
        [asc_nulls_last(name) for name in location_cols],
        1,
        "rank",
    )
    # Gaps and islands: edition number minus row number is constant across consecutive editions.
    row_number = F.row_number().over(
        Window.partitionBy("code", *location_cols).orderBy("edition_no")
    )
    return (
        deduplicated_ports.join(edition_calendar, "edition_date")
        .withColumn("run", col("edition_no") - row_number)
        .groupBy("code", *location_cols, "run")
        .agg(
            F.min("edition_date").alias("valid_from"),
            max_by("next_date", "edition_no").alias("valid_to"),
        )
        .select("code", "valid_from", "valid_to", *location_cols)
    )


def arrivals_by_port_edition(records: DataFrame, history: DataFrame) -> DataFrame:
    """Count air arrivals per port and :func:`port_history` validity period.

    Arrivals outside all of a port's periods are grouped into one row with null period and location.
    """
    daily_counts = count_air_arrivals_by_code(records, "arrdate")
    daily_counts = daily_counts.select(
        col("code").alias("i94port"), arrival_date(), "arrivals"
    )
    in_period = expr(
        "i94port = code AND valid_from <= arrival_date"
        " AND (valid_to IS NULL OR arrival_date < valid_to)"
    )
    return (
        daily_counts.join(history, in_period, "left")
        .groupBy("i94port", "valid_from", "city", "statename")
        .agg(F.sum("arrivals").alias("arrivals"))
    )


def run_reload_port_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all editions into an empty port table."""
    with scratch_warehouse(spark) as warehouse:
        return reload_port_editions(
            warehouse, InputTables(spark, data_dir).port_label_editions
        )


def run_port_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the port dimension with validity periods to Parquet."""
    history = port_history(InputTables(spark, data_dir).port_label_editions)
    return write_parquet(history, f"{create_scratch_folder(spark)}/port_history")


def run_arrivals_by_port_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute air arrivals to their port's location as of the arrival date."""
    inputs = InputTables(spark, data_dir)
    history = port_history(inputs.port_label_editions)
    return arrivals_by_port_edition(inputs.arrival_records, history)
