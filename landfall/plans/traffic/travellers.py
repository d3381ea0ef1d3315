"""Traveller-level analysis: re-entry intervals and record linkage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, unix_date

from landfall.functions import records as fields
from landfall.operators.aggregates import count_by
from landfall.operators.graphs import connected_components
from landfall.operators.joins import salted_join
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.operators.sequences import SkewAwareWindow
from landfall.operators.skew import find_hot_keys
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import materialize

RECENT_DAYS = 180


def compute_reentry_intervals(records: DataFrame) -> DataFrame:
    """Compute the days abroad, previous port and recent entry count for each re-entry.

    Only travellers with a file number are included. ``entries_180d`` includes the current entry
    and all others on the same day.
    """
    entry_cols = (
        fields.file_number(),
        fields.arrival_date(),
        fields.port(),
        fields.departure_date(),
    )
    entries = select_with_pushdown_barrier(
        records.filter(col("insnum").startswith("Q")), "row_no", *entry_cols
    )
    entries = materialize(entries.dropna(subset=["insnum", "arrival_date"]))

    lookback_window = (
        Window.partitionBy("insnum")
        .orderBy(unix_date("arrival_date"))
        .rangeBetween(1 - RECENT_DAYS, 0)
    )
    entry_counts = count_by(entries, "insnum", "arrival_date")
    entry_counts = entry_counts.select(
        "insnum", "arrival_date", F.sum("n").over(lookback_window).alias("entries_180d")
    )
    entries_with_counts = salted_join(
        entries, entry_counts, ["insnum", "arrival_date"]
    ).withColumn("one", lit(1))

    traveller_window = SkewAwareWindow(
        "insnum",
        ["arrival_date", "row_no"],
        previous={"previous_port": "i94port", "left_on": "departure_date"},
        running_sum={"entry_no": "one"},
    )
    reentries = traveller_window.over(
        entries_with_counts, find_hot_keys(entries, ["insnum"])
    ).filter("entry_no > 1")
    return reentries.selectExpr(
        "row_no",
        "insnum",
        "arrival_date",
        "entry_no",
        "previous_port",
        "datediff(arrival_date, left_on) AS days_abroad",
        "entries_180d",
    )


def link_traveller_records(records: DataFrame) -> DataFrame:
    """Label each record with its traveller's first row number and record count.

    Records are linked transitively by a shared admission number or file number. Most need no
    graph processing: each is keyed by ``handle`` (its admission number, falling back to its file
    number), and each admission maps to its lowest file number. Connected components runs only on
    the file numbers that share an admission.
    """
    entries = select_with_pushdown_barrier(
        records, "row_no", fields.admission_number(), fields.file_number()
    )
    entries = materialize(
        entries.selectExpr(
            "row_no", "coalesce(string(admnum), insnum) AS handle", "insnum"
        )
    )
    key_stats = materialize(
        entries.filter("handle IS NOT NULL")
        .groupBy("handle")
        .agg(
            F.min("row_no").alias("first_row_no"),
            count("*").alias("records"),
            F.min("insnum").alias("file"),
            expr("min(insnum) < max(insnum) AS joins_files"),
        )
        .filter("records > 1 OR file IS NOT NULL")
    )
    multi_file_keys = key_stats.filter("joins_files").select("handle", "file")
    file_edges = entries.filter("insnum IS NOT NULL").join(multi_file_keys, "handle")
    components = connected_components(file_edges.select("insnum", "file")).toDF(
        "file", "first_file"
    )

    key_components = key_stats.withColumn("file", coalesce("file", "handle")).join(
        components, "file", "left"
    )
    traveller_id = coalesce("first_file", "file").alias("traveller")
    traveller_keys = materialize(
        key_components.select("handle", traveller_id, "first_row_no", "records")
    )
    traveller_stats = traveller_keys.groupBy("traveller").agg(
        F.min("first_row_no").alias("first_row_no"), F.sum("records").alias("records")
    )
    linked_keys = salted_join(
        traveller_keys.select("handle", "traveller"),
        traveller_stats.filter("records > 1"),
        ["traveller"],
    )
    labelled_entries = salted_join(
        entries.drop("insnum"), linked_keys.drop("traveller"), ["handle"], "left"
    )
    return labelled_entries.selectExpr(
        "row_no",
        "coalesce(first_row_no, row_no) AS first_row_no",
        "coalesce(records, 1) AS records",
    )


def run_reentry_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every re-entry by a traveller with a file number."""
    return compute_reentry_intervals(InputTables(spark, data_dir).arrival_records)


def run_link_traveller_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the records in the extract that belong to the same traveller."""
    return link_traveller_records(InputTables(spark, data_dir).arrival_records)
