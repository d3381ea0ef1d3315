"""Cross-field consistency checks and month-over-month distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, trunc

from landfall.functions import records as fields
from landfall.functions.months import month_label
from landfall.functions.text import null_to_empty
from landfall.functions.values import read_integer
from landfall.operators.aggregates import count_by
from landfall.operators.rows import explode_variants, select_with_pushdown_barrier
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import checkpoint_dataframe

# Violation condition per check. An unparseable field makes it null, which skips the record.
_INCONSISTENCY_CONDITIONS = {
    "departure": "departure_date < arrival_date",
    "filing": "filed_date < arrival_date",
    "admission": "admitted_until < arrival_date",
    "period": "int(i94yr <> year(arrival_date)) + int(i94mon <> month(arrival_date)) > 0",
    "age": "abs(CAST(i94yr AS decimal(20)) - biryear - i94bir) > 1",
    "match_flag": "(matflag <=> 'M') <> (departure_date IS NOT NULL)",
}

DRIFT_COLUMNS = ("i94port", "visatype", "i94res", "i94addr", "airline")


def check_arrival_consistency(records: DataFrame) -> DataFrame:
    """Return the tested count, violation count and first failing row for each port and check."""
    parsed = select_with_pushdown_barrier(
        records,
        "row_no",
        "matflag",
        fields.port(),
        fields.arrival_date(),
        fields.departure_date(),
        fields.filed_date(),
        fields.admitted_until(),
        *(
            read_integer(name).alias(name)
            for name in ("i94yr", "i94mon", "i94bir", "biryear")
        ),
    )
    violation_flags = parsed.selectExpr(
        "row_no",
        "i94port",
        *(f"{rule} AS {name}" for name, rule in _INCONSISTENCY_CONDITIONS.items()),
    )
    return violation_flags.groupBy("i94port").agg(
        explode_variants(
            {
                "check_name": name,
                "tested": count(name),
                "violations": count_if(name),
                "first_row_no": expr(f"min(if({name}, row_no, NULL))"),
            }
            for name in _INCONSISTENCY_CONDITIONS
        )
    )


def monthly_arrival_drift(
    records: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure the month-over-month drift in each column's value distribution.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    A month is reported only if the previous month also has records.
    """
    monthly_records = select_with_pushdown_barrier(
        records, trunc(fields.arrival_date(), "month").alias("month"), *columns
    )
    values = explode_variants(
        {"column_name": name, "value": null_to_empty(name)} for name in columns
    )
    unpivoted = monthly_records.filter("month IS NOT NULL").select("month", values)
    counts = checkpoint_dataframe(count_by(unpivoted, "month", "column_name", "value"))

    # Emit each count twice: for its own month, and as the baseline for the next month.
    stacked_counts = counts.selectExpr(
        "column_name",
        "value",
        "stack(2, month, n, 0L, add_months(month, 1), 0L, n) AS (month, now, before)",
    )
    totals = (
        stacked_counts.filter(col("column_name") == columns[0])
        .groupBy("month")
        .agg(F.sum("now").alias("total_now"), F.sum("before").alias("total_before"))
        .filter("total_now > 0 AND total_before > 0")
    )
    return (
        stacked_counts.groupBy("column_name", "month", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        # Safe to broadcast: at most one row per month, and parseable dates span 6,000 months.
        .join(broadcast(totals), "month")
        .groupBy("column_name", month_label("month").alias("arrival_month"))
        .agg(
            expr("sum(abs(now / total_now - before / total_before)) / 2 AS drift"),
            expr("count_if(before = 0) AS new_values"),
            expr("count_if(now = 0) AS lost_values"),
        )
    )


def run_check_arrival_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records with inconsistent fields for each port."""
    return check_arrival_consistency(InputTables(spark, data_dir).arrival_records)


def run_monthly_arrival_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift in ports, visas, countries, destinations and airlines."""
    return monthly_arrival_drift(InputTables(spark, data_dir).arrival_records)
