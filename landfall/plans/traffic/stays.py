"""Reports on length of stay, overstay rates and daily visitor counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    least,
    lit,
)

from landfall.functions import records as fields
from landfall.functions.text import normalize_code
from landfall.functions.values import read_integer
from landfall.operators.aggregates import count_by, histogram_percentiles
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.operators.sequences import date_range
from landfall.plans.traffic.daily import YEAR_END, YEAR_START
from landfall.sources.inputs import InputTables

REPORT_DATE = date(2017, 3, 31)


def compute_stay_length_stats(records: DataFrame) -> DataFrame:
    """Compute the exact mean, median, 90th percentile and maximum stay per port and visa type.

    Stays are whole days, so percentiles come from a histogram without sorting each group's records.
    """
    air_arrivals = records.filter(fields.is_air_travel())
    return histogram_percentiles(
        count_by(air_arrivals, fields.port(), fields.visa_type(), fields.stay_days()),
        ["i94port", "visatype"],
        "stay_days",
        {"median_days": 50, "p90_days": 90, "max_days": 100},
        expr("sum(n) AS records"),
        expr("sum(if(stay_days IS NULL, 0, n)) AS stays"),
        expr("sum(stay_days * n) / sum(if(stay_days IS NULL, NULL, n)) AS mean_days"),
    )


def compute_overstay_rates(
    records: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute overstay rates by citizenship and visa type as of ``report_date``.

    An overstay is an expired admission with a late or missing departure. Departing on the last
    permitted day counts as on time. Open-ended admissions are excluded.
    """
    visits = select_with_pushdown_barrier(
        records,
        read_integer("i94cit").alias("country_code"),
        fields.visa_type(),
        fields.arrival_date(),
        fields.admitted_until(),
        fields.departure_date(),
    )
    return (
        visits.filter("admitted_until >= arrival_date")
        .filter(col("admitted_until") < report_date)
        .withColumn("days_late", datediff("departure_date", "admitted_until"))
        .groupBy("country_code", "visatype")
        .agg(
            expr("count(*) AS due"),
            expr("count_if(days_late > 0) AS left_late"),
            expr("count_if(days_late IS NULL) AS no_departure"),
            expr(
                "count_if(days_late > 0 OR days_late IS NULL) / count(*) AS overstay_rate"
            ),
            expr("avg(if(days_late > 0, days_late, NULL)) AS mean_days_late"),
        )
    )


def count_visitors_present_daily(
    records: DataFrame, start_date: date = YEAR_START, end_date: date = YEAR_END
) -> DataFrame:
    """Count the visitors present in each destination on each day of the date range.

    The departure day is excluded. A visit with no departure is ``presumed`` to last until its
    admission expires, or indefinitely if it has no expiry. Counts are a running sum of +1 and -1
    deltas at each visit's start and end, so the cost does not grow with the length of stay.
    """
    visits = select_with_pushdown_barrier(
        records,
        normalize_code("i94addr").alias("destination"),
        fields.arrival_date(),
        fields.departure_date(),
        "dtaddto",
    ).filter("arrival_date IS NOT NULL")
    visit_end = coalesce("departure_date", fields.admitted_until())
    intervals = select_with_pushdown_barrier(
        visits,
        "destination",
        greatest("arrival_date", lit(start_date)).alias("start"),
        least(visit_end, lit(end_date + timedelta(days=1))).alias("stop"),
        isnull("departure_date").cast("int").alias("open"),
    ).filter("start < stop")
    daily_deltas = (
        intervals.selectExpr(
            "destination", "stack(2, start, 1, open, stop, -1, -open) AS (day, v, p)"
        )
        .groupBy("destination", "day")
        .agg(F.sum("v").alias("visitors"), F.sum("p").alias("presumed"))
    )
    destination_window = Window.partitionBy("destination").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "visitors": F.sum("visitors").over(destination_window),
            "presumed": F.sum("presumed").over(destination_window),
            "through": date_sub(lead("day").over(destination_window), 1),
        }
    )
    stay_date = explode(date_range(col("day"), col("through"))).alias("stay_date")
    return running_totals.filter("visitors > 0").select(
        "destination", stay_date, "visitors", "presumed"
    )


def run_stay_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of stay lengths for each port and visa type."""
    return compute_stay_length_stats(InputTables(spark, data_dir).arrival_records)


def run_overstay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and missing departures as of the end of March 2017."""
    return compute_overstay_rates(InputTables(spark, data_dir).arrival_records)


def run_visitors_present_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors in each destination state on each day of 2016."""
    return count_visitors_present_daily(InputTables(spark, data_dir).arrival_records)
