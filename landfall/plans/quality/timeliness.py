"""Filing delay metrics, which show how long a month's figures remain provisional."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

from landfall.functions.months import month_label
from landfall.functions.records import arrival_date, filed_date
from landfall.operators.aggregates import count_by, histogram_percentiles
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.sources.inputs import InputTables


def filing_delays(records: DataFrame) -> DataFrame:
    """Compute exact percentiles of the days from arrival to filing, per arrival month.

    ``share_by_month_end`` is the fraction of the month's records available to a load on its last
    day. Records missing either date, or filed before arrival, are excluded.
    """
    # Date pairs have low cardinality, so aggregate before parsing.
    date_pair_counts = select_with_pushdown_barrier(
        count_by(records, "arrdate", "dtadfile"), arrival_date(), filed_date(), "n"
    )
    histogram = (
        date_pair_counts.filter("filed_date >= arrival_date")
        .groupBy(
            month_label("arrival_date").alias("arrival_month"),
            datediff("filed_date", "arrival_date").alias("delay"),
        )
        .agg(
            F.sum("n").alias("n"),
            expr("sum(if(filed_date <= last_day(arrival_date), n, 0)) AS in_month"),
        )
    )
    return histogram_percentiles(
        histogram,
        ["arrival_month"],
        "delay",
        {"median_days": 50, "p90_days": 90, "p99_days": 99, "max_days": 100},
        expr("sum(n) AS records"),
        expr("sum(in_month) / sum(n) AS share_by_month_end"),
    )


def run_filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the filing delays for each arrival month."""
    return filing_delays(InputTables(spark, data_dir).arrival_records)
