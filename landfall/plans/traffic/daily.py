"""Daily time series per port.

Windows run over daily aggregates, so a port has at most 366 rows a year regardless of its traffic.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, unix_date, weekday, zeroifnull

from landfall.functions.records import arrival_date, is_air_travel, port
from landfall.operators.aggregates import count_by
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.operators.sequences import fill_missing_days
from landfall.sources.inputs import InputTables

YEAR_START = date(2016, 1, 1)
YEAR_END = date(2016, 12, 31)


def count_daily_arrivals(
    records: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count air ``arrivals`` per port and day in the inclusive range, omitting days with none."""
    air_arrivals = select_with_pushdown_barrier(
        records.filter(is_air_travel()), port(), arrival_date()
    )
    arrivals_in_range = air_arrivals.filter(
        col("arrival_date").between(start_date, end_date)
    )
    return count_by(arrivals_in_range, "i94port", "arrival_date", name="arrivals")


def compute_daily_port_traffic(
    records: DataFrame, start_date: date = YEAR_START, end_date: date = YEAR_END
) -> DataFrame:
    """Return arrivals for every port and day, with a 7-day moving average and a running total."""
    daily_counts = count_daily_arrivals(records, start_date, end_date)
    filled_counts = fill_missing_days(
        daily_counts, "i94port", "arrival_date", "arrivals", start_date, end_date
    )
    port_window = Window.partitionBy("i94port").orderBy("arrival_date")
    return filled_counts.withColumns(
        {
            "mean_7d": avg("arrivals").over(port_window.rowsBetween(-6, 0)),
            "year_to_date": F.sum("arrivals").over(port_window),
        }
    )


def detect_port_traffic_spikes(
    records: DataFrame,
    start_date: date = YEAR_START,
    end_date: date = YEAR_END,
    baseline_weeks: int = 4,
    spike_factor: int = 3,
    min_arrivals: int = 5,
) -> DataFrame:
    """Return the days on which a port's arrivals exceed ``spike_factor`` times its baseline.

    The baseline is the mean for the same weekday over the preceding ``baseline_weeks``. Days
    without records count as 0, and the first ``baseline_weeks`` are used only as a baseline.
    """
    baseline_window = (
        Window.partitionBy("i94port", weekday("arrival_date"))
        .orderBy(unix_date("arrival_date"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    return (
        count_daily_arrivals(records, start_date, end_date)
        .withColumn(
            "baseline",
            zeroifnull(F.sum("arrivals").over(baseline_window)) / baseline_weeks,
        )
        .filter(col("arrival_date") >= start_date + timedelta(weeks=baseline_weeks))
        .filter(f"arrivals >= {min_arrivals} AND arrivals > {spike_factor} * baseline")
    )


def run_daily_port_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each port's gap-filled daily time series of air arrivals for 2016."""
    return compute_daily_port_traffic(InputTables(spark, data_dir).arrival_records)


def run_port_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily traffic spikes at each port in 2016."""
    return detect_port_traffic_spikes(InputTables(spark, data_dir).arrival_records)
