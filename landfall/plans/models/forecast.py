"""Forecast daily air arrivals per port several weeks ahead."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    median,
    when,
)

from landfall.operators.aggregates import global_sum
from landfall.operators.sequences import date_range
from landfall.plans.traffic.daily import YEAR_START, count_daily_arrivals
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import checkpoint_dataframe

HISTORY_END = date(2016, 11, 30)

# Number of trailing weeks of history used to estimate the national level.
_RECENT_WEEKS = 4

# Smoothing prior: at this many arrivals on a weekday, a port's own seasonality gets 50% weight.
_PRIOR_WEIGHT = 500


def _explode_date_range(start_date: date, end_date: date) -> Column:
    return explode(date_range(lit(start_date), lit(end_date))).alias("arrival_date")


def forecast_port_arrivals(
    records: DataFrame,
    history_start: date = YEAR_START,
    history_end: date = HISTORY_END,
    horizon_days: int = 28,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` arrivals for each port and day in the forecast horizon.

    Most ports have too little traffic to estimate seasonality, so the forecast is top-down. The
    expected count is the recent national median for the weekday times the port's long-run share
    of that weekday. The forecast is the median of a Poisson distribution with that mean, which
    minimizes absolute error.
    """
    forecast_start = history_end + timedelta(days=1)
    forecast_end = history_end + timedelta(days=horizon_days)
    weekday = F.weekday("arrival_date").alias("weekday")
    daily_counts = checkpoint_dataframe(
        count_daily_arrivals(records, history_start, forecast_end)
    )
    history = daily_counts.filter(col("arrival_date") < forecast_start)

    recent_start = max(history_start, forecast_start - timedelta(weeks=_RECENT_WEEKS))
    date_spine = records.sparkSession.range(1).select(
        _explode_date_range(history_start, history_end), lit(0)
    )
    national_daily = (
        history.select("arrival_date", "arrivals")
        .union(date_spine)
        .groupBy("arrival_date")
        .agg(F.sum("arrivals").alias("arrivals"))
    )
    national_by_weekday = national_daily.groupBy(weekday).agg(
        F.sum("arrivals").alias("nation_on_weekday"),
        median(when(col("arrival_date") >= recent_start, col("arrivals"))).alias(
            "level"
        ),
    )
    weekday_totals = (
        expr(f"sum(if(weekday(arrival_date) = {i}, arrivals, 0))") for i in range(7)
    )
    port_stats = history.groupBy("i94port").agg(
        F.sum("arrivals").alias("arrivals"), array(*weekday_totals).alias("by_weekday")
    )
    port_stats = port_stats.withColumn(
        "share", col("arrivals") / global_sum(history, "arrivals")
    )

    expected_total = "share * nation_on_weekday"
    weekday_factor = f"(by_weekday[weekday] + {_PRIOR_WEIGHT}) / ({expected_total} + {_PRIOR_WEIGHT})"
    return (
        port_stats.select(
            "i94port",
            "share",
            "by_weekday",
            _explode_date_range(forecast_start, forecast_end),
        )
        .select("*", weekday)
        # Safe to broadcast: the national aggregates have one row per weekday.
        .join(broadcast(national_by_weekday), "weekday", "left")
        .join(daily_counts, ["i94port", "arrival_date"], "left")
        .selectExpr(
            "i94port",
            "arrival_date",
            "coalesce(arrivals, 0) AS actual",
            f"double(coalesce(floor(level * share * {weekday_factor} + 1 / 3), 0)) AS forecast",
        )
    )


def run_forecast_port_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the first four weeks of December from the preceding eleven months."""
    return forecast_port_arrivals(InputTables(spark, data_dir).arrival_records)
