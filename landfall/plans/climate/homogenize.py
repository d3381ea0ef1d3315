"""Detect and correct step changes in a site's series, e.g. from a moved or replaced instrument.

Weather and climate change also affect neighbouring sites, but an instrument change does not, so it
appears as a step in the difference between a site's anomalies and those of its neighbours
(Alexandersson and Moberg, "Homogenization of Swedish Temperature Data", 1997). If the neighbours
are too distant or too few, the reference falls back to the median of all sites.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    median,
    month,
    percentile_approx,
    size,
    sort_array,
    struct,
)

from landfall.functions.months import month_index
from landfall.functions.temperatures import to_degrees
from landfall.operators.aggregates import latest_per_key
from landfall.operators.joins import lookup_join, salted_join
from landfall.operators.kernels import find_steps
from landfall.operators.neighbours import nearest_neighbours
from landfall.plans.climate.geography import positions, site_location_key
from landfall.plans.climate.series import SITE_KEY_COLUMNS, site_months
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import materialize

# With fewer reference sites, a step change at one of them could be attributed to the tested site.
_MIN_REFERENCE_SITES = 3

# Slightly more than half the Earth's circumference.
_MAX_EARTH_DISTANCE_M = 20_100_000

_STEPS_SCHEMA = (
    ", ".join(f"{name} string" for name in SITE_KEY_COLUMNS)
    + ", steps array<struct<at:int,height:double>>"
)


def _collect_anomaly_series(monthly_readings: DataFrame) -> DataFrame:
    """Collect each site's monthly anomalies (at most 6,000) into a sorted ``series`` array."""
    # Use the median, because one reading in the wrong unit would shift a mean by degrees.
    normal = median("hundredths").over(
        Window.partitionBy(*SITE_KEY_COLUMNS, month("reading_month"))
    )
    anomaly = to_degrees(col("hundredths") - normal)
    return (
        monthly_readings.repartition(*SITE_KEY_COLUMNS)
        .select(
            *SITE_KEY_COLUMNS,
            month_index("reading_month").alias("at"),
            anomaly.alias("value"),
        )
        .groupBy(*SITE_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("at", "value"))).alias("series"))
    )


def _with_reference_series(sites: DataFrame, num_neighbours: int) -> DataFrame:
    """Add the longest series from each of the nearest other locations, with no distance limit."""
    keyed_sites = sites.withColumn("place", site_location_key())
    candidates = keyed_sites.selectExpr(
        "place AS neighbour", "series", "size(series) AS months", "country", "city"
    )
    longest_series = latest_per_key(
        candidates, ["neighbour"], ["months", "country", "city"]
    )
    neighbour_series = nearest_neighbours(
        positions(sites), num_neighbours, _MAX_EARTH_DISTANCE_M
    ).join(longest_series, "neighbour")
    reference_series = neighbour_series.groupBy("place").agg(
        collect_list("series").alias("witnesses")
    )
    joined = salted_join(keyed_sites, reference_series, ["place"], "left")
    return joined.selectExpr(
        *SITE_KEY_COLUMNS, "series", "coalesce(witnesses, array()) AS witnesses"
    )


def _compute_median_anomalies(sites: DataFrame) -> dict[int, float]:
    """Collect the cross-site median anomaly for each month with enough sites (at most 6,000)."""
    by_month = sites.selectExpr("inline(series)").groupBy("at")
    medians = by_month.agg(percentile_approx("value", 0.5), count("*").alias("n"))
    return dict(medians.filter(col("n") > _MIN_REFERENCE_SITES).drop("n").collect())


def homogenize_site_series(
    readings: DataFrame,
    num_neighbours: int = 7,
    min_months: int = 24,
    min_score: float = 5.0,
    min_degrees: float = 0.5,
) -> DataFrame:
    """Return each site's series with its step changes flagged and corrected.

    ``jump`` is the step size in degrees, set on the first month at the new level. ``adjustment``
    aligns earlier months with the latest level, so new readings need no correction, and
    ``adjusted_temp`` is the result. ``tested`` is false for sites with too few months overlapping
    other sites.

    A step change requires at least ``min_months`` on both sides, a magnitude of ``min_degrees``,
    and a t-statistic of ``min_score``.
    """
    monthly_readings = materialize(site_months(readings))
    sites = materialize(
        _collect_anomaly_series(monthly_readings).filter(
            size("series") >= 2 * min_months
        )
    )
    detect_steps = partial(
        find_steps,
        common=_compute_median_anomalies(sites),
        min_witnesses=_MIN_REFERENCE_SITES,
        min_length=min_months,
        min_score=min_score,
        min_height=min_degrees,
    )
    steps = _with_reference_series(sites, num_neighbours).mapInArrow(
        detect_steps, _STEPS_SCHEMA
    )

    adjustment_expr = (
        "aggregate(steps, 0D, (total, s) -> total + if(s.at > at, s.height, 0))"
    )
    return (
        lookup_join(
            monthly_readings.withColumn("at", month_index("reading_month")),
            steps,
            SITE_KEY_COLUMNS,
            "left",
        )
        .select(
            *SITE_KEY_COLUMNS,
            "reading_month",
            to_degrees("hundredths").alias("temp_c"),
            isnotnull("steps").alias("tested"),
            expr("round(get(filter(steps, s -> s.at = at), 0).height, 2) AS jump"),
            expr(f"round(coalesce({adjustment_expr}, 0), 2) AS adjustment"),
        )
        .withColumn("adjusted_temp", expr("round(temp_c + adjustment, 2)"))
    )


def run_homogenize_site_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each site's series for step changes that its neighbours do not share."""
    return homogenize_site_series(InputTables(spark, data_dir).temperature_readings)
