"""Star schema reports that relate arrivals by city to the city's February climate.

Every report pre-aggregates the records by port. Later steps process only a few rows per port, so
the size of a window over cities is bounded by the number of ports.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    expr,
    floor,
    isnotnull,
    log1p,
    lower,
    when,
    zeroifnull,
)

from landfall.functions.months import UNKNOWN_MONTH
from landfall.functions.records import arrival_month, visa_type
from landfall.functions.states import UNKNOWN_STATE
from landfall.functions.temperatures import to_degrees
from landfall.functions.values import read_integer
from landfall.operators.aggregates import top_per_key, global_sum
from landfall.operators.rows import union_all
from landfall.plans.climate.series import SITE_KEY_COLUMNS, site_months
from landfall.plans.staging.labels import parse_country_codes
from landfall.plans.staging.temperatures import CLIMATE_STATISTICS, is_in_month
from landfall.plans.star.facts import count_facts, build_port_and_climate_dimensions
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import checkpoint_dataframe


def _arrivals() -> Column:
    return F.sum("arrivals").alias("arrivals")


def _mean_temperature() -> Column:
    """Return an aggregate expression for the arrival-weighted mean of non-null ``avg_temp``."""
    return expr("sum(arrivals * avg_temp) / sum(if(avg_temp IS NULL, NULL, arrivals))")


def arrivals_by_city_climate(
    records: DataFrame, ports: DataFrame, climate: DataFrame
) -> DataFrame:
    """Return each city's air arrivals, port count, traffic share and rank, and climate stats."""
    city_counts = (
        count_facts(records, ports, climate)
        .groupBy("city", *CLIMATE_STATISTICS)
        .agg(_arrivals(), count_distinct("code").alias("ports"))
    )
    return city_counts.selectExpr(
        "city",
        "arrivals",
        "ports",
        "arrivals / sum(arrivals) OVER () AS share",
        *CLIMATE_STATISTICS,
        "bigint(rank() OVER (ORDER BY arrivals DESC)) AS traffic_rank",
    )


def visa_mix_by_temperature(
    records: DataFrame, ports: DataFrame, climate: DataFrame, band_degrees: int = 5
) -> DataFrame:
    """Compute each visa type's share of the arrivals in each temperature band.

    A ``lift`` above 1 means that the visa type is more common in the band than overall.
    """
    band_start = (floor(col("avg_temp") / band_degrees) * band_degrees).cast("int")
    band_visa_counts = checkpoint_dataframe(
        count_facts(records, ports, climate.filter("avg_temp IS NOT NULL"), visa_type())
        .groupBy(band_start.alias("band_from"), "visatype")
        .agg(_arrivals())
    )
    band_totals = band_visa_counts.groupBy("band_from").agg(
        F.sum("arrivals").alias("in_band")
    )
    visa_total = F.sum("arrivals").over(Window.partitionBy("visatype"))
    return (
        band_visa_counts.withColumns(
            {
                "with_visa": visa_total,
                "overall": global_sum(band_visa_counts, "arrivals"),
            }
        )
        .join(band_totals, "band_from")
        .selectExpr(
            "band_from",
            "visatype",
            "arrivals",
            "arrivals / in_band AS band_share",
            "(arrivals / in_band) / (with_visa / overall) AS lift",
        )
    )


def state_city_port_rollup(
    records: DataFrame, ports: DataFrame, climate: DataFrame
) -> DataFrame:
    """Roll up arrivals, distinct visa types and mean February temperature.

    Returns one row per port, city and state, plus a grand total.
    """
    facts = count_facts(records, ports, climate, visa_type()).fillna(
        {"statename": UNKNOWN_STATE}
    )
    facts = checkpoint_dataframe(facts)
    measures = (
        zeroifnull(F.sum("arrivals")).alias("arrivals"),
        count_distinct("visatype").alias("visa_types"),
        _mean_temperature().alias("mean_temp"),
    )
    levels = ["statename", "city", "code"]
    subtotals = facts.groupingSets([levels[:3], levels[:2], levels[:1]], *levels).agg(
        *measures
    )
    grain = (
        when(isnotnull("code"), "port")
        .when(isnotnull("city"), "city")
        .when(isnotnull("statename"), "state")
        .otherwise("total")
    )
    # Aggregate the grand total separately, because a rollup of empty input has no total row.
    return union_all([subtotals, facts.agg(*measures)]).select(
        grain.alias("grain"), "*"
    )


def top_cities_per_visa_type(
    records: DataFrame, ports: DataFrame, climate: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` cities of entry per visa type, with their share of its arrivals."""
    share = col("arrivals") / F.sum("arrivals").over(Window.partitionBy("visatype"))
    city_counts = (
        count_facts(records, ports, climate, visa_type())
        .groupBy("visatype", "city", "avg_temp")
        .agg(_arrivals())
        .withColumn("share", share)
    )
    top_cities = top_per_key(
        city_counts, ["visatype"], [desc("arrivals"), "city"], top_n, "place"
    )
    return top_cities.select(
        "visatype", "place", "city", "arrivals", "share", "avg_temp"
    )


def warmth_traffic_correlation(
    records: DataFrame, ports: DataFrame, climate: DataFrame
) -> DataFrame:
    """Compute the monthly correlation and slope of log1p(arrivals) against February temperature.

    Each month's sample includes every city with arrivals in any month. A city with none that month
    has y = 0 and adds nothing to the sums, so it is accounted for without materializing a row.
    """
    city_months = checkpoint_dataframe(
        count_facts(
            records, ports, climate.filter("avg_temp IS NOT NULL"), arrival_month()
        )
        .groupBy("arrival_month", "city", col("avg_temp").alias("x"))
        .agg(_arrivals())
    ).filter(col("arrival_month") != UNKNOWN_MONTH)
    city_temps = city_months.select("city", "x").distinct()
    temp_stats = city_temps.selectExpr(
        "struct(count(*) AS n, avg(x) AS mean, var_pop(x) * count(*) AS spread,"
        " min(x) < max(x) AS varies)"
    )
    monthly_stats = (
        city_months.withColumns({"y": log1p("arrivals"), "xs": temp_stats.scalar()})
        .groupBy("arrival_month", "xs")
        .agg(
            _arrivals(),
            expr("sum((x - xs.mean) * y) AS joint"),
            expr(
                "count(*) * (var_pop(y) + (1 - count(*) / xs.n) * pow(avg(y), 2)) AS y_spread"
            ),
            expr("xs.varies AND (count(*) < xs.n OR min(y) < max(y)) AS both_vary"),
        )
    )
    return monthly_stats.selectExpr(
        "arrival_month",
        "xs.n AS cities",
        "arrivals",
        "if(both_vary, try_divide(joint, sqrt(xs.spread * y_spread)), NULL) AS correlation",
        "if(both_vary, try_divide(joint, xs.spread), NULL) AS slope",
    )


def home_port_temperature_gap(
    records: DataFrame,
    ports: DataFrame,
    climate: DataFrame,
    countries: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Compare February temperatures in each country of residence and its travellers' entry cities.

    The home country's mean weights all sites equally, regardless of how many readings each has.
    """
    residence = read_integer("i94res").alias("country_code")
    arrivals_by_country = (
        count_facts(records, ports, climate.filter("avg_temp IS NOT NULL"), residence)
        .filter("country_code IS NOT NULL")
        .groupBy("country_code")
        .agg(_arrivals(), _mean_temperature().alias("port_temp"))
    )
    home_temps = (
        site_months(readings.filter(is_in_month()))
        .groupBy(*SITE_KEY_COLUMNS)
        .agg(to_degrees(avg("hundredths")).alias("site_temp"))
        .groupBy(lower("country").alias("home"))
        .agg(avg("site_temp").alias("home_temp"))
    )
    return (
        arrivals_by_country.join(countries, "country_code", "left")
        .join(home_temps, lower("country_name") == col("home"), "left")
        .select("country_code", "country_name", "arrivals", "port_temp", "home_temp")
        .withColumn("temp_gap", expr("port_temp - home_temp"))
    )


def run_arrivals_by_city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's air arrivals along with its February climate."""
    inputs = InputTables(spark, data_dir)
    return arrivals_by_city_climate(
        inputs.arrival_records, *build_port_and_climate_dimensions(inputs)
    )


def run_visa_mix_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of visa types by the entry city's temperature band."""
    inputs = InputTables(spark, data_dir)
    return visa_mix_by_temperature(
        inputs.arrival_records, *build_port_and_climate_dimensions(inputs)
    )


def run_state_city_port_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrivals by port, with city and state subtotals and a grand total."""
    inputs = InputTables(spark, data_dir)
    return state_city_port_rollup(
        inputs.arrival_records, *build_port_and_climate_dimensions(inputs)
    )


def run_top_cities_per_visa_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five busiest cities of entry for each visa type."""
    inputs = InputTables(spark, data_dir)
    return top_cities_per_visa_type(
        inputs.arrival_records, *build_port_and_climate_dimensions(inputs)
    )


def run_warmth_traffic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly correlation between city arrivals and February temperature."""
    inputs = InputTables(spark, data_dir)
    return warmth_traffic_correlation(
        inputs.arrival_records, *build_port_and_climate_dimensions(inputs)
    )


def run_home_port_temperature_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare February temperatures in the country of residence and the city of entry."""
    inputs = InputTables(spark, data_dir)
    return home_port_temperature_gap(
        inputs.arrival_records,
        *build_port_and_climate_dimensions(inputs),
        parse_country_codes(inputs.country_labels),
        inputs.temperature_readings,
    )
