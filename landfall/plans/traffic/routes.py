"""Air route reports: state-to-state flows, airline concentration and frequent flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, lit

from landfall.functions.records import is_air_travel, port
from landfall.functions.states import UNKNOWN_STATE, state_name
from landfall.functions.text import normalize_code
from landfall.functions.values import read_integer
from landfall.operators.aggregates import count_by, most_frequent, global_sum
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.plans.staging.labels import parse_port_codes
from landfall.plans.star.facts import count_air_arrivals_by_code
from landfall.sources.inputs import InputTables


def origin_destination_flows(records: DataFrame, ports: DataFrame) -> DataFrame:
    """Count air arrivals by entry state and destination state, with outflow and inflow shares."""
    port_states = ports.groupBy("code").agg(F.min("statename").alias("statename"))
    unknown_state = lit(UNKNOWN_STATE)
    flows = (
        count_air_arrivals_by_code(records, "i94addr", "i94res")
        .join(port_states, "code", "left")
        .groupBy(
            coalesce("statename", unknown_state).alias("port_state"),
            coalesce(state_name(normalize_code("i94addr")), unknown_state).alias(
                "destination_state"
            ),
        )
        .agg(
            F.sum("arrivals").alias("arrivals"),
            count_distinct(read_integer("i94res")).alias("countries"),
        )
    )
    return flows.selectExpr(
        "*",
        "arrivals / sum(arrivals) OVER (PARTITION BY port_state) AS outflow_share",
        "arrivals / sum(arrivals) OVER (PARTITION BY destination_state) AS inflow_share",
    )


def airline_concentration(records: DataFrame) -> DataFrame:
    """Return each port's top carrier and Herfindahl index (the sum of squared carrier shares)."""
    air_arrivals = select_with_pushdown_barrier(
        records.filter(is_air_travel()),
        port(),
        normalize_code("airline").alias("carrier"),
    )
    return (
        count_by(air_arrivals.filter("carrier <> ''"), "i94port", "carrier")
        .groupBy("i94port")
        .agg(
            expr("sum(n) AS arrivals"),
            expr("count(*) AS carriers"),
            most_frequent("carrier", "n").alias("top_carrier"),
            expr("max(n) / sum(n) AS top_share"),
            expr("sum(pow(n, 2)) / pow(sum(n), 2) AS concentration"),
        )
    )


def frequent_flights(records: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return flights (carrier, number, port) with at least ``1 / share_denominator`` of arrivals.

    The counts are exact. Each task partially aggregates by flight before a single shuffle, which
    is reused to compute the total.
    """
    carrier = normalize_code("airline").alias("carrier")
    flight_key_cols = (carrier, read_integer("fltno").alias("flight_no"), port())
    air_arrivals = select_with_pushdown_barrier(
        records.filter(is_air_travel()), *flight_key_cols
    )
    air_arrivals = air_arrivals.filter("carrier <> '' AND flight_no IS NOT NULL")
    flight_counts = count_by(air_arrivals, *air_arrivals.columns, name="arrivals")
    counts_with_total = flight_counts.withColumn(
        "total", global_sum(flight_counts, "arrivals")
    )
    return counts_with_total.filter(col("arrivals") * share_denominator >= col("total"))


def run_origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report air traveller flows from entry state to destination state."""
    inputs = InputTables(spark, data_dir)
    return origin_destination_flows(
        inputs.arrival_records, parse_port_codes(inputs.port_labels)
    )


def run_airline_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure airline market concentration at each port."""
    return airline_concentration(InputTables(spark, data_dir).arrival_records)


def run_frequent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flights that account for at least 0.1% of air arrivals."""
    return frequent_flights(InputTables(spark, data_dir).arrival_records)
