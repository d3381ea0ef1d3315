"""Resolve closed ports to their successors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, regexp_extract, when

from landfall.operators.graphs import resolve_successor_chains
from landfall.plans.staging.labels import parse_label_code, parse_port_codes
from landfall.plans.star.facts import count_air_arrivals_by_code
from landfall.sources.inputs import InputTables

_SUCCESSOR_PATTERN = r"Collapsed \(([^)]*+)\)"


def resolve_final_port_codes(port_labels: DataFrame) -> DataFrame:
    """Resolve each closed port's ``code`` to its ``final_code``, with the number of ``hops``."""
    edges = (
        port_labels.filter(col("label_line").rlike(_SUCCESSOR_PATTERN))
        .groupBy(parse_label_code())
        .agg(
            F.min(regexp_extract("label_line", _SUCCESSOR_PATTERN, 1)).alias(
                "successor"
            )
        )
    )
    return resolve_successor_chains(edges).toDF("code", "final_code", "hops")


def resolve_collapsed_ports(records: DataFrame, port_labels: DataFrame) -> DataFrame:
    """Resolve each ``Collapsed (XYZ)`` label to its final successor port, at any depth.

    ``status`` is ``resolved`` if that port is in the port list, ``dangling`` if it is not, and
    ``cycle`` if the labels form a cycle. ``arrivals`` counts air arrivals still using the old code.
    """
    listed_codes = parse_port_codes(port_labels).selectExpr(
        "code AS final_code", "true AS is_listed"
    )
    status = (
        when(isnull("final_code"), "cycle")
        .when(col("is_listed"), "resolved")
        .otherwise("dangling")
    )
    return (
        resolve_final_port_codes(port_labels)
        .join(listed_codes.distinct(), "final_code", "left")
        .join(count_air_arrivals_by_code(records), "code", "left")
        .select(
            "code",
            "final_code",
            col("hops").cast("int"),
            status.alias("status"),
            "arrivals",
        )
        .fillna({"arrivals": 0})
    )


def run_resolve_collapsed_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the successor to which each closed port's arrivals should be attributed."""
    inputs = InputTables(spark, data_dir)
    return resolve_collapsed_ports(inputs.arrival_records, inputs.port_labels)
