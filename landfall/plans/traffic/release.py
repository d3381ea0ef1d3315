"""K-anonymized arrival counts for publication outside the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, substring

from landfall.functions.records import arrival_date, is_air_travel
from landfall.functions.text import null_to_empty
from landfall.functions.values import read_integer
from landfall.operators.aggregates import top_per_key
from landfall.operators.rows import union_all
from landfall.plans.traffic.travellers import link_traveller_records
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import Workspace, create_scratch_folder


def _quasi_identifiers() -> dict[str, Column]:
    """Return the published quasi-identifier columns in suppression order."""
    age = read_integer("i94bir").cast("decimal(20,0)")
    return {
        "age_from": age - pmod(age, lit(10)),
        "gender": col("gender"),
        "citizenship": read_integer("i94cit"),
        "arrival_month": substring(arrival_date().cast("string"), 1, 7),
        "i94port": col("i94port"),
    }


def release_arrival_counts(
    records: DataFrame, path: str, min_travellers: int = 5
) -> DataFrame:
    """Write air arrival counts to ``path`` for groups of at least ``min_travellers`` people.

    Records in smaller groups are regrouped with one more quasi-identifier suppressed, as counted
    by ``hidden``. Those still below the threshold after all are suppressed are dropped. Only the
    first ``min_travellers`` distinct travellers per group enter the size window, since that is
    enough to tell whether the group is released.
    """
    quasi_ids = _quasi_identifiers()
    quasi_id_cols = (
        null_to_empty(column.cast("string")).alias(name)
        for name, column in quasi_ids.items()
    )
    traveller_ids = link_traveller_records(records).selectExpr(
        "row_no", "first_row_no AS traveller"
    )
    remaining = records.filter(is_air_travel()).select(
        "row_no", *quasi_id_cols, lit(1).alias("arrivals")
    )
    remaining = remaining.join(traveller_ids, "row_no")
    arrivals_sum = F.sum("arrivals").alias("arrivals")

    with Workspace(records.sparkSession) as workspace:
        released_dfs = []
        for num_suppressed in range(len(quasi_ids) + 1):
            remaining = remaining.withColumns(
                dict.fromkeys(list(quasi_ids)[:num_suppressed], expr("string(NULL)"))
            )
            members = workspace.store(
                remaining.groupBy(*quasi_ids, "traveller").agg(arrivals_sum)
            )
            groups = members.groupBy(*quasi_ids).agg(
                arrivals_sum, count("*").alias("travellers")
            )
            releasable_groups = groups.filter(col("travellers") >= min_travellers)
            released_dfs.append(
                releasable_groups.select(lit(num_suppressed).alias("hidden"), "*")
            )
            ranked_members = top_per_key(
                members, list(quasi_ids), ["traveller"], min_travellers, "rank"
            )
            members_with_size = ranked_members.withColumn(
                "size", F.max("rank").over(Window.partitionBy(*quasi_ids))
            )
            remaining = members_with_size.filter(col("size") < min_travellers)
        return write_parquet(union_all(released_dfs), path)


def run_release_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish k-anonymized air arrival counts with at least five travellers per group."""
    records = InputTables(spark, data_dir).arrival_records
    return release_arrival_counts(records, f"{create_scratch_folder(spark)}/release")
