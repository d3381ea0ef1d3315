"""Stratified sampling with exact sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, shiftright, xxhash64

from landfall.operators.aggregates import count_by
from landfall.operators.joins import lookup_join

# Row hashes are counted in 2**12 histogram buckets per stratum.
_SLICE_BITS = 12


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's ``n`` rows and add their ``weight``.

    The rows with the lowest hashes of the unique ``id_col`` are selected, so row order and
    partitioning do not matter. To avoid sorting whole strata, a histogram of the hashes identifies
    the buckets that contain sampled rows, and only those are ranked, each independently.
    """
    hashed = df.withColumn("_lot", xxhash64(id_col, lit(seed)))
    hashed = hashed.withColumn("_slice", shiftright("_lot", 64 - _SLICE_BITS))

    bucket_window = Window.partitionBy(stratum_col).orderBy("_slice")
    quotas = (
        count_by(hashed, stratum_col, "_slice")
        .withColumn("size", F.sum("n").over(Window.partitionBy(stratum_col)))
        .withColumn("ahead", F.sum("n").over(bucket_window) - col("n"))
        .withColumn("draws", expr(f"(size + {one_in - 1}) div {one_in}"))
        .filter("ahead < draws")
        .selectExpr(
            stratum_col, "_slice", "draws - ahead AS _quota", "size / draws AS weight"
        )
    )
    rank = row_number().over(
        Window.partitionBy(stratum_col, "_slice").orderBy("_lot", id_col)
    )
    ranked = lookup_join(hashed, quotas, [stratum_col, "_slice"]).withColumn(
        "_place", rank
    )
    return ranked.filter("_place <= _quota").select(*df.columns, "weight")
