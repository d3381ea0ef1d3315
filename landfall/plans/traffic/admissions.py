"""Distinct admission counts, which unlike arrival counts are not additive across groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
)

from landfall.functions import records as fields
from landfall.functions.months import month_label
from landfall.functions.text import map_lookup, normalize_code
from landfall.functions.values import read_integer
from landfall.operators.cubes import cube_counts
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.sources.files import write_parquet
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import create_scratch_folder

UNKNOWN = "unknown"
GENDERS = ("F", "M", "X")

# Inclusive (min, max) ages of each band.
AGE_BANDS = ((0, 17), (18, 29), (30, 44), (45, 64), (65, 120))

# HyperLogLog with 2**14 registers has a standard error of 0.8% and takes at most 16 kB.
_SKETCH_LG_CONFIG_K = 14


def _coalesce_to_unknown(*labels: Column) -> Column:
    return coalesce(*labels, lit(UNKNOWN))


def compute_traveller_demographics(records: DataFrame) -> DataFrame:
    """Build a cube of air arrivals and exact distinct admissions by purpose, gender and age."""
    purposes = {str(code): name for code, name in fields.PURPOSES.items()}
    age_bands = {
        f"{min_age}-{max_age}": (min_age, max_age) for min_age, max_age in AGE_BANDS
    }
    travellers = records.filter(fields.is_air_travel()).select(
        read_integer("i94visa").cast("string").alias("purpose"),
        normalize_code("gender").alias("gender"),
        read_integer("i94bir").alias("age"),
        fields.admission_number(),
    )
    age_band_exprs = (
        when(col("age").between(*bounds), name) for name, bounds in age_bands.items()
    )
    classified = travellers.select(
        _coalesce_to_unknown(map_lookup("purpose", purposes)).alias("purpose"),
        _coalesce_to_unknown(when(col("gender").isin(*GENDERS), col("gender"))).alias(
            "gender"
        ),
        _coalesce_to_unknown(*age_band_exprs).alias("age_band"),
        "admnum",
    )
    dimensions = {
        "purpose": [*purposes.values(), UNKNOWN],
        "gender": [*GENDERS, UNKNOWN],
        "age_band": [*age_bands, UNKNOWN],
    }
    return cube_counts(classified, dimensions, "admnum").toDF(
        *dimensions, "arrivals", "admissions"
    )


def build_admission_sketches(records: DataFrame) -> DataFrame:
    """Compute a record count and a mergeable HLL sketch of admission numbers per port and month."""
    month = trunc(fields.arrival_date(), "month").alias("month")
    return (
        select_with_pushdown_barrier(
            records, fields.port(), month, fields.admission_number()
        )
        .dropna()
        .groupBy("i94port", "month")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("admnum", _SKETCH_LG_CONFIG_K).alias("sketch"),
        )
        .select(
            "i94port", month_label("month").alias("arrival_month"), "records", "sketch"
        )
    )


def approx_distinct_admissions(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct admissions by port and month, port, month and overall."""
    # Indexed by the grouping id, which has a bit set for each column that is rolled up.
    grains = lit(["port_month", "port", "month", "total"])
    return (
        sketches.cube("i94port", "arrival_month")
        .agg(
            grains[grouping_id().cast("int")].alias("grain"),
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("admissions"),
        )
        .select("grain", "i94port", "arrival_month", "records", "admissions")
    )


def run_traveller_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate air travellers by purpose, gender and age band."""
    return compute_traveller_demographics(InputTables(spark, data_dir).arrival_records)


def run_approx_distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per port and month, then estimate every total from the stored sketches."""
    sketches = build_admission_sketches(InputTables(spark, data_dir).arrival_records)
    return approx_distinct_admissions(
        write_parquet(sketches, f"{create_scratch_folder(spark)}/sketches")
    )
