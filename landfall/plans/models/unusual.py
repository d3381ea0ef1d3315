"""Anomaly scoring for records with inconsistent field combinations or numeric outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, log2

from landfall.operators.aggregates import count_by
from landfall.operators.joins import Lookup
from landfall.operators.rows import explode_variants
from landfall.plans.models.features import extract_features
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import checkpoint_dataframe, materialize

# Pairs of features that are usually strongly correlated.
RELATED_FEATURE_PAIRS = (
    ("visa", "purpose"),
    ("visa", "permitted_stay"),
    ("visa", "stay"),
    ("purpose", "age"),
    ("mode", "age_gap"),
    ("mode", "year_gap"),
    ("arrival_month", "stated_month"),
    ("citizenship", "residence"),
    ("port", "destination"),
    ("mode", "airline"),
)

# Bucketed numeric features (a few hundred buckets at most) whose extreme values are anomalous.
# Age is excluded: an extreme age is acceptable if it is consistent with the birth year.
NUMERIC_FEATURES = ("permitted_stay", "stay", "age_gap", "year_gap")

# Tail score offset: with several numeric features, one is expected to fall in an outer quartile.
_EXPECTED_BITS = 2


def _score_rare_combinations(features_df: DataFrame) -> DataFrame:
    """Score, in bits, value pairs that are rarer than expected by chance or in a numeric tail."""
    pairs = features_df.select(
        explode_variants(
            {"pair": i, "a": col(a), "b": col(b)}
            for i, (a, b) in enumerate(RELATED_FEATURE_PAIRS)
        )
    )
    joint_counts = checkpoint_dataframe(
        count_by(pairs.filter("a <> '' AND b <> ''"), "pair", "a", "b")
    )

    def compute_marginal(name: str, *keys: str) -> DataFrame:
        return joint_counts.groupBy("pair", *keys).agg(F.sum("n").alias(name))

    with_marginals = (
        joint_counts.join(compute_marginal("with_a", "a"), ["pair", "a"])
        .join(compute_marginal("with_b", "b"), ["pair", "b"])
        .join(compute_marginal("overall"), "pair")
    )
    mismatch_scores = with_marginals.selectExpr(
        "pair", "a", "b", "log2(with_a / overall * with_b / n) AS bits"
    )

    numeric_pair_ids = [
        i for i, (_, b) in enumerate(RELATED_FEATURE_PAIRS) if b in NUMERIC_FEATURES
    ]
    numeric_pairs = with_marginals.filter(col("pair").isin(numeric_pair_ids))
    cumulative_count = F.sum("n").over(
        Window.partitionBy("pair", "a").orderBy(col("b").try_cast("int"))
    )
    tail_count = least(cumulative_count, col("with_a") - cumulative_count + col("n"))
    # Replace the record's own count with its bucket's overall relative frequency.
    tail_probability = (tail_count - 1 + expr("with_b / overall")) / col("with_a")
    tail_scores = numeric_pairs.select(
        "pair", "a", "b", -log2(tail_probability) - _EXPECTED_BITS
    )
    positive_scores = mismatch_scores.union(tail_scores).filter("bits > 0")
    return positive_scores.groupBy("pair", "a", "b").agg(F.max("bits").alias("bits"))


def score_unusual_records(records: DataFrame, threshold_bits: float = 6.0) -> DataFrame:
    """Compute an anomaly score for each record from its feature value combinations.

    For each pair in ``RELATED_FEATURE_PAIRS``, the observed count of the record's two values is
    compared with the count expected under independence (negated pointwise mutual information).
    A combination half as frequent as expected scores one bit; missing values score zero. A code
    that is merely rare also has a low expected count and scores zero, which separates data entry
    errors from uncommon but valid records.

    Numeric typos do produce rare values, so ``NUMERIC_FEATURES`` are also scored by their one-sided
    tail probability among comparable records. No value is excluded as out of range.

    ``score`` is the sum over all pairs. ``worst_pair``, ``worst_values`` and ``worst_score``
    describe the highest-scoring pair, and ``is_unusual`` is true if it reaches ``threshold_bits``.
    """
    feature_names = list(
        dict.fromkeys(name for pair in RELATED_FEATURE_PAIRS for name in pair)
    )
    features_df = materialize(extract_features(records, feature_names, "row_no"))
    pair_scores = Lookup.of(_score_rare_combinations(features_df))

    score_structs = []
    for i, (a, b) in enumerate(RELATED_FEATURE_PAIRS):
        columns = (col("a").alias(a), col("b").alias(b), col("bits").alias(f"bits_{i}"))
        features_df = pair_scores.part(col("pair") == i, *columns).attach(
            features_df, [a, b], "left"
        )
        struct_sql = f"struct(bits_{i} AS bits, '{a}, {b}' AS pair, concat({a}, ', ', {b}) AS found)"
        score_structs.append(expr(f"if(bits_{i} IS NULL, NULL, {struct_sql})"))

    score_sql = " + ".join(
        f"coalesce(bits_{i}, 0)" for i in range(len(RELATED_FEATURE_PAIRS))
    )
    return features_df.withColumn("worst", greatest(*score_structs)).selectExpr(
        "row_no",
        f"{score_sql} AS score",
        "worst.pair AS worst_pair",
        "worst.found AS worst_values",
        "coalesce(worst.bits, 0) AS worst_score",
        f"coalesce(worst.bits, 0) >= {threshold_bits} AS is_unusual",
    )


def run_score_unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the arrival records for data entry errors that rule-based validation misses."""
    return score_unusual_records(InputTables(spark, data_dir).arrival_records)
