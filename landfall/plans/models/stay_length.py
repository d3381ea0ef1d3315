"""Predict a visitor's length of stay from features available on arrival."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, log1p

from landfall.functions.records import arrival_date
from landfall.operators.aggregates import count_by, histogram_percentiles
from landfall.operators.joins import Lookup
from landfall.plans.models.features import TRAINING_END, extract_features
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import materialize

# Listed in fitting order, most predictive first.
FEATURES = ("visa", "residence", "mode", "age")

# Smoothing prior: a value with this count has its estimated effect shrunk by half.
_PRIOR_WEIGHT = 20

# The target is log(1 + days), quantized in steps of 1/100, which gives about 1,000 buckets.
_STEPS = 100


def _compute_median_residuals(histogram: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``median`` residual and the row count (``seen``) per key."""
    residuals = histogram.groupBy(*keys, expr("level - fitted AS residual"))
    return histogram_percentiles(
        residuals.agg(F.sum("n").alias("n")),
        keys,
        "residual",
        {"median": 50},
        F.sum("n").alias("seen"),
    )


def _add_feature_effect(df: DataFrame, feature: str, effects: Lookup) -> DataFrame:
    with_effect = effects.attach(df, [feature], "left")
    return with_effect.withColumn("fitted", expr("fitted + coalesce(effect, 0)")).drop(
        "effect"
    )


def predict_stay_length(
    records: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict stay length for arrivals on or after ``training_end``, training on earlier ones.

    The model is the median stay times one factor per feature, each fitted as the median residual
    after the preceding features (Tukey's median polish). Medians minimize absolute error and are
    robust to extreme outliers. They are computed from a histogram of the training rows.
    """
    is_training = arrival_date() < training_end
    train_df = extract_features(
        records.filter(is_training), FEATURES, "stay_days"
    ).dropna()
    log_stay_bucket = floor(_STEPS * log1p("stay_days") + 0.5).alias("level")
    histogram = materialize(count_by(train_df, *FEATURES, log_stay_bucket)).withColumn(
        "fitted", lit(0)
    )

    global_median = lit(_compute_median_residuals(histogram).first()["median"] or 0)
    histogram = histogram.withColumn("fitted", global_median)
    test_df = extract_features(
        records.filter(~is_training), FEATURES, "row_no", "stay_days"
    )
    test_df = test_df.withColumn("fitted", global_median)
    for feature in FEATURES:
        effect_sql = (
            f"bigint(round(median * seen / (seen + {_PRIOR_WEIGHT}))) AS effect"
        )
        effects = Lookup.of(
            _compute_median_residuals(histogram, feature).selectExpr(
                feature, effect_sql
            )
        )
        histogram = _add_feature_effect(histogram, feature, effects)
        test_df = _add_feature_effect(test_df, feature, effects)

    return test_df.selectExpr(
        "row_no",
        "stay_days AS actual_days",
        f"greatest(expm1(fitted / {_STEPS}), 0D) AS predicted_days",
    )


def run_predict_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January to September and predict the stay length of later arrivals."""
    return predict_stay_length(InputTables(spark, data_dir).arrival_records)
