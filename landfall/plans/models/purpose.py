"""Classify travel purpose (business, pleasure or study) without using visa fields as features."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from landfall.functions.records import PURPOSES, arrival_date
from landfall.functions.values import read_integer
from landfall.operators.joins import Lookup
from landfall.plans.models.features import TRAINING_END, extract_features
from landfall.sources.inputs import InputTables

# Avoid highly correlated features (e.g. citizenship and residence), which would be double-counted.
FEATURES = ("age", "stay", "weekday", "residence", "port")

# Smoothing prior: a value with this count gets 50% weight; rarer ones shrink toward class priors.
_PRIOR_WEIGHT = 50


def _build_examples(
    records: DataFrame, training_end: date, for_training: bool
) -> DataFrame:
    """Return features and labels for the training rows if ``for_training``, else for the rest."""
    code = read_integer("i94visa")
    label = when(code.isin(*PURPOSES), code).cast("int")
    is_training = (code.isin(*PURPOSES) & (arrival_date() < training_end)).eqNullSafe(
        True
    )
    examples = records.filter(is_training == for_training).withColumn("actual", label)
    return extract_features(examples, FEATURES, "row_no", "actual")


def predict_travel_purpose(
    records: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the probability of each purpose for every record outside the labelled training set.

    Uses naive Bayes: each feature value multiplies a purpose's prior by its lift, the ratio of the
    purpose's frequency among training rows with that value to its overall frequency.
    """
    classes = list(PURPOSES.values())
    counts = Lookup.of(
        _build_examples(records, training_end, for_training=True)
        .unpivot("actual", FEATURES, "feature", "value")
        .groupBy("feature", "value")
        .agg(
            *(
                count_if(col("actual") == code).alias(name)
                for code, name in PURPOSES.items()
            )
        )
    )
    # Any one feature's counts cover all training rows. Add-one smoothing avoids zero priors.
    first_feature_counts = counts.rows.filter(col("feature") == FEATURES[0])
    class_totals = first_feature_counts.agg(
        *(zeroifnull(F.sum(name)) + 1 for name in classes)
    ).first()
    priors = {
        name: total / sum(class_totals) for name, total in zip(classes, class_totals)
    }

    row_total = expr(" + ".join(classes))
    log_lifts = struct(
        *(
            log(
                (col(name) / prior + _PRIOR_WEIGHT) / (row_total + _PRIOR_WEIGHT)
            ).alias(name)
            for name, prior in priors.items()
        )
    )
    examples = _build_examples(records, training_end, for_training=False)
    log_scores = {name: lit(math.log(prior)) for name, prior in priors.items()}
    for feature in FEATURES:
        columns = (col("value").alias(feature), log_lifts.alias(f"from_{feature}"))
        examples = counts.part(col("feature") == feature, *columns).attach(
            examples, [feature], "left"
        )
        for name in classes:
            log_scores[name] += zeroifnull(f"from_{feature}.{name}")

    scores = examples.select(
        "row_no", "actual", *(exp(log_scores[name]).alias(name) for name in classes)
    )
    probabilities = scores.select(
        "row_no", "actual", *((col(c) / row_total).alias(f"p_{c}") for c in classes)
    )
    max_probability = greatest(*(f"p_{name}" for name in classes))
    argmax_codes = (
        when(col(f"p_{name}") == max_probability, code)
        for code, name in PURPOSES.items()
    )
    predicted = coalesce(*argmax_codes).alias("predicted")
    return probabilities.select(
        "row_no", "actual", predicted, *(f"p_{name}" for name in classes)
    )


def run_predict_travel_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January to September and predict the travel purpose of all other records."""
    return predict_travel_purpose(InputTables(spark, data_dir).arrival_records)
