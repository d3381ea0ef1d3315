"""Categorical feature extraction for arrival records."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr

from landfall.functions import records as fields
from landfall.functions.values import read_integer
from landfall.operators.rows import select_with_pushdown_barrier

# Models are trained on arrivals before this date; the rest are held out for testing.
TRAINING_END = date(2016, 10, 1)

_INTEGER_COLUMNS = (
    "i94yr",
    "i94mon",
    "i94cit",
    "i94res",
    "i94mode",
    "i94bir",
    "i94visa",
    "biryear",
)

# Signed log-scale bucketing, with two buckets per doubling.
_LOG_BUCKET_SQL = "string(int(sign({0})) * floor(2 * log2(abs(double({0})) + 1)))"

# Five-year buckets for plausible ages, and log-scale buckets outside that range.
_AGE_BUCKET_SQL = (
    "if({0} BETWEEN 0 AND 120, string({0} div 5 * 5), 'beyond ' || "
    + _LOG_BUCKET_SQL
    + ")"
)

# SQL expression for each feature, evaluated over the parsed columns.
_FEATURE_EXPRESSIONS = {
    "age": _AGE_BUCKET_SQL.format("i94bir"),
    "age_gap": _LOG_BUCKET_SQL.format("double(i94yr) - biryear - i94bir"),
    "year_gap": _LOG_BUCKET_SQL.format("double(i94yr) - year(arrived)"),
    "citizenship": "i94cit",
    "residence": "i94res",
    "port": "upper(trim(i94port))",
    "destination": "upper(trim(i94addr))",
    "mode": "i94mode",
    "airline": "upper(trim(airline))",
    "purpose": "i94visa",
    "visa": "upper(trim(visatype))",
    "weekday": "weekday(arrived)",
    "arrival_month": "month(arrived)",
    "stated_month": "i94mon",
    "stay": _LOG_BUCKET_SQL.format("datediff(departed, arrived)"),
    "permitted_stay": f"if(dtaddto = 'D/S', 'open', {_LOG_BUCKET_SQL.format('permitted_days')})",
}


def extract_features(
    records: DataFrame, features: Iterable[str], *passthrough_cols: str
) -> DataFrame:
    """Extract the named features as string columns, using ``''`` for missing values.

    ``passthrough_cols`` may include columns of ``records`` and the derived ``stay_days``.
    """
    parsed = records.withColumns(
        {name: read_integer(name) for name in _INTEGER_COLUMNS}
        | {"arrived": fields.arrival_date(), "departed": fields.departure_date()}
        | {"stay_days": fields.stay_days()}
    ).withColumn("permitted_days", datediff(fields.admitted_until(), "arrived"))
    feature_cols = (
        expr(f"coalesce(string({_FEATURE_EXPRESSIONS[name]}), '')").alias(name)
        for name in features
    )
    return select_with_pushdown_barrier(parsed, *passthrough_cols, *feature_cols)
