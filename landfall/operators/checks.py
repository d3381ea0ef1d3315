"""Data-quality checks.

A check returns a report: a DataFrame of ``table_name``, ``check_name``, ``observed`` and
``passed``. Reports are lazy, so several can run in one Spark action and all failures are reported.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    length,
    lit,
    zeroifnull,
)

from landfall.functions.text import ColumnOrName
from landfall.operators.aggregates import count_by, find_duplicate_keys
from landfall.operators.rows import explode_variants, materialize_report, union_all
from landfall.sources.warehouse import TableSpec


class QualityError(ValueError):
    """Data failed one or more checks, which are listed in ``failures``."""

    def __init__(self, failures: Sequence[Row]):
        self.failures = list(failures)
        super().__init__(format_failures(failures))


def format_failures(failed: Iterable[Row]) -> str:
    """Format failed checks as a human-readable message."""

    def format_target(row: Row) -> str:
        return (
            f"{row.table_name}.{row.column_name}"
            if "column_name" in row
            else row.table_name
        )

    return "; ".join(
        f"{format_target(row)} failed {row.check_name} (observed {row.observed})"
        for row in failed
    )


def run_checks(reports: Iterable[DataFrame]) -> DataFrame:
    """Materialize reports in one action, so later table changes do not affect the results."""
    return materialize_report(union_all(reports))


def failures(report: DataFrame) -> list[Row]:
    """Collect the report's failed rows, at most one per check."""
    return report.filter("NOT passed").collect()


def enforce_checks(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityError` if any check failed; otherwise return the report."""
    if failed := failures(report):
        raise QualityError(failed)
    return report


def enforce_no_violations(table: str, violation_counts: Mapping[str, int]) -> None:
    """Raise :class:`QualityError` if any named check has a nonzero violation count."""
    failed = [
        Row(table_name=table, check_name=c, observed=n)
        for c, n in violation_counts.items()
        if n
    ]
    if failed:
        raise QualityError(failed)


def _build_report(
    df: DataFrame, table: str, check: str, observed: Column, pass_condition: str
) -> DataFrame:
    return df.agg(
        lit(table).alias("table_name"),
        lit(check).alias("check_name"),
        observed.alias("observed"),
    ).withColumn("passed", expr(pass_condition))


def check_not_empty(df: DataFrame, table: str) -> DataFrame:
    """Report the row count, and pass if it is nonzero."""
    return _build_report(df, table, "not_empty", count("*"), "observed > 0")


def check_unique_key(
    df: DataFrame, table: str, keys: Sequence[ColumnOrName], check: str = "unique_key"
) -> DataFrame:
    """Report the number of duplicate keys, and pass if there are none."""
    return _build_report(
        find_duplicate_keys(df, keys), table, check, count("*"), "observed = 0"
    )


def check_no_duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Report the number of distinct rows that occur more than once. Nulls compare as equal."""
    return check_unique_key(df, table, df.columns, "distinct_rows")


def check_foreign_key(
    df: DataFrame, table: str, parent: DataFrame, key: str
) -> DataFrame:
    """Report the number of rows whose ``key`` is not in ``parent``. Null keys never match."""
    orphans = count_by(df, key).join(parent.select(key).distinct(), key, "left_anti")
    return _build_report(
        orphans, table, f"known_{key}", zeroifnull(F.sum("n")), "observed = 0"
    )


def check_row_counts_reconcile(
    source: DataFrame, outputs: Sequence[DataFrame], table: str
) -> DataFrame:
    """Report the row count of ``source`` minus the total row count of ``outputs``; pass if 0."""
    signed_rows = [
        source.selectExpr("1 AS rows"),
        *(df.selectExpr("-1 AS rows") for df in outputs),
    ]
    count_diff = zeroifnull(F.sum("rows"))
    return _build_report(
        union_all(signed_rows), table, "rows_add_up", count_diff, "observed = 0"
    )


def build_violation_conditions(
    df: DataFrame, spec: TableSpec
) -> dict[tuple[str, str], Column]:
    """Build row-level violation predicates on the uncast input, keyed by ``(check, column)``.

    ``type`` is violated by a value that cannot be cast to the column's numeric type, and by every
    row if the column is missing.
    """
    typed = spec.typed(df)
    missing = spec.lacking_in(df)
    is_null = {
        name: lit(False) if name in missing else isnull(name) for name in spec.columns
    }
    type_check_cols = [
        name for name in typed if spec.columns[name] != "string" or name in missing
    ]
    return (
        {
            ("type", name): ~is_null[name] & typed[name].isNull()
            for name in type_check_cols
        }
        | {("not_null", name): is_null[name] for name in spec.not_null}
        | {
            ("max_length", name): length(typed[name]) > n
            for name, n in spec.max_lengths.items()
        }
    )


def count_violations(
    df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Return one row of violation counts and its ``(check, column)`` rules, in one scan and shuffle.

    The row has a count per rule, plus ``row_count``, ``mistyped_rows`` and ``faulty_rows`` (rows
    that violate any rule). Rows with type errors are excluded from the primary key check.
    """
    rules = build_violation_conditions(df, spec)
    named_conditions = {
        f"{check}_{column}": cond for (check, column), cond in rules.items()
    }

    def violates_any(conditions: Iterable[Column]) -> Column:
        return greatest(lit(False), lit(False), *conditions)

    is_mistyped = violates_any(
        cond for (check, _), cond in rules.items() if check == "type"
    )
    per_key = df.groupBy(
        spec.typed(df)[spec.key], is_mistyped.alias("is_mistyped")
    ).agg(
        count("*").alias("holders"),
        count_if(violates_any(rules.values())).alias("faulty"),
        *(count_if(cond).alias(name) for name, cond in named_conditions.items()),
    )
    totals = per_key.selectExpr(
        "coalesce(sum(holders), 0) AS row_count",
        "coalesce(sum(if(is_mistyped, holders, 0)), 0) AS mistyped_rows",
        "coalesce(sum(if(holders > 1, holders, faulty)), 0) AS faulty_rows",
        f"count_if(holders > 1 AND NOT is_mistyped) AS primary_key_{spec.key}",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in named_conditions),
    )
    return totals, [*rules, ("primary_key", spec.key)]


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one report row per declared constraint, with its ``column_name``.

    ``primary_key`` counts duplicate keys; ``type``, ``not_null`` and ``max_length`` count rows.
    """
    totals, rules = count_violations(df, spec)
    results = explode_variants(
        {
            "column_name": column,
            "check_name": check,
            "observed": col(f"{check}_{column}"),
        }
        for check, column in rules
    )
    report = totals.select(lit(spec.name).alias("table_name"), results)
    return report.withColumn("passed", expr("observed = 0"))


def check_loadable(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return two report rows: ``not_empty``, and ``constraints`` for rows that violate any rule.

    Every row with a duplicate key counts as a violation.
    """
    totals, _ = count_violations(df, spec)
    row_count = col("row_count")
    invalid_count = col("faulty_rows")
    results = explode_variants(
        [
            {"check_name": "not_empty", "observed": row_count, "passed": row_count > 0},
            {
                "check_name": "constraints",
                "observed": invalid_count,
                "passed": invalid_count == 0,
            },
        ]
    )
    return totals.select(lit(spec.name).alias("table_name"), results)
