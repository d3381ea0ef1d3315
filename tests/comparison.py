"""Compare a job's output with the result of its reference SQL."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from landfall.definitions import build_definition_sql
from landfall.sources.inputs import SCHEMAS

# Jobs that may assign surrogate keys in any order.
NONDETERMINISTIC_KEY_JOBS = {
    "append_fact",
    "build_fact",
    "merge_fact_changes",
    "resume_star_build",
    "roll_star_forward",
    "stream_fact_append",
    "undo_fact_load",
}

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def database(data_dir: str):
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect(config={"threads": 1})
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_reference_rows(
    name: str, data_dir: str, query: str = "SELECT * FROM defined"
) -> list[tuple]:
    """Run ``query`` against the named reference SQL, which is exposed as the CTE ``defined``."""
    sql = f"WITH defined AS ({build_definition_sql(name)}) {query}"
    connection = database(data_dir)
    return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts nulls first and compares doubles last, as their rounding may vary."""
    exact_key = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
    return exact_key, [round(v, 6) for v in row if isinstance(v, float)]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance of 1e-9 for doubles."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    count_message = f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}; {count_message}"
    assert len(actual) == len(expected), count_message


def assert_matches_reference(name: str, result: DataFrame, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the job's reference SQL."""
    connection = database(data_dir)
    relation = connection.sql(build_definition_sql(name))
    duckdb_types = (str(t).lower() for t in relation.types)
    expected_dtypes = list(
        zip(relation.columns, (_SPARK_TYPES.get(t, t) for t in duckdb_types))
    )
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"

    actual, expected = [tuple(row) for row in result.collect()], relation.fetchall()
    if name in NONDETERMINISTIC_KEY_JOBS:
        key_index = result.columns.index("factid")
        assert len({row[key_index] for row in actual}) == len(
            actual
        ), "a factid repeats"
        new_keys = [
            {row[key_index] for row in rows if row[0] != "delete"}
            for rows in (actual, expected)
        ]
        assert new_keys[0] == new_keys[1], "the keys have gaps"
        actual, expected = (
            [r[:key_index] + r[key_index + 1 :] for r in rows]
            for rows in (actual, expected)
        )
    assert_same_rows(actual, expected)
