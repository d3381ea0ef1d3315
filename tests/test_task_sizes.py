"""Tests that task count scales with row count while task size stays bounded."""

from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest

from landfall import settings
from landfall.jobs import all_jobs
from landfall.operators import joins, kernels
from landfall.plans.quality.duplicates import (
    duplicate_arrival_keys,
    duplicate_row_counts,
)
from landfall.plans.quality.profiles import profile_columns
from landfall.sources import raw_files
from tests.comparison import assert_matches_reference, collect_sorted_rows
from tests.plans import collect_stage_metrics
from tests.tables import (
    make_dataframe,
    format_port_label,
    make_temperature_reading,
    write_tables,
)


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(settings.ROWS_PER_TASK_CONF, "100")
    return session


def get_max_tasks_per_stage(df) -> int:
    return max(
        stage.numCompleteTasks()
        for stage in collect_stage_metrics(df.sparkSession, df.collect)
    )


def test_duplicates_are_counted_per_chunk():
    batches = [pa.record_batch({"key": [1, 1, None]})] * 3
    chunk_counts = kernels.count_chunk_copies(
        iter(batches), 2 * batches[0].get_total_buffer_size()
    )
    assert [dict(zip(*batch.to_pydict().values())) for batch in chunk_counts] == [
        {1: 4, None: 2},
        {1: 2, None: 1},
    ]


@pytest.mark.parametrize("length", [1000, 2000])
def test_profile_task_count_scales_with_row_count(small_tasks, length):
    df = small_tasks.range(0, length, 1, 2).selectExpr(
        "string(id) a", "if(id < 5, '', NULL) b"
    )
    profile_df = profile_columns(df, ["a", "b"])
    assert get_max_tasks_per_stage(profile_df) == length // 100
    assert collect_sorted_rows(profile_df) == [
        ("a", 0, 0, length, length, len(str(length - 1)), "0", 1),
        ("b", length - 5, 5, 0, 1, 0, "", 5),
    ]


@pytest.fixture
def csv_files_of(small_tasks, tmp_path, monkeypatch):
    """Run a job on 250 arrivals and readings, verify its output, and count CSV files per source."""
    flight = {"i94mode": "1", "i94port": "AAA", "visatype": "B\n2"}
    input_dir = write_tables(
        tmp_path,
        arrival_records=[flight | {"row_no": i, "cicid": str(i)} for i in range(250)],
        temperature_readings=[
            make_temperature_reading(f"{1750 + i}-02-01", "4", "Salem")
            for i in range(250)
        ],
        port_labels=[(format_port_label("AAA", "SALEM, OR"),)],
    )
    file_counts = {}
    original_scan_csv = raw_files.scan_csv

    def scan_and_count_files(spark, path, *options):
        df = original_scan_csv(spark, path, *options)
        file_counts[Path(path).name] = len(df.inputFiles())
        return df

    def run_job(job_name: str) -> dict[str, int]:
        assert_matches_reference(
            job_name, all_jobs()[job_name](small_tasks, input_dir), input_dir
        )
        return file_counts

    monkeypatch.setattr(raw_files, "scan_csv", scan_and_count_files)
    return run_job


def test_clean_arrivals_reads_csv_split_by_row_count(csv_files_of):
    assert csv_files_of("clean_arrivals") == {"arrivals.csv": 3}


def test_duplicate_row_check_task_count_scales_with_row_count(small_tasks):
    df = small_tasks.range(0, 2000, 1, 2).selectExpr(
        "string(least(id, 499)) AS a", "1 AS copies"
    )
    report_df = duplicate_row_counts({"t": df})
    assert get_max_tasks_per_stage(report_df) == 20
    assert collect_sorted_rows(report_df) == [("t", 2000, 500, 1500, 1501, False)]


def test_packing_wide_rows_reduces_shuffle_bytes(spark):
    def measure_shuffle_bytes(action) -> int:
        return sum(
            stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
        )

    column_exprs = (f"string(pmod(hash(id, {i}), 30)) AS c{i}" for i in range(28))
    df = spark.range(0, 20000, 1, 2).selectExpr(*column_exprs)
    packed_bytes = measure_shuffle_bytes(duplicate_row_counts({"t": df}).collect)
    assert packed_bytes < 0.6 * measure_shuffle_bytes(df.distinct().count)

    column_exprs = (
        f"string(pmod(hash(id % 20000, {i}), 30)) AS c{i}" for i in range(28)
    )
    duplicated_df = spark.range(0, 40000, 1, 2).selectExpr(*column_exprs)
    packed_bytes = measure_shuffle_bytes(
        duplicate_row_counts({"t": duplicated_df}).collect
    )
    assert packed_bytes < 0.6 * measure_shuffle_bytes(duplicated_df.distinct().count)


@pytest.mark.parametrize("copies", [1, 2, 4000])
def test_only_duplicate_candidates_are_shuffled_as_full_rows(spark, copies):
    column_exprs = (
        f"md5(concat(greatest(id, {copies - 1}), '-{i}')) AS c{i}" for i in range(8)
    )
    df = spark.range(0, 20000, 1, 2).selectExpr(*column_exprs)
    report_rows = []
    stages = collect_stage_metrics(
        spark,
        lambda: report_rows.extend(
            collect_sorted_rows(duplicate_row_counts({"t": df}))
        ),
    )
    assert report_rows == [
        ("t", 20000, 20001 - copies, copies - 1, copies, copies == 1)
    ]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 20 * 20000
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 20050 - copies
    assert sum(stage.inputRecords() == 20000 for stage in stages) == (
        2 if copies == 1 else 3
    )


@pytest.mark.parametrize("filter_words", [1, joins._FILTER_WORDS])
def test_hash_collisions_are_not_counted_as_duplicates(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    # Spark's hash skips nulls, so the rows of each pair here have the same hash.
    colliding_rows = [("x", None), (None, "x"), ("", None), (None, "")]
    tables = {
        "alike": make_dataframe(spark, "a string, b string", colliding_rows),
        "empty": make_dataframe(spark, "a string", []),
        "many": spark.range(1000).selectExpr("id % 700 AS a"),
        "maps": spark.range(3).selectExpr("map(1, id % 2) AS a"),
        "nulls": make_dataframe(
            spark, "a string, b string", [*colliding_rows, *[(None, None)] * 3]
        ),
        "single": make_dataframe(spark, "a string", [(None,)]),
    }
    assert collect_sorted_rows(duplicate_row_counts(tables)) == [
        ("alike", 4, 4, 0, 1, True),
        ("empty", 0, 0, 0, 0, True),
        ("many", 1000, 700, 300, 2, False),
        ("maps", 3, 2, 1, 2, False),
        ("nulls", 7, 5, 2, 3, False),
        ("single", 1, 1, 0, 1, True),
    ]


def test_delimiter_and_escape_characters_do_not_cause_false_duplicates(spark):
    values = [
        None,
        *("".join(chars) for n in range(4) for chars in product("~|0", repeat=n)),
    ]
    pairs = list(product(values, repeat=2))
    tables = {
        "lists": spark.range(4).selectExpr("array(id % 3) AS a"),
        "texts": make_dataframe(spark, "a string, b string", [*pairs, (None, None)]),
        "twice": make_dataframe(spark, "a string, b string", pairs * 2),
    }
    assert collect_sorted_rows(duplicate_row_counts(tables)) == [
        ("lists", 4, 3, 1, 2, False),
        ("texts", len(pairs) + 1, len(pairs), 1, 2, False),
        ("twice", 2 * len(pairs), len(pairs), len(pairs), 2, False),
    ]


def test_duplicate_key_check_scales_task_count_and_preaggregates_hot_key(small_tasks):
    records_df = small_tasks.range(0, 1998, 1, 2).selectExpr(
        "if(id < 50, string(id), NULL) AS cicid"
    )
    duplicate_keys_df = duplicate_arrival_keys(
        records_df, make_dataframe(small_tasks, "cicid string", [["7.0"], ["x"]])
    )
    stages = collect_stage_metrics(small_tasks, duplicate_keys_df.collect)
    assert max(stage.numCompleteTasks() for stage in stages) == 20
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 120
    assert collect_sorted_rows(duplicate_keys_df) == [
        ("raw", "", 1948, 1948),
        ("typed", "", 1949, 1948),
        ("typed", "7", 2, 1),
    ]
