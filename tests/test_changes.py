"""Tests for the persisted output and idempotency of incremental jobs."""

import pytest
from pyspark.sql import functions as F

from landfall.plans.changes.backfill import (
    append_new_arrivals,
    select_keyed_air_arrivals,
    write_partitioned_by_month,
)
from landfall.plans.changes.fact_merge import merge_fact_changes
from landfall.plans.changes.immigration import (
    build_initial_versions,
    upsert_immigration,
)
from landfall.plans.changes.readings import get_readings_dataset, refresh_city_climate
from landfall.plans.quality.quarantine import quarantine_arrivals
from landfall.plans.staging.delivered_files import read_arrival_files
from landfall.plans.staging.temperatures import compute_city_climate
from landfall.plans.star.facts import append_facts
from landfall.plans.star.schema import FACT
from landfall.sources.inputs import ARRIVAL_FIELDS, InputTables
from landfall.sources.versions import VersionedDataset
from tests.comparison import assert_matches_reference, collect_sorted_rows
from tests.tables import make_dataframe, make_temperature_reading


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir) -> InputTables:
    return InputTables(spark, awkward_dir)


def test_upsert_handles_out_of_order_and_replayed_batches(spark, inputs, tmp_path):
    table = VersionedDataset(spark, str(tmp_path))
    table.replace(build_initial_versions(inputs.arrival_records))
    is_recent = F.year("sent_at") == 2017
    for batch_filter in (is_recent, ~is_recent, ~is_recent):
        merged_df = upsert_immigration(table, inputs.arrival_feed.filter(batch_filter))
    assert_matches_reference("upsert_immigration", merged_df, inputs.folder)


def test_merge_preserves_unchanged_fact_keys_and_never_reuses_deleted_keys(
    spark, warehouse
):
    def make_facts(*rows):
        return make_dataframe(spark, "cicid bigint, city string, code string", rows)

    append_facts(
        warehouse, make_facts((1, "A", "AAA"), (2, "A", "AAA"), (3, "B", "BBB"))
    )
    factid_by_cicid = {row.cicid: row.factid for row in warehouse.read(FACT).collect()}
    source_df = make_facts((1, "A", "AAA"), (1, "A", "AAA"), (2, "B", "BBB"))

    assert set(collect_sorted_rows(merge_fact_changes(warehouse, source_df))) == {
        ("delete", factid_by_cicid[2], 2, "A", "AAA"),
        ("delete", factid_by_cicid[3], 3, "B", "BBB"),
        ("insert", 4, 2, "B", "BBB"),
    }
    assert merge_fact_changes(warehouse, source_df).isEmpty()
    assert collect_sorted_rows(warehouse.read(FACT)) == [
        (factid_by_cicid[1], 1, "A", "AAA", 1),
        (4, 2, "B", "BBB", 2),
    ]

    merge_fact_changes(warehouse, make_facts())
    assert (
        merge_fact_changes(warehouse, make_facts((99, "A", "AAA"))).first().factid == 5
    )


def test_backfill_writes_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    def make_arrivals(*rows):
        row_dicts = [
            {"cicid": key, "arrdate": day, "i94mode": "1"} for key, day in rows
        ]
        return make_dataframe(spark, "arrival_feed", row_dicts)

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("months/*/*.parquet")
        }

    january = "20454"
    february = "20485"
    path = f"{tmp_path}/months"
    write_partitioned_by_month(make_arrivals(("1", january), ("2", february)), path)
    before = get_file_mtimes()
    late_df = select_keyed_air_arrivals(
        make_arrivals(("2.0", january), ("3", february)), "sent_at", "delivery_id"
    )

    append_new_arrivals(late_df, path, "first")
    after = get_file_mtimes()
    assert before.items() < after.items()
    assert [file.parent.name for file in after.keys() - before.keys()] == [
        "arrival_month=2016-02"
    ]
    append_new_arrivals(late_df, path, "first")
    assert get_file_mtimes() == after


def test_city_climate_refresh_is_idempotent(spark, inputs, tmp_path):
    readings = get_readings_dataset(spark, f"{tmp_path}/readings")
    climate = VersionedDataset(spark, f"{tmp_path}/climate")
    readings.replace_parts(inputs.temperature_readings)
    climate.replace(compute_city_climate(readings.read()))
    refresh_city_climate(readings, climate, inputs.temperature_feed)
    snapshot = collect_sorted_rows(readings.read()), collect_sorted_rows(climate.read())

    rerun_df = refresh_city_climate(readings, climate, inputs.temperature_feed)
    assert {row.change_type for row in rerun_df.collect()} == {"same"}
    assert (
        collect_sorted_rows(readings.read()),
        collect_sorted_rows(climate.read()),
    ) == snapshot


def test_revised_readings_do_not_rewrite_other_year_partitions(spark, tmp_path):
    readings = get_readings_dataset(spark, f"{tmp_path}/readings")
    climate = VersionedDataset(spark, f"{tmp_path}/climate")
    history = [
        make_temperature_reading(f"{year}-02-01", "1", "A") for year in (2000, 2001)
    ]
    readings.replace_parts(make_dataframe(spark, "temperature_readings", history))
    climate.replace(compute_city_climate(readings.read()))
    original_files = readings.read([2000]).inputFiles()

    feed_df = make_dataframe(
        spark, "temperature_feed", [make_temperature_reading("2001-02-01", "3", "A")]
    )
    assert collect_sorted_rows(refresh_city_climate(readings, climate, feed_df)) == [
        ("A", 1, 2, 3, "changed")
    ]
    assert original_files and readings.read([2000]).inputFiles() == original_files


def test_accepted_keys_are_unique_and_rejected_rows_keep_all_fields(
    spark, inputs, tmp_path
):
    accepted_path = f"{tmp_path}/immigration"
    rejected_df = quarantine_arrivals(
        inputs.arrival_records,
        inputs.arrival_feed,
        accepted_path,
        f"{tmp_path}/quarantine",
    )
    keys = [row.cicid for row in spark.read.parquet(accepted_path).collect()]
    # 999 is the hot key: its message accounts for a third of the feed.
    assert len(keys) == len(set(keys)) and 999 in keys and None not in keys
    assert {*ARRIVAL_FIELDS, "sent_at", "reason"} <= set(rejected_df.columns)


def test_malformed_lines_keep_their_raw_text(spark, inputs, tmp_path):
    read_arrival_files(inputs.arrival_files, f"{tmp_path}/ok", f"{tmp_path}/quarantine")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "file_name", "csv_line"
    )
    assert {("plain.csv", "2,3.0,1.0"), ("broken.csv", "1,2")} <= set(
        collect_sorted_rows(quarantined_df)
    )
