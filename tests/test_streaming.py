"""Tests for streaming job crash recovery and correctness after each micro-batch."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from landfall.plans.star.facts import (
    build_port_city_lookup,
    build_port_and_climate_dimensions,
)
from landfall.sources.inputs import SCHEMAS, InputTables
from landfall.streaming.arrivals import CleanArrivalsJob, CurrentArrivalsJob
from landfall.streaming.departures import MatchDeparturesJob
from landfall.streaming.job import read_landing_stream
from landfall.streaming.quality import FeedQualityJob
from landfall.streaming.replay import replay
from landfall.streaming.sinks import IncrementalAggregateTable
from landfall.streaming.star import CityClimateJob, FactAppend
from tests.comparison import collect_sorted_rows
from tests.tables import make_dataframe, make_temperature_reading

JOBS = {
    "stream_clean_arrivals": lambda inputs, job_dir: CleanArrivalsJob(
        inputs.spark, job_dir
    ),
    "stream_current_arrivals": lambda inputs, job_dir: CurrentArrivalsJob(
        inputs.spark, job_dir
    ),
    "stream_feed_quality": lambda inputs, job_dir: FeedQualityJob(
        inputs.spark, job_dir
    ),
    "stream_match_departures": lambda inputs, job_dir: MatchDeparturesJob(
        inputs.spark, job_dir
    ),
    "stream_fact_append": lambda inputs, job_dir: FactAppend(
        inputs.spark,
        job_dir,
        build_port_city_lookup(*build_port_and_climate_dimensions(inputs)),
    ),
}


def test_replay_produces_three_batches(spark, awkward_dir, tmp_path):
    job = CleanArrivalsJob(spark, str(tmp_path))
    replay(job, InputTables(spark, awkward_dir))
    assert job.messages.batches() == [0, 1, 2]
    assert not any(job.messages.read([batch_id]).isEmpty() for batch_id in range(3))


def test_running_job_updates_table_after_each_batch(spark, tmp_path):
    job = CityClimateJob(spark, f"{tmp_path}/job")
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    query = job.start(
        read_landing_stream(spark, str(landing_dir), SCHEMAS[job.source]),
        every="100 milliseconds",
    )

    def ingest_and_collect(*temperatures):
        readings_df = make_dataframe(
            spark,
            job.source,
            [
                make_temperature_reading("2000-02-01", temperature, "A")
                for temperature in temperatures
            ],
        )
        readings_df.coalesce(1).write.parquet(str(landing_dir), mode="append")
        query.processAllAvailable()
        return collect_sorted_rows(job.read())

    try:
        assert ingest_and_collect("1.001") == [("A", 1, 1.0, 1.0, 1.0)]
        assert ingest_and_collect("1.004", "2.01") == [("A", 2, 1.0, 1.51, 2.01)]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_incremental_aggregate_rewrites_only_affected_partitions(spark, tmp_path):
    def open_table():
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("n").alias("n"))

        return IncrementalAggregateTable(
            spark, str(tmp_path), "key int, n bigint", "key div 10", sum_by_key
        )

    def add_batch(batch_id, *keys):
        table.add(
            make_dataframe(spark, "key int, n bigint", [(key, 1) for key in keys]),
            batch_id,
        )
        return collect_sorted_rows(spark.read.parquet(*table.read().inputFiles()))

    def list_partition_dirs():
        return sorted(
            str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/part=*")
        )

    table = open_table()
    assert table.read().isEmpty() and table.superseded() == []
    assert add_batch(0, 1, 1, 11) == add_batch(0, 1, 1, 11) == [(1, 2), (11, 1)]
    unaffected_files = table.read([1]).inputFiles()
    assert add_batch(1, 1, 2) == add_batch(2) == [(1, 3), (2, 1), (11, 1)]
    assert table.read([1]).inputFiles() == unaffected_files
    assert list_partition_dirs() == ["v000001/part=1", "v000002/part=0"]

    # After a restart, superseded partitions from the previous run are listed but not deleted.
    table = open_table()
    assert add_batch(3, 11) == [(1, 3), (2, 1), (11, 2)]
    table.remove_superseded()
    assert table.superseded() == [f"{tmp_path}/v000001/part=1"]


def test_departure_matching_prunes_event_log_partitions(spark, tmp_path):
    job = MatchDeparturesJob(spark, str(tmp_path))
    departure_date = date(2016, 6, 9)
    schema = (
        "delivery_id bigint, sent_at timestamp_ntz, cicid bigint, departure_date date"
    )

    def store_batch(batch_id, *events):
        rows = [
            (delivery_id, datetime(2016, *sent_month_day), 7, departure)
            for delivery_id, sent_month_day, departure in events
        ]
        job.store(make_dataframe(spark, schema, rows), batch_id)
        return collect_sorted_rows(
            job.pairs.read([batch_id]).select("arrival_id", "report_id")
        )

    assert store_batch(
        0, (1, (1, 1), None), (2, (6, 1), None), (3, (6, 2), departure_date)
    ) == [(2, 3)]
    # Corrupt a file in the January partition so that reading it again would fail.
    min(tmp_path.glob("events/period=*/batch=0/*.parquet")).write_bytes(b"unreadable")
    assert store_batch(1, (4, (5, 3), None), (5, (7, 1), departure_date)) == [
        (2, 5),
        (4, 3),
    ]
