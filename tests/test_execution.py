"""Tests for physical execution: table scans, shuffles and task retries."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from landfall.jobs import all_jobs
from landfall.operators import kernels
from landfall.operators.keys import add_surrogate_key
from landfall.plans.staging.arrivals import clean_arrivals
from landfall.plans.staging.temperatures import compute_city_climate
from landfall.plans.star.facts import (
    join_arrivals_to_cities,
    build_port_city_lookup,
    build_port_and_climate_dimensions,
)
from landfall.plans.traffic.daily import compute_daily_port_traffic
from landfall.plans.traffic.routes import frequent_flights
from landfall.plans.traffic.weather import run_arrival_weather
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import passing_folder, get_shared_folder
from tests.comparison import collect_sorted_rows
from tests.plans import PlanRecorder, get_physical_plan


@pytest.fixture(scope="module")
def inputs(spark, sample_dir) -> InputTables:
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return InputTables(session, sample_dir("sf0.001"))


def get_final_plan(df) -> str:
    """Execute the query and return the final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).split("\n+- == Initial Plan ==")[0]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_city_climate_prunes_columns_and_pushes_down_filters(inputs):
    plan = get_final_plan(compute_city_climate(inputs.temperature_readings))
    assert (
        "struct<dt:string,averagetemperature:string,city:string,country:string>" in plan
    )
    assert (
        "EqualTo(country,United States)" in plan and "StringContains(dt,-02-)" in plan
    )


def test_joins_arrivals_to_ports_and_climates_without_shuffle(inputs):
    cities_df = build_port_city_lookup(*build_port_and_climate_dimensions(inputs))
    plan = get_final_plan(
        join_arrivals_to_cities(clean_arrivals(inputs.arrival_records), cities_df)
    )
    assert "struct<cicid:string,i94port:string,i94mode:string>" in plan
    assert count_shuffles(plan) == 0
    assert (
        count_shuffles(get_final_plan(run_arrival_weather(inputs.spark, inputs.folder)))
        == 0
    )


@pytest.fixture
def plans_of(spark, strained, awkward_dir, monkeypatch):
    """Return a function that captures a job's write, checkpoint and result plans.

    Jobs run on skewed data, by default in a session that prevents automatic broadcast joins.
    """
    recorder = PlanRecorder(spark, monkeypatch)

    def capture_plans(job: str, session=strained) -> list[str]:
        recording_session, plans = recorder.watch(session)
        result_df = all_jobs()[job](recording_session, awkward_dir)
        return [*plans, get_physical_plan(result_df)]

    return capture_plans


def find_table_scans(plans: list[str], table_pattern: str) -> list[str]:
    return re.findall(f"FileScan .*/{table_pattern}.parquet.*", "".join(plans))


def test_arrival_weather_pushes_down_country_filter_and_prunes_uncertainty(plans_of):
    scans = find_table_scans(
        plans_of("arrival_weather"), "temperature_(?:readings|feed)"
    )
    assert scans and all("EqualTo(country,United States)" in scan for scan in scans)
    assert not any(
        "uncertainty" in scan for scan in scans if "temperature_readings" in scan
    )


def test_counts_duplicate_rows_in_one_scan(plans_of):
    assert (
        len(find_table_scans(plans_of("duplicate_row_counts"), "arrival_records")) == 1
    )


@pytest.mark.parametrize(
    ("job", "joins"), [("drop_double_entries", 1), ("quarantine_arrivals", 2)]
)
def test_wide_rows_are_filtered_by_key_before_any_shuffle(plans_of, job, joins):
    plans, downstream_operators = plans_of(job), []
    for plan in plans:
        for wide_scan in re.finditer("FileScan .*occup:", plan):
            downstream_operators += re.findall(
                ".*(?:Join|- Exchange).*", plan[: wide_scan.start()]
            )[-1:]
    assert downstream_operators and all(
        re.search("BroadcastHashJoin.*_word", op) for op in downstream_operators
    )
    assert "".join(plans).count("SortMergeJoin") == joins


def test_facts_and_staged_arrivals_are_written_once(spark, plans_of):
    assert (
        len(find_table_scans(plans := plans_of("build_fact", spark), "arrival_records"))
        == 1
    )
    assert sum("cicid" in plan for plan in plans[:-1]) == 1
    _, write_plan, _ = plans_of("clean_arrivals")
    assert "FileScan csv" in write_plan and count_shuffles(write_plan) == 1


def test_date_gap_filling_and_both_windows_share_one_shuffle(inputs):
    assert (
        count_shuffles(
            get_final_plan(compute_daily_port_traffic(inputs.arrival_records))
        )
        == 2
    )


def test_flight_total_reuses_exchange_from_counts(inputs):
    assert "ReusedExchange" in get_final_plan(frequent_flights(inputs.arrival_records))


def test_surrogate_keys_stay_gapless_after_task_retries(spark):
    @udf("boolean")
    def fail_midway_on_first_attempt(row_id):
        if row_id % 100 == 50 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return True

    keyed_rows = collect_sorted_rows(
        add_surrogate_key(
            spark.range(0, 200, 1, 2).filter(fail_midway_on_first_attempt("id")), "key"
        )
    )
    assert keyed_rows == [(row_id + 1, row_id) for row_id in range(200)]


def test_temporary_folder_is_deleted_on_context_exit(spark):
    with passing_folder(spark) as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
        local_path = Path(folder.removeprefix("file:"))
        assert local_path.exists()
    assert not local_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_contracts_graph_edges_in_chunks():
    edge_batches = (pa.record_batch({"node": [i + 1], "parent": [i]}) for i in range(5))
    assert [batch.to_pydict() for batch in kernels.contract_links(edge_batches, 2)] == [
        {"node": [1, 2], "parent": [0, 0]},
        {"node": [3, 4], "parent": [2, 2]},
        {"node": [5], "parent": [4]},
    ]
