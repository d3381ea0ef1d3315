"""End-to-end tests from raw files to the star schema, with hand-computed expected results.

The traveller and temperature data is synthetic.
"""

from functools import partial
from unittest.mock import Mock

import pytest

from landfall import cli
from landfall.operators.checks import QualityError
from landfall.plans.staging.arrivals import stage_arrivals
from landfall.plans.staging.datasets import get_dataset_path, stage_sources
from landfall.plans.star.dimensions import load_dimensions
from landfall.plans.star.facts import append_facts
from landfall.plans.star.gate import check_warehouse
from landfall.plans.star.refresh import join_facts_to_dimensions, refresh_star
from landfall.plans.star.resumable import (
    RunRecord,
    RunStopped,
    build_star,
    run_resume_star_build,
)
from landfall.plans.star.schema import AIRPORTCODE, FACT, IMMIGRATION
from landfall.sources.folders import Folder
from landfall.sources.raw_files import RawFiles
from tests.comparison import collect_sorted_rows
from tests.plans import collect_stage_metrics
from tests.tables import format_port_label, make_temperature_reading, write_tables

ARRIVALS_CSV = """\
,cicid,i94yr,i94port,i94mode,visatype
0,1.0,2016.0,AAA,1.0,B2
1,2.0,2016.0,BBB,1.0,
2,5000000000.0,2016.0,CCC,1.0,F1
3,4.0,2016.0,AAA,2.0,B1
4,5.0,2016.0,AAA,,B1
5,6.0,2016.0,,1.0,WT
6,7.0,2016.0,XXX,1.0,WT
7,8.0,2016.0,DDD,1.0,B2
8,9.0,2016.0,EEE,1.0,B2
"""

TEMPERATURES_CSV = """\
dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude
2000-02-01,4.001,0.2,Portland,United States,45N,122W
2000-02-01,4.004,0.3,Portland,United States,43N,70W
2001-02-01,1.005,0.2,Portland,United States,45N,122W
2002-02-01,,,Portland,United States,45N,122W
2002-03-02,30.0,0.2,Portland,United States,45N,122W
2000-02-01,19.0,0.2,Portland,Australia,38S,141E
2000-02-01,-0.125,0.2,Washington,United States,39N,77W
2000-02-01,6.5,0.2,Winston-Salem,United States,36N,80W
"""

PORT_LABELS = [
    format_port_label("AAA", "PORTLAND, OR   "),
    format_port_label("BBB", "PORTLAND, ME   "),
    format_port_label("CCC", "WASHINGTON, DC "),
    format_port_label("DDD", "WINSTON-SALEM, NC"),
    "   'EEE' = 'PORTLAND, OR'",
    format_port_label("FFF", "OPEN SEA  "),
    format_port_label("GGG", "NORTH PIER, DOCK 2, TX"),
    format_port_label("XXX", "No PORT Code (XXX)"),
    format_port_label("YYY", "Collapsed (AAA)"),
]

EXPECTED_FACTS = [
    (1, "Portland", "AAA"),
    (2, "Portland", "BBB"),
    (5_000_000_000, "Washington", "CCC"),
]


def write_raw_files(
    spark, raw_dir, arrivals="", temperatures="", labels=()
) -> RawFiles:
    """Write the sample raw files, appending any extra lines provided."""
    raw_files = RawFiles(spark, str(raw_dir))
    (raw_dir / raw_files.arrivals_name).write_text(ARRIVALS_CSV + arrivals)
    (raw_dir / raw_files.temperatures_name).write_text(TEMPERATURES_CSV + temperatures)
    (raw_dir / raw_files.port_labels_name).write_text(
        "\n".join([*PORT_LABELS, *labels])
    )
    return raw_files


def read_stored_facts(warehouse) -> list[tuple]:
    facts = collect_sorted_rows(warehouse.read(FACT))
    assert [row[0] for row in facts] == list(range(1, len(facts) + 1))
    return sorted(row[1:4] for row in facts)


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("sound")
    report_df = stage_sources(write_raw_files(spark, base_dir), f"{base_dir}/staged")
    assert collect_sorted_rows(report_df) == [
        ("codes", "written", 7),
        ("immigration", "written", 7),
        ("temperature", "written", 3),
    ]
    return f"{base_dir}/staged"


def test_staged_arrivals(spark, staged):
    assert collect_sorted_rows(
        spark.read.parquet(get_dataset_path(staged, "immigration"))
    ) == [
        (1, "AAA", "B2"),
        (2, "BBB", ""),
        (6, "", "WT"),
        (7, "XXX", "WT"),
        (8, "DDD", "B2"),
        (9, "EEE", "B2"),
        (5_000_000_000, "CCC", "F1"),
    ]


def test_staged_temperatures(spark, staged):
    assert collect_sorted_rows(
        spark.read.parquet(get_dataset_path(staged, "temperature"))
    ) == [
        ("Portland", 1.01, 2.51, 4.0),
        ("Washington", -0.13, -0.13, -0.13),
        ("Winston-Salem", 6.5, 6.5, 6.5),
    ]


def test_staged_ports(spark, staged):
    assert collect_sorted_rows(
        spark.read.parquet(get_dataset_path(staged, "codes"))
    ) == [
        ("AAA", "Portland", "Oregon"),
        ("BBB", "Portland", "Maine"),
        ("CCC", "Washington", None),
        ("DDD", "Winston-salem", "North Carolina"),
        ("EEE", " Portland", "Oregon"),
        ("FFF", "Open Sea  ", None),
        ("GGG", "North Pier", None),
    ]


@pytest.mark.parametrize(
    ("line", "check"),
    [
        ("9,1.0,2016.0,AAA,2.0,B2", "unique_raw_cicid"),
        ("9,1,2016.0,AAA,1.0,B2", "distinct_rows"),
    ],
)
def test_failed_arrival_check_leaves_dataset_unchanged(spark, tmp_path, line, check):
    path = f"{tmp_path}/immigration"
    spark.range(1).write.parquet(path)
    result = stage_arrivals(
        write_raw_files(spark, tmp_path, arrivals=line).arrivals(), path
    )
    assert [failure.check_name for failure in result.failures] == [check]
    assert result.rows.count() >= 7
    assert collect_sorted_rows(spark.read.parquet(path)) == [(0,)]


def test_refresh_is_idempotent(warehouse, staged):
    first_report = collect_sorted_rows(refresh_star(warehouse, staged, enforce=True))
    assert (
        collect_sorted_rows(refresh_star(warehouse, staged)) == first_report
        and len(first_report) == 8
    )
    assert read_stored_facts(warehouse) == EXPECTED_FACTS


def test_invalid_staged_data_leaves_warehouse_unchanged(
    spark, warehouse, staged, tmp_path
):
    refresh_star(warehouse, staged)
    invalid_files = write_raw_files(
        spark,
        tmp_path,
        arrivals="9,10.0,2016.0,AAA,1.0,B2",
        temperatures="2000-02-01,,,Nowhere,United States,1N,1W",
        labels=[PORT_LABELS[0], format_port_label("ABCD", "PORTLAND, OR")],
    )
    stage_sources(invalid_files, f"{tmp_path}/staged")

    with pytest.raises(
        QualityError, match=r"airportcode failed constraints \(observed 3\)"
    ):
        refresh_star(warehouse, f"{tmp_path}/staged", enforce=True)
    assert (
        read_stored_facts(warehouse) == EXPECTED_FACTS
        and warehouse.read(IMMIGRATION).count() == 7
    )

    assert load_dimensions(warehouse, f"{tmp_path}/staged") == {
        "temperature": 1,
        "airportcode": 3,
    }
    assert (
        warehouse.read(IMMIGRATION).count() == 8
        and warehouse.read(AIRPORTCODE).count() == 7
    )


def test_append_preserves_existing_keys_and_quality_check_detects_duplicates(
    warehouse, staged
):
    refresh_star(warehouse, staged)
    facts_before = collect_sorted_rows(warehouse.read(FACT))
    append_facts(warehouse, f"SELECT code, city, cicid FROM {warehouse.name_of(FACT)}")
    assert collect_sorted_rows(warehouse.read(FACT))[:3] == facts_before
    assert read_stored_facts(warehouse) == sorted(EXPECTED_FACTS * 2)
    with pytest.raises(
        QualityError, match=r"^fact failed unique_cicid \(observed 3\)$"
    ):
        check_warehouse(warehouse, enforce=True)


def test_resumed_build_skips_completed_tasks_and_adds_no_duplicates(
    spark, warehouse, tmp_path
):
    raw_files = write_raw_files(spark, tmp_path)
    staged_dir = f"{tmp_path}/staged"
    checkpoint_dir = Folder(spark, f"{tmp_path}/progress")
    with pytest.raises(RunStopped):
        build_star(
            raw_files,
            staged_dir,
            warehouse,
            RunRecord(checkpoint_dir, stop_during="load_facts"),
        )
    assert read_stored_facts(warehouse) == EXPECTED_FACTS
    dimension_files = warehouse.read(IMMIGRATION).inputFiles()

    # The raw directory does not exist, so rerunning the staging task would fail.
    build_star(
        RawFiles(spark, f"{tmp_path}/gone"),
        staged_dir,
        warehouse,
        RunRecord(checkpoint_dir),
    )
    assert read_stored_facts(warehouse) == EXPECTED_FACTS
    assert warehouse.read(IMMIGRATION).inputFiles() == dimension_files
    assert (2, "Portland", "BBB", "", "Maine", 1.01, 2.51, 4.0) in collect_sorted_rows(
        join_facts_to_dimensions(warehouse).drop("factid")
    )


@pytest.fixture
def build(spark, warehouse, staged, tmp_path):
    """Return a function that starts or resumes a build from staged sources, without retries."""
    checkpoint_dir = Folder(spark, f"{tmp_path}/progress")
    checkpoint_dir.mark("stage_sources.done")
    run_build = partial(
        build_star, RawFiles(spark, f"{tmp_path}/gone"), staged, warehouse
    )
    return lambda **options: run_build(RunRecord(checkpoint_dir, retries=0, **options))


def test_resumed_build_preserves_completed_fact_load(spark, warehouse, build):
    with pytest.raises(RunStopped):
        build(stop_during="load_facts")
    fact_files = warehouse.read(FACT).inputFiles()
    assert (
        sum(stage.outputRecords() for stage in collect_stage_metrics(spark, build)) == 0
    )
    assert (
        warehouse.read(FACT).inputFiles() == fact_files
        and read_stored_facts(warehouse) == EXPECTED_FACTS
    )
    assert collect_sorted_rows(warehouse.read(FACT).select("load_no").distinct()) == [
        (1,)
    ]


@pytest.mark.parametrize("inserted", [0, 2])
def test_resumed_build_replaces_partial_fact_load(
    warehouse, build, monkeypatch, inserted
):
    original_append = warehouse.append

    def append_partially_then_fail(table, df):
        original_append(table, df.limit(inserted))
        raise OSError("storage lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "append", append_partially_then_fail)
        build()
    build()
    assert read_stored_facts(warehouse) == EXPECTED_FACTS


def test_resumed_build_does_not_reuse_unrelated_fact_load(
    warehouse, build, monkeypatch
):
    unrelated_query = "SELECT 99 AS cicid, 'Portland' AS city, 'AAA' AS code"
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            "landfall.plans.star.facts.number_rows", Mock(side_effect=OSError)
        )
        build()
    append_facts(warehouse, unrelated_query)
    with pytest.raises(RunStopped):
        build(stop_during="load_facts")
    assert read_stored_facts(warehouse) == EXPECTED_FACTS

    warehouse.reset(FACT)
    append_facts(warehouse, unrelated_query)
    build()
    assert read_stored_facts(warehouse) == EXPECTED_FACTS


def test_resumed_build_reloads_facts_after_dimension_is_replaced(warehouse, build):
    with pytest.raises(RunStopped):
        build(stop_during="load_facts")
    warehouse.replace(AIRPORTCODE, warehouse.read(AIRPORTCODE).filter("code <> 'AAA'"))
    build()
    assert read_stored_facts(warehouse) == EXPECTED_FACTS[1:]


@pytest.mark.parametrize(
    ("arrivals", "facts"),
    [
        (
            [("1", "AAA"), ("2", None)],
            [(1, 1, "Salem", "AAA", "", None, 4.0, 4.0, 4.0)],
        ),
        ([("1", "AAA"), (None, "AAA")], []),
        ([("1", "AAA"), ("1", "AAA")], []),
        ([("1", "ZZZ")], []),
    ],
)
def test_resumed_build_handles_null_duplicate_and_unmatched_keys(
    spark, tmp_path, arrivals, facts
):
    data_dir = write_tables(
        tmp_path,
        arrival_records=[
            {"row_no": row_no, "cicid": key, "i94port": code, "i94mode": "1"}
            for row_no, (key, code) in enumerate(arrivals)
        ],
        temperature_readings=[make_temperature_reading("2000-02-01", "4", "Salem")] * 2
        + [{}],
        port_labels=[(format_port_label("AAA", "SALEM"),)],
    )
    assert collect_sorted_rows(run_resume_star_build(spark, data_dir)) == facts


@pytest.mark.parametrize(
    ("errors", "attempts", "succeeds"),
    [
        ([OSError()] * 3, 4, True),
        ([OSError()] * 4, 4, False),
        ([QualityError([])], 1, False),
    ],
)
def test_task_is_retried_three_times_except_on_quality_error(
    spark, tmp_path, errors, attempts, succeeds
):
    calls = []

    def flaky_task():
        calls.append(1)
        if len(calls) <= len(errors):
            raise errors[len(calls) - 1]

    checkpoint = RunRecord(Folder(spark, str(tmp_path)), retry_delay_s=0)
    if succeeds:
        checkpoint.once("task", flaky_task)
    else:
        with pytest.raises(type(errors[0])):
            checkpoint.once("task", flaky_task)
    assert len(calls) == attempts and (tmp_path / "task.done").exists() == succeeds


def test_cli_build_append_check_undo_and_load_commands(spark, tmp_path, capsys):
    write_raw_files(spark, tmp_path)
    target_args = ["--database", "from_cli", "--location", f"{tmp_path}/tables"]
    path_args = [
        "--raw",
        str(tmp_path),
        "--staged",
        f"{tmp_path}/s",
        "--progress",
        f"{tmp_path}/p",
    ]
    assert cli.main(["build", *path_args, *target_args]) == 0
    assert cli.main(["append", *target_args, "SELECT * FROM from_cli.fact"]) == 0
    assert (
        cli.main(["check", *target_args, "--tables", "immigration", "temperature"]) == 0
    )
    assert cli.main(["check", *target_args]) == 1
    assert "fact failed repeated_key" in capsys.readouterr().err
    assert (
        cli.main(["undo", *target_args, "2"]) == cli.main(["check", *target_args]) == 0
    )
    codes_path = get_dataset_path(f"{tmp_path}/s", "codes")
    assert cli.main(["load", *target_args, "airportcode", codes_path]) == 0
    assert cli.main(["load", *target_args, "temperature", codes_path]) == 1


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0 and "parse_country_codes" in capsys.readouterr().out
    output_path = f"{tmp_path}/countries"
    assert (
        cli.main(
            ["run", "parse_country_codes", "--data", awkward_dir, "--out", output_path]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (101, "ÍSLAND", 1),
        (102, "A=B, D'OR", 2),
    ]


def test_cli_imports_raw_files_and_streams_facts(spark, staged, tmp_path):
    write_raw_files(spark, tmp_path)
    target_args = ["--database", "streamed", "--location", f"{tmp_path}/tables"]
    assert cli.main(["refresh", "--staged", staged, *target_args]) == 0
    assert (
        cli.main(["import", "--raw", str(tmp_path), "--data", f"{tmp_path}/inputs"])
        == 0
    )
    input_path = f"{tmp_path}/inputs/arrival_records.parquet"
    assert (2, "5000000000.0", None) in collect_sorted_rows(
        spark.read.parquet(input_path).select("row_no", "cicid", "airline")
    )

    path_args = ["--inbox", input_path, "--folder", f"{tmp_path}/job"]
    for _ in range(2):
        assert cli.main(["stream", "FactAppend", *path_args, *target_args]) == 0
    facts_df = spark.read.parquet(f"{tmp_path}/job/fact")
    assert (
        collect_sorted_rows(facts_df.select("cicid", "city", "code")) == EXPECTED_FACTS
    )
