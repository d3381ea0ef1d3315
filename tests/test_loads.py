"""Tests for validated table and batch loads, including rollback, recovery and idempotency."""

import pytest

from landfall import cli
from landfall.operators.checks import QualityError
from landfall.plans.changes.ingest import FileIngest
from landfall.plans.changes.rolling import IncrementalStarLoader
from landfall.plans.quality.named_tables import TableRequest, check_named_tables
from landfall.plans.staging.datasets import get_dataset_path
from landfall.plans.star.dimensions import load_dimensions, reload_table
from landfall.plans.star.fact_loads import validate_and_append_facts, undo_fact_load
from landfall.plans.star.facts import build_port_city_lookup
from landfall.plans.star.schema import (
    AIRPORTCODE,
    FACT,
    IMMIGRATION,
    TABLES,
    TEMPERATURE,
)
from landfall.plans.traffic.release import release_arrival_counts
from landfall.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows
from tests.tables import make_dataframe, format_port_label, make_temperature_reading

STRING_ARRIVALS_SCHEMA = "visatype string, cicid string, i94port string"
STRING_FACTS_SCHEMA = "cicid string, city string, code string"


def test_invalid_datasets_are_rejected_while_valid_ones_load(
    spark, warehouse, tmp_path
):
    datasets = {
        "immigration": make_dataframe(
            spark, STRING_ARRIVALS_SCHEMA, [("B2", "abc", "AAA"), ("B2", "2.0", "AAA")]
        ),
        "temperature": make_dataframe(spark, "city string", [("Portland",)]),
        "codes": make_dataframe(spark, AIRPORTCODE.ddl, [("AAA", "Portland", None)]),
    }
    for name, df in datasets.items():
        df.write.parquet(get_dataset_path(str(tmp_path), name))
    assert load_dimensions(warehouse, str(tmp_path)) == {
        "immigration": 1,
        "temperature": 1,
    }
    assert [warehouse.read(table).count() for table in TABLES] == [0, 0, 1, 0]


def test_reload_table_accepts_only_valid_datasets(spark, warehouse, tmp_path):
    def stage_and_reload(table, *keys):
        path = f"{tmp_path}/{table.name} {len(keys)}"
        make_dataframe(
            spark, STRING_ARRIVALS_SCHEMA, [("B2", key, "AAA") for key in keys]
        ).write.parquet(path)
        return reload_table(warehouse, table, path)

    assert stage_and_reload(IMMIGRATION, " 7.9") == ("loaded", 1, 0, 0)
    assert stage_and_reload(IMMIGRATION, "1e3", "x", None, "1", "1.0", "2") == (
        "bad_rows",
        6,
        2,
        3,
    )
    assert stage_and_reload(TEMPERATURE, "1") == ("bad_columns", 1, None, None)
    assert collect_sorted_rows(warehouse.read(IMMIGRATION)) == [(7, "AAA", "B2")]


def test_fact_batch_is_rejected_atomically_and_rolled_back_keys_are_not_reused(
    spark, tmp_path
):
    def append_batch(*rows):
        warehouse = Warehouse(spark, "offered", str(tmp_path))
        validate_and_append_facts(
            warehouse, make_dataframe(spark, STRING_FACTS_SCHEMA, rows), enforce=True
        )
        return warehouse

    append_batch(("1.0", "x" * 50, "AAA"))
    with pytest.raises(
        QualityError, match="fact.cicid failed type.*fact.code failed max_length"
    ):
        append_batch(("2", "A", "AAA"), ("abc", "A", "AAA"), ("3", "A", "AAA "))
    assert collect_sorted_rows(undo_fact_load(append_batch(("4", "A", "AAA")), 2)) == [
        (2, 4, "A", "AAA", 2)
    ]
    spark.sql("DROP DATABASE offered CASCADE")
    facts_df = append_batch(("5", "A", "AAA")).read(FACT)
    assert collect_sorted_rows(facts_df) == [
        (1, 1, "x" * 50, "AAA", 1),
        (3, 5, "A", "AAA", 3),
    ]


def test_quality_checks_report_failures_without_creating_database(
    spark, warehouse, tmp_path, capsys
):
    warehouse.replace(
        AIRPORTCODE, make_dataframe(spark, AIRPORTCODE.ddl, [("A",), ("B",)])
    )
    requests = [
        TableRequest(warehouse.database, "airportcode", [key])
        for key in ("code", "city")
    ]
    with pytest.raises(
        QualityError, match=r"^airportcode failed repeated_key \(observed 1\)$"
    ):
        check_named_tables(spark, requests, enforce=True)

    target_args = ["--database", "mistyped", "--location", f"{tmp_path}/mistyped"]
    assert cli.main(["check", *target_args, "--tables", "fact", "other:a,b"]) == 1
    assert "other failed no_database" in capsys.readouterr().err
    assert (
        not spark.catalog.databaseExists("mistyped")
        and not (tmp_path / "mistyped").exists()
    )


def test_interrupted_ingest_resumes_without_duplicates(spark, warehouse, tmp_path):
    csv_lines = (
        "cicid,i94mode,i94port 1,1,AAA 1.0,1,AAA 2,3,AAA x,1,AAA 3,1,BBB 4,1".split()
    )
    rows = [(line_no, "b.csv", line) for line_no, line in enumerate(csv_lines)] + [
        (9, "a.csv", "cicid")
    ]
    lines_df = make_dataframe(spark, "arrival_files", rows)
    ports_df = make_dataframe(spark, "code string, city string", [("AAA", "Portland")])
    city_lookup = build_port_city_lookup(ports_df, ports_df.select("city"))

    def fail_write(*_):
        raise OSError("power cut")

    ingest = FileIngest(warehouse, city_lookup, str(tmp_path))
    ingest.ledger.write = fail_write
    with pytest.raises(OSError, match="power cut"):
        ingest.take(lines_df)
    ingest = FileIngest(warehouse, city_lookup, str(tmp_path))
    ingest.take(lines_df)

    assert collect_sorted_rows(ingest.ledger.read()) == [
        ("a.csv", *[0] * 6),
        ("b.csv", 1, 1, 1, 1, 2, 1),
    ]
    assert collect_sorted_rows(warehouse.read(IMMIGRATION)) == [
        (1, "AAA", ""),
        (3, "BBB", ""),
    ]
    assert collect_sorted_rows(warehouse.read(FACT)) == [(1, 1, "Portland", "AAA", 1)]
    assert collect_sorted_rows(ingest.quarantine().select("reason", "csv_line")) == [
        ("malformed", "4,1"),
        ("rejected", "x,1,AAA"),
        ("repeated", "1.0,1,AAA"),
    ]


def test_incremental_load_quarantines_invalid_rows_and_is_idempotent(
    spark, warehouse, tmp_path
):
    def make_arrival(cicid, visatype="B2"):
        fields = {
            "cicid": str(cicid),
            "i94mode": "1",
            "i94port": "AAA",
            "visatype": visatype,
        }
        return fields | {"row_no": cicid, "delivery_id": cicid}

    loader = IncrementalStarLoader(warehouse, f"{tmp_path}/rounds")
    loader.start(
        make_dataframe(spark, "arrival_records", [make_arrival(1)]),
        make_dataframe(
            spark,
            "temperature_readings",
            [make_temperature_reading("2000-02-01", "4", "Portland")],
        ),
        make_dataframe(
            spark, "port_labels", [(format_port_label("AAA", "PORTLAND, OR"),)]
        ),
    )
    feeds = (
        make_dataframe(
            spark, "arrival_feed", [make_arrival(1, "far too long"), make_arrival(2)]
        ),
        make_dataframe(
            spark,
            "temperature_feed",
            [make_temperature_reading("2001-02-01", "6", "Portland")],
        ),
        make_dataframe(spark, "port_label_editions", []),
    )
    assert all(check.passed for check in loader.apply_round(1, *feeds).collect())
    files_before = set(tmp_path.rglob("*"))
    loader.apply_round(1, *feeds)

    assert set(tmp_path.rglob("*")) == files_before
    assert collect_sorted_rows(loader.set_aside(IMMIGRATION).read()) == [
        (1, "AAA", "far too long")
    ]
    assert collect_sorted_rows(loader.history.read()) == [
        (1, 1, "Portland", "AAA", 0, 1, "B2", 4.0),
        (2, 2, "Portland", "AAA", 1, None, "B2", 5.0),
    ]


def test_release_counts_distinct_travellers_rather_than_arrivals(spark, tmp_path):
    # Four travellers in their thirties (five arrivals), one with no age, and one not from AAA.
    travellers = [(1, "30"), (1, "30"), (2, "39"), (3, "35"), (4, "31"), (5, None)]
    rows = [
        {"admnum": str(admnum), "i94bir": age, "i94port": "AAA"}
        for admnum, age in travellers
    ]
    rows = [
        row | {"row_no": row_no, "i94mode": "1"}
        for row_no, row in enumerate([*rows, {}])
    ]
    released_df = release_arrival_counts(
        make_dataframe(spark, "arrival_records", rows), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(released_df) == [(1, None, "", "", "", "AAA", 6, 5)]
