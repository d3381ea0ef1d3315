"""Tests for file I/O, versioned datasets and warehouse tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from landfall.plans.star.schema import AIRPORTCODE
from landfall.sources.files import scan_csv, write_csv, write_parquet
from landfall.sources.versions import VersionedDataset
from landfall.sources.warehouse import Warehouse
from landfall.sources.workspace import (
    Workspace,
    create_scratch_folder,
    get_shared_folder,
)
from tests.comparison import collect_sorted_rows
from tests.tables import make_dataframe


def ports(spark, *codes):
    rows = [("Oregon", "Portland", code) for code in codes]
    return make_dataframe(spark, "statename string, city string, code string", rows)


def inject_failure(df):
    return df.repartition(1).filter(raise_error("disk on fire").isNull())


def test_csv_round_trip_preserves_whitespace_quotes_and_line_breaks(spark, tmp_path):
    texts = [
        " x ",
        "\tq",
        '"',
        'a"b,c',
        '\\"',
        "#x",
        "a\nb",
        "a\r\nb",
        "\r",
        "NULL",
        "é😀",
        None,
    ]
    write_csv(
        make_dataframe(spark, "Text string, n int", [(t, 1) for t in texts]),
        f"{tmp_path}/csv",
    )
    actual_df = scan_csv(spark, f"{tmp_path}/csv", multiline=True, line_end="\n")
    assert actual_df.dtypes == [("text", "string"), ("n", "string")]
    assert sorted(repr(row.text) for row in actual_df.collect()) == sorted(
        map(repr, texts)
    )


def test_scan_csv_assigns_default_name_to_unnamed_index_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",City\n0,Portland\n")
    assert scan_csv(spark, str(tmp_path)).first().asDict() == {
        "_c0": "0",
        "city": "Portland",
    }


def test_scan_csv_rejects_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_csv(spark, str(tmp_path)).collect()


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    for months in (["2016-01", "2016-02"], ["2016-02", "unknown"]):
        df = make_dataframe(
            spark, "month string, n int", [(month, 1) for month in months]
        )
        stored_df = write_parquet(df, f"{tmp_path}/by_month", partition_by="month")
    assert collect_sorted_rows(stored_df) == [("2016-02", 1), ("unknown", 1)]
    assert len(list(tmp_path.glob("by_month/month=*"))) == 2


def test_failed_write_preserves_existing_dataset_and_removes_temp_files(
    spark, tmp_path
):
    stored_df = write_parquet(spark.range(2), f"{tmp_path}/rows")
    with pytest.raises(Exception, match="disk on fire"):
        write_parquet(inject_failure(spark.range(9)), f"{tmp_path}/rows")
    assert [path.name for path in tmp_path.iterdir()] == ["rows"]
    assert collect_sorted_rows(
        write_parquet(stored_df.selectExpr("id + 5"), f"{tmp_path}/rows")
    ) == [(5,), (6,)]


def test_workspace_deletes_intermediate_data_and_keeps_result(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with Workspace(spark) as workspace:
        first_df = workspace.store(spark.range(1))
        second_df = workspace.store(spark.range(2).repartition(2))
        workspace.discard(first_df)
        result_df = workspace.result(second_df)
        assert (exists_on_disk(first_df), exists_on_disk(second_df)) == (False, True)
    assert not exists_on_disk(second_df) and collect_sorted_rows(result_df) == [
        (0,),
        (1,),
    ]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", None)
        is None
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    assert create_scratch_folder(spark).startswith(get_shared_folder(spark))
    assert create_scratch_folder(spark) != create_scratch_folder(spark)


def test_version_can_derive_from_previous_and_failed_version_is_never_read(
    spark, tmp_path
):
    dataset = VersionedDataset(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        dataset.read()
    dataset.replace(spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        dataset.replace(inject_failure(spark.range(9)))
    assert (
        collect_sorted_rows(dataset.read()) == [(0,), (1,)]
        and dataset.superseded() == []
    )

    dataset.replace(dataset.read().selectExpr("id + 5 AS id"))
    assert collect_sorted_rows(dataset.read()) == [(5,), (6,)]
    assert Path(dataset.superseded()[0]).name == "v000001"


def test_append_resolves_columns_by_name(spark, warehouse):
    warehouse.append(AIRPORTCODE, ports(spark, "AAA"))
    assert collect_sorted_rows(
        spark.sql(f"SELECT * FROM {warehouse.name_of(AIRPORTCODE)}")
    ) == [("AAA", "Portland", "Oregon")]


def test_append_replace_and_reset(spark, warehouse):
    def read_codes():
        return [code for code, _, _ in collect_sorted_rows(warehouse.read(AIRPORTCODE))]

    warehouse.replace(AIRPORTCODE, ports(spark, "AAA"))
    warehouse.append(AIRPORTCODE, ports(spark, "BBB"))
    assert read_codes() == ["AAA", "BBB"]
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.replace(AIRPORTCODE, inject_failure(ports(spark, "XXX")))
    assert read_codes() == ["AAA", "BBB"]
    warehouse.replace(AIRPORTCODE, ports(spark, "CCC"))
    assert read_codes() == ["CCC"]
    warehouse.reset(AIRPORTCODE)
    assert read_codes() == []


def test_tables_are_recovered_after_catalog_loss(spark, tmp_path):
    Warehouse(spark, "forgetful", str(tmp_path)).replace(
        AIRPORTCODE, ports(spark, "AAA")
    )
    spark.sql("DROP DATABASE forgetful CASCADE")
    assert Warehouse(spark, "forgetful", str(tmp_path)).read(AIRPORTCODE).count() == 1


def test_catalog_is_refreshed_after_external_writes(spark, warehouse):
    warehouse.replace(AIRPORTCODE, ports(spark, "OLD"))
    assert warehouse.read(AIRPORTCODE).count() == 1
    version = warehouse.versions(AIRPORTCODE).publish(ports(spark, "AAA"))
    warehouse.append(AIRPORTCODE, ports(spark, "BBB"))
    assert warehouse.read(AIRPORTCODE).count() == 2
    ports(spark, "CCC").write.parquet(version.path, mode="append")
    assert collect_sorted_rows(warehouse.read(AIRPORTCODE).select("code")) == [
        ("AAA",),
        ("BBB",),
        ("CCC",),
    ]


def test_warehouse_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError):
        Warehouse(spark, "x; DROP TABLE y")
