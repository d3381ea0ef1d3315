"""Test that incremental loads scale with the changed data and keep all tables consistent."""

from datetime import date

import pytest

from landfall.plans.changes.rolling import IncrementalStarLoader
from landfall.plans.star.facts import append_facts
from landfall.plans.star.schema import FACT
from tests.comparison import collect_sorted_rows
from tests.plans import count_shuffled_rows
from tests.tables import make_dataframe, format_port_label, make_temperature_reading

PORTS = {"AAA": "PORTLAND, OR", "BBB": "SALEM, OR"}


def arrival(cicid, port="AAA", visatype="B2"):
    fields = {
        "cicid": str(cicid),
        "i94mode": "1",
        "i94port": port,
        "visatype": visatype,
    }
    return fields | {"row_no": cicid, "delivery_id": cicid}


def initialize_rolling_star(
    warehouse, base_dir, arrivals, extra_readings=()
) -> IncrementalStarLoader:
    spark = warehouse.spark
    loader = IncrementalStarLoader(warehouse, f"{base_dir}/rounds")
    base_readings = [
        make_temperature_reading("2000-02-01", "4", "Portland"),
        make_temperature_reading("2000-02-01", "8", "Salem"),
    ]
    loader.start(
        make_dataframe(spark, "arrival_records", arrivals),
        make_dataframe(
            spark, "temperature_readings", [*base_readings, *extra_readings]
        ),
        make_dataframe(
            spark,
            "port_labels",
            [(format_port_label(*port),) for port in PORTS.items()],
        ),
    )
    return loader


def make_feed_dataframes(spark, arrival_updates=(), temperature_updates=(), ports=()):
    port_label_rows = [(date(2016, 1, 1), format_port_label(*port)) for port in ports]
    return (
        make_dataframe(spark, "arrival_feed", arrival_updates),
        make_dataframe(spark, "temperature_feed", temperature_updates),
        make_dataframe(spark, "port_label_editions", port_label_rows),
    )


def test_unchanged_facts_and_readings_are_not_shuffled(spark, warehouse, tmp_path):
    num_rows = 5000
    arrivals = [
        arrival(1),
        arrival(2, "BBB"),
        arrival(3, "CCC"),
        *map(arrival, range(4, num_rows)),
    ]
    july_readings = [
        make_temperature_reading("2000-07-01", "20", f"Town {i}")
        for i in range(num_rows)
    ]
    loader = initialize_rolling_star(warehouse, tmp_path, arrivals, july_readings)
    feeds = make_feed_dataframes(
        spark,
        [arrival(0), arrival(1, visatype="F1")],
        [make_temperature_reading("2000-02-01", "6", "Portland")],
        (PORTS | {"BBB": "PORTLAND, OR", "CCC": "SALEM, OR"}).items(),
    )
    assert (
        count_shuffled_rows(spark, lambda: loader.apply_round(1, *feeds))
        < 1.5 * num_rows
    )

    assert loader.history.read().count() == num_rows + 1
    assert collect_sorted_rows(
        loader.history.read().filter("cicid < 5").drop("factid")
    ) == [
        (0, "Portland", "AAA", 1, None, "B2", 6.0),
        (1, "Portland", "AAA", 0, None, "F1", 6.0),
        (2, "Portland", "BBB", 1, None, "B2", 6.0),
        (2, "Salem", "BBB", 0, 1, "B2", 8.0),
        (3, "Salem", "CCC", 1, None, "B2", 8.0),
        (4, "Portland", "AAA", 0, None, "B2", 6.0),
    ]


def test_out_of_sync_tables_are_fully_reconciled(
    spark, warehouse, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("power cut")

    loader = initialize_rolling_star(warehouse, tmp_path, [arrival(1, "BBB")])
    feeds = make_feed_dataframes(spark, ports=[("BBB", "PORTLAND, OR")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(loader.history, "replace", fail_write)
        loader.apply_round(1, *feeds)
    append_facts(warehouse, "SELECT 9L AS cicid, 'Salem' AS city, 'ZZZ' AS code")
    loader.apply_round(1, *feeds)

    assert collect_sorted_rows(warehouse.read(FACT).drop("load_no")) == [
        (2, 1, "Portland", "BBB")
    ]
    assert collect_sorted_rows(loader.history.read()) == [
        (1, 1, "Salem", "BBB", 0, 1, "B2", 8.0),
        (2, 1, "Portland", "BBB", 1, None, "B2", 4.0),
    ]
