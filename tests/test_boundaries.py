"""Boundary tests for business rules, with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from landfall.operators.checks import (
    check_constraints,
    check_foreign_key,
    check_loadable,
)
from landfall.plans.changes.history import arrival_versions
from landfall.plans.climate.gaps import fill_reading_gaps
from landfall.plans.climate.outliers import detect_reading_outliers
from landfall.plans.star.schema import IMMIGRATION
from landfall.plans.traffic.daily import detect_port_traffic_spikes
from landfall.plans.traffic.stays import (
    compute_overstay_rates,
    count_visitors_present_daily,
)
from landfall.plans.traffic.travellers import compute_reentry_intervals
from landfall.streaming.ports import merge_sessions
from tests.comparison import collect_sorted_rows
from tests.tables import to_sas_date, make_dataframe, make_temperature_reading

DAY = date(2016, 6, 1)


def on(day_offset: int) -> str:
    return to_sas_date(DAY + timedelta(day_offset))


def records(spark, *rows):
    numbered_rows = [{"row_no": i, "i94mode": "1"} | row for i, row in enumerate(rows)]
    return make_dataframe(spark, "arrival_records", numbered_rows)


def test_counts_violations_per_constraint(spark):
    rows = [
        (1, "A", "B"),
        (1, "A", "B"),
        (None, "A", None),
        (2, "x" * 10, "x" * 10 + " "),
    ]
    arrivals_df = make_dataframe(spark, IMMIGRATION.ddl, [*rows, (3, "A", "B")])
    assert collect_sorted_rows(
        check_constraints(arrivals_df, IMMIGRATION).drop("table_name")
    ) == [
        ("cicid", "not_null", 1, False),
        ("cicid", "primary_key", 1, False),
        ("cicid", "type", 0, True),
        ("i94port", "max_length", 0, True),
        ("visatype", "max_length", 1, False),
    ]
    assert collect_sorted_rows(
        check_loadable(arrivals_df, IMMIGRATION).drop("table_name")
    ) == [
        ("constraints", 4, False),
        ("not_empty", 5, True),
    ]
    parent_df = make_dataframe(spark, "cicid bigint", [(3,), (3,), (None,)])
    assert (
        check_foreign_key(arrivals_df, "immigration", parent_df, "cicid")
        .first()
        .observed
        == 4
    )


def test_exactly_three_times_baseline_is_not_a_spike(spark):
    counts = {("A", -7): 8, ("A", 0): 6, ("B", -28): 8, ("B", 0): 7, ("C", 0): 4}
    rows = [
        {"i94port": p, "arrdate": on(day)}
        for (p, day), n in counts.items()
        for _ in range(n)
    ]
    spikes = collect_sorted_rows(detect_port_traffic_spikes(records(spark, *rows)))
    assert [spike for spike in spikes if spike[1] == DAY] == [("B", DAY, 7, 2.0)]


def test_departure_on_last_permitted_day_is_not_an_overstay(spark):
    visit = {"arrdate": on(0), "dtaddto": "06112016"}
    rows = [
        visit | {"depdate": departure} for departure in (on(10), on(13), None, on(1))
    ]
    assert collect_sorted_rows(compute_overstay_rates(records(spark, *rows))) == [
        (None, "", 4, 1, 1, 0.5, 3.0)
    ]


def test_daily_visitor_count_excludes_departure_date(spark):
    rows = [{"depdate": on(0)}, {"depdate": on(1)}, {"dtaddto": "06032016"}]
    visits_df = records(
        spark, *({"arrdate": on(0), "i94addr": " or"} | row for row in rows)
    )
    assert collect_sorted_rows(count_visitors_present_daily(visits_df)) == [
        ("OR", DAY, 2, 1),
        ("OR", DAY + timedelta(1), 1, 1),
    ]


def test_lookback_window_excludes_entry_exactly_180_days_earlier(spark):
    rows = [
        {"insnum": "Q1", "arrdate": on(day), "depdate": on(day + 2)}
        for day in (0, 179, 180)
    ]
    intervals_df = compute_reentry_intervals(records(spark, *rows))
    assert collect_sorted_rows(
        intervals_df.select("entry_no", "days_abroad", "entries_180d")
    ) == [
        (2, 177, 2),
        (3, -1, 2),
    ]


def test_delete_closes_version_and_unchanged_record_adds_no_version(spark):
    record = {"cicid": "7", "i94port": "AAA", "i94mode": "1"}
    timestamps = [datetime(2016, 6, day) for day in (1, 2, 3, 4)]
    messages = [
        record
        | {"delivery_id": i, "sent_at": timestamps[i], "change_kind": change_kind}
        for i, change_kind in enumerate("CDDN")
    ]
    history_df = arrival_versions(
        records(spark, record), make_dataframe(spark, "arrival_feed", messages)
    )
    assert collect_sorted_rows(
        history_df.select("version_no", "valid_from", "valid_to")
    ) == [
        (1, None, timestamps[1]),
        (2, timestamps[3], None),
    ]


def test_gap_of_exactly_six_hours_extends_session(spark):
    first = datetime(2016, 6, 1, 23)
    second = first + timedelta(hours=6)
    third = second + timedelta(hours=6, microseconds=1)
    messages_df = make_dataframe(
        spark,
        "i94port string, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, messages bigint",
        [("A", sent_at, sent_at, 1) for sent_at in (third, first, second)],
    )
    assert collect_sorted_rows(merge_sessions(messages_df)) == [
        ("A", first, second, 2),
        ("A", third, third, 1),
    ]


def test_deviation_of_exactly_five_degrees_is_not_an_outlier(spark):
    temperatures = ["10.1", "10.1", "10.1", "15.1", "5.09"]
    rows = [
        make_temperature_reading(f"200{year}-02-01", value, "A")
        for year, value in enumerate(temperatures)
    ]
    outliers_df = detect_reading_outliers(
        make_dataframe(spark, "temperature_readings", rows)
    )
    assert collect_sorted_rows(
        outliers_df.select("temp_c", "median_temp", "spread")
    ) == [(5.09, 10.1, 0.0)]


def test_gap_filling_preserves_seasonality(spark):
    temperatures = {
        "2000-01": 0,
        "2000-02": 20,
        "2000-03": 0,
        "2001-01": 2,
        "2001-03": 6,
    }
    rows = [
        make_temperature_reading(f"{month}-01", str(value), "A")
        for month, value in temperatures.items()
    ]
    filled_df = fill_reading_gaps(make_dataframe(spark, "temperature_readings", rows))
    estimates = dict(filled_df.select("reading_month", "filled_temp").collect())
    assert estimates.pop(date(2001, 2, 1)) == pytest.approx(22)
    assert list(estimates.values()) == [None] * 9
