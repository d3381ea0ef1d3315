"""Tests that reports match hand-calculated results on a small, fully synthetic dataset."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from landfall.jobs import all_jobs
from landfall.plans.climate.outliers import compute_screened_city_climate
from landfall.plans.climate.trends import run_site_warming_trend
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.tables import (
    to_sas_date,
    make_dataframe,
    format_port_label,
    make_temperature_reading,
    write_tables,
)

JAN_1, JAN_31, FEB_1, MAR_1 = (
    date(2016, *month_day) for month_day in [(1, 1), (1, 31), (2, 1), (3, 1)]
)
JAN = to_sas_date(JAN_31)
FEB = to_sas_date(FEB_1)
US = "United States"

FIELDS = (
    "cicid i94port i94mode arrdate visatype i94res i94addr airline fltno admnum".split()
)
RECORDS = [
    ("1", "AAA", "1", JAN, "B2", "101", " fl", "aa", "007", "5"),
    ("1.0", "BBB", "1.0", JAN, "B2", "101", "FL", "AA ", "7", "0.0"),
    ("3", "CCC", "1", FEB, "B2", "101.0", None, "BB", "x", "0.0"),
    ("4", "CCC", "1", FEB, None, "999", "TX", "AA", "7", "0.0"),
    (None, "DDD", "1", FEB, None, "101"),
    ("6", "EEE", "1", FEB, "B2"),
    ("7", "XXX", "1", None, "B2"),
    ("x", None, "1", "oops", "B2"),
    ("9", " aaa", "2", JAN.removesuffix(".0"), "B2", None, None, None, None, "5.0"),
]
# Boundary cases: the first record narrowly passes every consistency check; the fourth narrowly fails each.
DATES = {
    "depdate": JAN,
    "dtadfile": "20160131",
    "i94yr": "2016",
    "i94mon": "1",
    "biryear": "1980",
}
DETAILS = {
    0: DATES | {"i94bir": "35", "dtaddto": "D/S", "matflag": "M"},
    1: {"dtadfile": "20160203"},
    3: DATES | {"i94bir": "34", "dtaddto": "01312016"},
}

ON_TIME = datetime(2016, 2, 3, 23, 59)
LATE = datetime(2016, 2, 4)
MESSAGES = [
    *[(1, ON_TIME, "N", "3", "AAA", "1", JAN)] * 2,
    (2, LATE, "N", "20", "AAA", "1", JAN),
    (3, LATE, "N", "21", None, "1", FEB),
    (4, LATE, "C", "22", "AAA", "1", JAN),
]

READINGS = [
    ("2000-02-01", "4.995", "Warm", "0N"),
    ("2000-02-01", "5.0", "Warm", "0N"),
    ("2000-02-01", "-1.01", "Cold", "60N"),
    ("2001-02-01", "1.0", "Cold", "60N"),
    ("2000-02-01", None, "Blank"),
    ("2001-02-01", "NULL", "Blank"),
    ("2000-02-01", "-9", "St Paul", "0N"),
    ("2000-02-01", "1.00", "Pole", "90N", "0E", "Ísland"),
    ("2000-02-15", "1.01", "Pole", "90N", "0E", "Ísland"),
    (None, " nan ", "", "90N", "0E", "Ísland"),
]

PORTS = {"AAA": "WARM, FL", "BBB": "WARM, TX", "CCC": "COLD, DC", "DDD": "BLANK, ME"}
PORTS |= {"EEE": "ST. PAUL, MN", "XXX": "No PORT Code (XXX)"}
EDITIONS = [
    *((JAN_1, code, PORTS[code]) for code in ("AAA", "CCC")),
    *((FEB_1, code, PORTS[code]) for code in ("AAA", "DDD")),
    *((edition_date, "AAA", "COLD, DC") for edition_date in (FEB_1, MAR_1)),
    (MAR_1, "CCC", "COLD, DC"),
]

PORT_FACTS = [
    ("Florida", "Warm", "AAA", 1, 1, 5.0),
    ("Texas", "Warm", "BBB", 1, 1, 5.0),
    ("Unknown", "Cold", "CCC", 2, 2, -0.01),
    ("Maine", "Blank", "DDD", 1, 1, None),
]

EXPECTED = {
    "arrivals_by_city_climate": [
        ("Warm", 2, 2, 0.4, 5.0, 5.0, 5.0, 1),
        ("Cold", 2, 1, 0.4, -1.01, -0.01, 1.0, 1),
        ("Blank", 1, 1, 0.2, None, None, None, 3),
    ],
    "visa_mix_by_temperature": [
        (5, "B2", 2, 1.0, 4 / 3),
        (-5, "B2", 1, 0.5, 2 / 3),
        (-5, "", 1, 0.5, 2.0),
    ],
    "top_cities_per_visa_type": [
        ("B2", 1, "Warm", 2, 2 / 3, 5.0),
        ("B2", 2, "Cold", 1, 1 / 3, -0.01),
        ("", 1, "Blank", 1, 0.5, None),
        ("", 2, "Cold", 1, 0.5, -0.01),
    ],
    "state_city_port_rollup": [
        *(
            (grain, *facts[:depth], *[None] * (3 - depth), *facts[3:])
            for depth, grain in enumerate(["state", "city", "port"], 1)
            for facts in PORT_FACTS
        ),
        ("total", None, None, None, 5, 2, 2.495),
    ],
    "warmth_traffic_correlation": [
        ("2016-01", 2, 2, 1.0, math.log(3) / 5.01),
        ("2016-02", 2, 2, -1.0, -math.log(3) / 5.01),
    ],
    "home_port_temperature_gap": [
        (101, "ÍSLAND", 3, 3.33, 1.01, 2.32),
        (999, None, 1, -0.01, None, None),
    ],
    "airline_concentration": [
        ("AAA", 1, 1, "AA", 1.0, 1.0),
        ("BBB", 1, 1, "AA", 1.0, 1.0),
        ("CCC", 2, 2, "AA", 0.5, 0.5),
    ],
    "frequent_flights": [("AA", 7, port, 1, 3) for port in ("AAA", "BBB", "CCC")],
    "origin_destination_flows": [
        ("Florida", "Florida", 1, 1, 1.0, 0.5),
        ("Texas", "Florida", 1, 1, 1.0, 0.5),
        ("Unknown", "Texas", 1, 1, 0.25, 1.0),
        ("Unknown", "Unknown", 3, 1, 0.75, 0.6),
        ("Maine", "Unknown", 1, 1, 1.0, 0.2),
        ("Minnesota", "Unknown", 1, 0, 1.0, 0.2),
    ],
    "reconcile_fact": [
        ("2016-01", 3, 1, 0, 0, 2, 2),
        ("2016-02", 4, 0, 0, 1, 3, 3),
        ("unknown", 2, 0, 2, 0, 0, 0),
    ],
    "unmatched_ports": [
        ("", "missing", 1, 0.125),
        ("EEE", "no_climate", 1, 0.125),
        ("XXX", "placeholder", 1, 0.125),
    ],
    "repair_port_cities": [("EEE", "St. Paul", "St Paul", -9.0, 1)],
    "recover_lost_facts": [(6, "St Paul", "EEE")],
    "drop_double_entries": [
        (0, 1, 2),
        *(
            (row_no, cicid, 1)
            for row_no, cicid in enumerate([1, 3, 4, None, 6, 7, None], 1)
        ),
    ],
    "check_arrival_consistency": [
        *(
            ("AAA", check, 1, 0, None)
            for check in "departure filing period age match_flag".split()
        ),
        ("AAA", "admission", 0, 0, None),
        *(
            ("CCC", check, 1, 1, 3)
            for check in "departure filing period age admission".split()
        ),
        ("CCC", "match_flag", 2, 1, 3),
    ],
    "filing_delays": [("2016-01", 2, 0.5, 0, 3, 3, 3)],
    "monthly_arrival_drift": [
        ("i94port", "2016-02", 1.0, 3, 3),
        ("visatype", "2016-02", 0.5, 1, 0),
        ("i94res", "2016-02", 0.5, 2, 0),
        ("i94addr", "2016-02", 2 / 3, 1, 2),
        ("airline", "2016-02", 2 / 3, 2, 2),
    ],
    "type_arrivals": [
        (1, JAN_31, True, "AAA", "2016-01", 0),
        (None, None, False, "", "unknown", 2),
    ],
    "profile_arrival_columns": [
        ("cicid", 1, 0, 7, 8, 3, "1", 1),
        ("occup", 9, 0, 0, 0, None, None, 0),
    ],
    "profile_missing_temperature": [
        ("all", "averagetemperature", 10, 2, 1),
        ("all", "city", 10, 1, 0),
        ("us_february", "averagetemperature", 7, 1, 1),
        ("us_february", "city", 7, 0, 0),
    ],
    "stream_port_daily_counts": [("AAA", JAN_31, 2, 1, LATE), ("", FEB_1, 1, 0, LATE)],
    "duplicate_arrival_keys": [
        ("raw", "3", 3, 1),
        ("typed", "3", 3, 1),
        ("typed", "1", 2, 2),
        ("typed", "", 2, 2),
    ],
    "duplicate_row_counts": [
        ("arrival_records", 9, 9, 0, 1, True),
        ("arrival_feed", 5, 4, 1, 2, False),
        ("temperature_readings", 10, 10, 0, 1, True),
        ("temperature_feed", 0, 0, 0, 0, True),
        ("port_labels", 6, 6, 0, 1, True),
    ],
    "port_history": [
        ("AAA", JAN_1, FEB_1, "Warm", "Florida"),
        ("AAA", FEB_1, None, "Cold", None),
        ("CCC", JAN_1, FEB_1, "Cold", None),
        ("CCC", MAR_1, None, "Cold", None),
        ("DDD", FEB_1, MAR_1, "Blank", "Maine"),
    ],
    "arrivals_by_port_edition": [
        ("AAA", JAN_1, "Warm", "Florida", 1),
        ("DDD", FEB_1, "Blank", "Maine", 1),
        ("CCC", None, None, None, 2),
        *((port, None, None, None, 1) for port in ("", "BBB", "EEE", "XXX")),
    ],
    "join_fanout_audit": [(FEB_1, "AAA", 2, 2, 1, 1)],
    "site_monthly_series": [
        ("Warm", date(2000, 2, 1), 5.0, 1),
        ("Cold", date(2000, 2, 1), -1.01, 1),
        ("Cold", date(2001, 2, 1), 1.0, 1),
        ("St Paul", date(2000, 2, 1), -9.0, 1),
        ("Pole", date(2000, 2, 1), 1.01, 2),
    ],
    "monthly_city_climate": [
        (US, "Warm", 2, 1, 5.0, 5.0, 5.0),
        (US, "Cold", 2, 2, -1.01, -0.01, 1.0),
        (US, "Blank", 2, 0, None, None, None),
        (US, "St Paul", 2, 1, -9.0, -9.0, -9.0),
        ("Ísland", "Pole", 2, 2, 1.0, 1.01, 1.01),
    ],
    "country_temperature_anomalies": [
        (US, 2000, 3, 3, -1.005 * 0.5 / 2.5),
        (US, 2001, 1, 1, 1.005),
        ("Ísland", 2000, 1, 1, None),
    ],
}

# Row filter and column selection for large reports, where only a subset is checked.
EXCERPTS = {
    "recover_lost_facts": ("true", "cicid city code"),
    "check_arrival_consistency": ("i94port IN ('AAA', 'CCC')", "*"),
    "type_arrivals": (
        "row_no IN (0, 7)",
        "cicid arrival_date open_ended i94port arrival_month unreadable_count",
    ),
    "profile_arrival_columns": ("column_name IN ('cicid', 'occup')", "*"),
    "profile_missing_temperature": (
        "column_name IN ('averagetemperature', 'city')",
        "*",
    ),
    "site_monthly_series": ("true", "city reading_month temp_c variants"),
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    envelope_fields = ["delivery_id", "sent_at", "change_kind"]
    input_dir = write_tables(
        tmp_path_factory.mktemp("world"),
        arrival_records=[
            dict(zip(FIELDS, record), row_no=i, **DETAILS.get(i, {}))
            for i, record in enumerate(RECORDS)
        ],
        arrival_feed=[
            dict(zip(envelope_fields + FIELDS, message)) for message in MESSAGES
        ],
        temperature_readings=[make_temperature_reading(*row) for row in READINGS],
        port_labels=[(format_port_label(*port),) for port in PORTS.items()],
        port_label_editions=[
            (edition_date, format_port_label(*port)) for edition_date, *port in EDITIONS
        ],
        country_labels=[("   101 =  'ÍSLAND'",)],
    )

    def run_report(name: str) -> list[tuple]:
        condition, columns = EXCERPTS.get(name, ("true", "*"))
        return collect_sorted_rows(
            all_jobs()[name](spark, input_dir).filter(condition).select(columns.split())
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert_same_rows(reports[name].result(), EXPECTED[name])


def test_warming_trend_requires_three_complete_years(spark, tmp_path):
    temperature_by_year = {2000: "1", 2001: "2", 2002: "50", 2004: "5"}
    rows = [
        make_temperature_reading(
            f"{year}-{month:02d}-01",
            None if (year, month) == (2002, 7) else temperature,
            city,
        )
        for year, temperature in temperature_by_year.items()
        for month in range(1, 13)
        for city in ["Three", "Two"][: 1 + (year > 2000)]
    ]
    trends_df = run_site_warming_trend(
        spark, write_tables(tmp_path, temperature_readings=rows)
    )
    expected = [(US, "Three", "40.00N", "100.00W", 3, 2000, 2004, 8 / 3, 10.0)]
    assert_same_rows(collect_sorted_rows(trends_df), expected)


def test_outlier_filter_drops_fahrenheit_reading_and_keeps_five_degree_deviation(spark):
    temperatures = ["10", "10", "10", "15", "50", None]
    rows = [
        make_temperature_reading(f"200{year}-02-01", temperature, "A")
        for year, temperature in enumerate(temperatures)
    ]
    climate_df = compute_screened_city_climate(
        make_dataframe(spark, "temperature_readings", rows)
    )
    assert collect_sorted_rows(climate_df) == [("A", 10.0, 11.25, 15.0)]
