"""Test jobs with no SQL equivalent via error bounds, held-out accuracy and known ground truth."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, count, every, expr, least, lit, when

from landfall.functions.geo import chord_distance
from landfall.functions.records import arrival_date
from landfall.functions.values import read_integer
from landfall.plans.climate.geography import parse_site_point
from landfall.plans.climate.homogenize import homogenize_site_series
from landfall.plans.climate.seasons import QUANTILES, approx_temperature_quantiles
from landfall.plans.climate.series import SITE_KEY_COLUMNS
from landfall.plans.models.climate_types import (
    cluster_site_climates,
    build_site_profiles,
)
from landfall.plans.models.forecast import HISTORY_END, forecast_port_arrivals
from landfall.plans.models.purpose import predict_travel_purpose
from landfall.plans.models.stay_length import predict_stay_length
from landfall.plans.models.unusual import score_unusual_records
from landfall.plans.ports.locations import locate_ports
from landfall.plans.traffic.admissions import run_approx_distinct_admissions
from landfall.plans.traffic.samples import sample_arrivals_by_port
from landfall.sources.inputs import InputTables
from tests import awkward
from tests.comparison import query_reference_rows, collect_sorted_rows
from tests.tables import (
    to_sas_date,
    make_dataframe,
    format_port_label,
    make_temperature_reading,
)

TRAINING_FILTER = "arrival_date < DATE '2016-10-01'"

# All edge-case records have a row number below this value.
FIRST_REGULAR = 10_000


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> InputTables:
    return InputTables(spark, sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def large(spark, sample_dir) -> InputTables:
    return InputTables(spark, sample_dir("sf0.1"))


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def either(request, spark, sample_dir, awkward_dir) -> InputTables:
    return InputTables(
        spark, awkward_dir if request.param == "awkward" else sample_dir(request.param)
    )


@pytest.fixture(scope="module")
def regulars(spark):
    """Build a synthetic year of periodic arrivals at port REG, followed by the edge-case records.

    The pattern is one tourist and one student daily, plus three business travellers on Mondays,
    with each record repeated ten times.
    """
    profiles_by_purpose = {
        "1": ("RB", "45", 3),
        "2": ("RP", "70", 14),
        "3": ("RS", "20", 120),
    }
    rows = []
    for day in (date(2016, 1, 1) + timedelta(offset) for offset in range(366)):
        for purpose in "23111" if day.weekday() == 0 else "23":
            visa, age, stay_days = profiles_by_purpose[purpose]
            trip = {
                "arrdate": to_sas_date(day),
                "depdate": to_sas_date(day + timedelta(stay_days)),
            }
            person = {
                "i94visa": purpose,
                "visatype": visa,
                "i94bir": age,
                "i94res": "500",
            }
            rows += [trip | person | {"i94port": "REG", "i94mode": "1"}] * 10
    numbered_rows = [row | {"row_no": FIRST_REGULAR + i} for i, row in enumerate(rows)]
    return make_dataframe(
        spark, "arrival_records", numbered_rows + awkward.tables()["arrival_records"]
    )


def reorder_and_blank_columns(df, *columns):
    """Set the given columns to null and repartition to change the row order."""
    null_columns = dict.fromkeys(columns, lit(None).cast("string"))
    return df.withColumns(null_columns).repartition(3)


def test_distinct_admissions_are_within_three_percent(spark, either):
    exact_counts = {
        row[:4]: row[4]
        for row in query_reference_rows("exact_distinct_admissions", either.folder)
    }
    estimates_df = run_approx_distinct_admissions(spark, either.folder)
    approx_counts = {row[:4]: row[4] for row in collect_sorted_rows(estimates_df)}
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[group] - exact) <= max(2, 0.03 * exact)
        for group, exact in exact_counts.items()
    )


def test_temperature_quantiles_are_within_one_percent_in_rank(either):
    query = """SELECT country, month(reading_month), list(degrees) FROM defined
               WHERE COLUMNS(['country', 'reading_month', 'degrees']) IS NOT NULL GROUP BY ALL"""
    groups = {
        (c, m): np.array(v)
        for c, m, v in query_reference_rows("history_rows", either.folder, query)
    }
    results = approx_temperature_quantiles(either.temperature_readings).collect()
    assert len(results) == len(groups)
    for row in results:
        values = groups[row.country, row.month_no]
        assert row.readings == len(values) and row.p05 <= row.p50 <= row.p95
        for name, q in QUANTILES.items():
            assert (values < row[name]).sum() <= (q + 0.01) * len(values) + 1
            assert (values <= row[name]).sum() >= (q - 0.01) * len(values) - 1


def test_stratified_sample_covers_every_port_uniformly(either):
    query = (
        "SELECT port, count(*), median(row_no) FROM defined WHERE by_air GROUP BY port"
    )
    samples_by_port = defaultdict(list)
    for row in sample_arrivals_by_port(either.arrival_records).collect():
        samples_by_port[row.i94port].append(row)
    for port, stratum_size, median_row_no in query_reference_rows(
        "extract_rows", either.folder, query
    ):
        rows = samples_by_port.pop(port)
        assert (
            len({row.row_no for row in rows})
            == len(rows)
            == math.ceil(stratum_size / 100)
        )
        assert sum(row.weight for row in rows) == pytest.approx(stratum_size)
        first_half_fraction = np.mean([row.row_no <= median_row_no for row in rows])
        assert abs(first_half_fraction - 0.5) <= 2.5 / math.sqrt(len(rows))
    assert not samples_by_port


def test_purpose_model_learns_deterministic_pattern_despite_edge_cases(regulars):
    predictions_df = predict_travel_purpose(regulars).filter(
        col("row_no") >= FIRST_REGULAR
    )
    assert collect_sorted_rows(
        predictions_df.select("actual", "predicted").distinct()
    ) == [(1, 1), (2, 2), (3, 3)]


def test_stay_model_learns_deterministic_pattern_despite_edge_cases(regulars):
    predictions = predict_stay_length(regulars).collect()
    assert (
        len(predictions) == regulars.filter(arrival_date() >= date(2016, 10, 1)).count()
    )
    assert all(0 <= row.predicted_days < math.inf for row in predictions)
    predicted_by_actual = {
        row.actual_days: row.predicted_days
        for row in predictions
        if row.row_no >= FIRST_REGULAR
    }
    assert predicted_by_actual == pytest.approx({3: 3, 14: 14, 120: 120}, rel=0.05)


def test_forecast_captures_weekly_seasonality_despite_edge_cases(regulars):
    forecasts = forecast_port_arrivals(regulars).collect()
    assert all(0 <= row.forecast < math.inf for row in forecasts)
    port_forecasts = [row for row in forecasts if row.i94port == "REG"]
    assert len(port_forecasts) == 28
    assert [row.forecast for row in port_forecasts] == pytest.approx(
        [r.actual for r in port_forecasts], rel=0.2
    )


def test_purpose_model_beats_class_priors_without_target_leakage(sample):
    query = f"""SELECT count(*) / sum(count(*)) OVER () FROM defined
                WHERE i94visa_int IN (1, 2, 3) AND {TRAINING_FILTER}
                GROUP BY i94visa_int ORDER BY i94visa_int"""
    class_priors = [
        prior for (prior,) in query_reference_rows("extract_rows", sample.folder, query)
    ]
    predictions = collect_sorted_rows(predict_travel_purpose(sample.arrival_records))
    for _, _, predicted, *probabilities in predictions:
        assert min(probabilities) > 0 and math.isclose(sum(probabilities), 1)
        assert predicted == probabilities.index(max(probabilities)) + 1
    labelled_rows = [row for row in predictions if row[1]]
    log_loss = np.mean([-math.log(row[2 + row[1]]) for row in labelled_rows])
    assert log_loss < 0.8 * np.mean(
        [-math.log(class_priors[row[1] - 1]) for row in labelled_rows]
    )

    leakage_columns = (
        "visatype",
        "visapost",
        "dtaddto",
        "occup",
        "cicid",
        "admnum",
        "insnum",
    )
    assert (
        collect_sorted_rows(
            predict_travel_purpose(
                reorder_and_blank_columns(sample.arrival_records, *leakage_columns)
            )
        )
        == predictions
    )


def test_predicts_purpose_for_every_record_outside_training_set(spark, awkward_dir):
    query = f"""SELECT row_no FROM defined
                WHERE (i94visa_int IN (1, 2, 3) AND {TRAINING_FILTER}) IS NOT TRUE ORDER BY row_no"""
    predictions_df = predict_travel_purpose(
        InputTables(spark, awkward_dir).arrival_records
    )
    non_null_df = predictions_df.drop("actual").dropna().select("row_no")
    assert collect_sorted_rows(non_null_df) == query_reference_rows(
        "extract_rows", awkward_dir, query
    )


def test_stay_model_beats_median_baseline_without_target_leakage(sample):
    query = f"""SELECT median(departure_date - arrival_date) FROM defined
                WHERE departure_date >= arrival_date AND {TRAINING_FILTER}"""
    [(median,)] = query_reference_rows("extract_rows", sample.folder, query)
    predictions_df = predict_stay_length(sample.arrival_records)
    actual, predicted = np.array(
        collect_sorted_rows(predictions_df.dropna().drop("row_no"))
    ).T
    assert np.abs(actual - predicted).mean() < 0.85 * np.abs(actual - median).mean()
    assert predictions_df.filter(
        "predicted_days IS NULL OR predicted_days < 0"
    ).isEmpty()

    training_depdate = when(arrival_date() < date(2016, 10, 1), col("depdate"))
    masked_df = reorder_and_blank_columns(
        sample.arrival_records, "entdepd", "entdepu", "matflag", "admnum", "insnum"
    )
    masked_predictions_df = predict_stay_length(
        masked_df.withColumn("depdate", training_depdate)
    )
    assert collect_sorted_rows(
        masked_predictions_df.drop("actual_days")
    ) == collect_sorted_rows(predictions_df.drop("actual_days"))


def test_forecast_beats_daily_mean_baseline_without_lookahead(large):
    query = """SELECT port, count(*) / 335 FROM defined WHERE by_air
               AND arrival_date BETWEEN DATE '2016-01-01' AND DATE '2016-11-30' GROUP BY port"""
    daily_means = dict(query_reference_rows("extract_rows", large.folder, query))
    forecast_df = forecast_port_arrivals(large.arrival_records)
    rows = forecast_df.collect()
    assert len(rows) == 28 * len(daily_means) and min(row.forecast for row in rows) >= 0
    total_abs_error = sum(abs(row.actual - row.forecast) for row in rows)
    assert total_abs_error < 0.9 * sum(
        abs(row.actual - daily_means[row.i94port]) for row in rows
    )

    history_only_forecast_df = forecast_port_arrivals(
        large.arrival_records.filter(arrival_date() <= HISTORY_END)
    )
    assert collect_sorted_rows(
        history_only_forecast_df.drop("actual")
    ) == collect_sorted_rows(forecast_df.drop("actual"))


def test_climate_clustering_beats_equal_frequency_bins_and_is_deterministic(large):
    readings_df = large.temperature_readings
    clustered_df = cluster_site_climates(readings_df)
    sites = sorted(
        clustered_df.join(build_site_profiles(readings_df), SITE_KEY_COLUMNS).collect(),
        key=lambda r: r[4],
    )
    profiles = np.array([site.profile for site in sites])
    cluster_ids = np.array([site.climate_type for site in sites])
    clusters = [profiles[cluster_ids == cluster_id] for cluster_id in range(1, 7)]

    def compute_inertia(groups):
        return sum(((group - group.mean(0)) ** 2).sum() for group in groups)

    assert sum(map(len, clusters)) == len(sites) and all(map(len, clusters))
    assert all(np.diff([cluster.mean() for cluster in clusters]) > 0)
    assert compute_inertia(clusters) < 0.75 * compute_inertia(
        np.array_split(profiles, 6)
    )
    assert collect_sorted_rows(
        cluster_site_climates(readings_df.repartition(5))
    ) == collect_sorted_rows(clustered_df)


@pytest.mark.parametrize(
    ("levels", "types"), [([3, 1, 1, 2], 3), ([0] * 200 + [1, 2, 3, 4, 5, 90_000], 6)]
)
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(
    spark, levels, types
):
    rows = [
        make_temperature_reading(f"2000-{month:02d}-01", str(level), f"Site {site}")
        for site, level in enumerate(levels)
        for month in range(1, 13)
    ]
    clustered_df = cluster_site_climates(
        make_dataframe(spark, "temperature_readings", rows)
    )
    assignments_df = clustered_df.selectExpr(
        "int(annual_mean)", "climate_type"
    ).distinct()
    cluster_ids = [
        climate_type for _, climate_type in collect_sorted_rows(assignments_df)
    ]
    assert len(cluster_ids) == len(set(levels)) and cluster_ids == sorted(cluster_ids)
    assert set(cluster_ids) == set(range(1, types + 1))


def test_flags_injected_categorical_errors(sample):
    # Inject data entry errors by setting the purpose of a few tourist visas to "study".
    is_injected = expr("row_no % 1000 = 0 AND i94visa <=> '2.0' AND visatype <=> 'H8'")
    records_df = sample.arrival_records.withColumn("is_planted", is_injected)
    records_df = records_df.withColumn(
        "i94visa", expr("if(is_planted, '3.0', i94visa)")
    )
    scored_df = score_unusual_records(records_df).join(
        records_df.select("row_no", "is_planted"), "row_no"
    )
    rows = scored_df.collect()
    corrupted_rows = [row for row in rows if row.is_planted]
    assert len(rows) == 30_000 and len(corrupted_rows) >= 5
    assert all(row.is_unusual and "purpose" in row.worst_pair for row in corrupted_rows)
    assert np.mean([row.is_unusual for row in rows]) < 0.02


def test_flags_injected_numeric_errors(sample):
    # Inject thirty errors of each type.
    error_specs = [
        ("depdate", "arrdate", 3652),
        ("depdate", "arrdate", -30),
        ("biryear", "biryear", -900),
        ("i94bir", "i94bir", 200),
        ("i94yr", "i94yr", 45),
    ]
    records_df = sample.arrival_records
    error_type = least(col("row_no") % 1000, lit(len(error_specs)))
    for i, (target_col, source_col, offset) in enumerate(error_specs):
        corrupted_value = when(
            error_type == i, (read_integer(source_col) + offset).cast("string")
        )
        records_df = records_df.withColumn(
            target_col, coalesce(corrupted_value, target_col)
        )
    flag_rates_df = (
        score_unusual_records(records_df)
        .groupBy(error_type)
        .agg(expr("avg(int(is_unusual))"))
    )
    *detection_rates, false_positive_rate = (
        rate for _, rate in collect_sorted_rows(flag_rates_df)
    )
    assert (
        len(detection_rates) == 5
        and min(detection_rates) > 0.7
        and false_positive_rate < 0.02
    )


def test_homogenization_corrects_site_changepoints_but_not_regional_shifts(spark):
    rng, rows = random.Random(4), []
    for month in range(360):
        dt = f"{1980 + month // 12}-{month % 12 + 1:02d}-01"
        # The whole region warms by a degree at month 100.
        regional_temp = (
            10 * math.sin(month * math.pi / 6) + rng.gauss(0, 1) + (month >= 100)
        )
        for site in range(8):
            level_shift = (
                2.0 * (month >= 120) - 1.5 * (month >= 264) if site == 0 else 0
            )
            unit_error = 40 * (site == 1 and month == 30)
            value = regional_temp + site + level_shift + unit_error + rng.gauss(0, 0.2)
            rows.append(
                make_temperature_reading(
                    dt, f"{value:.2f}", f"Site {site}", f"4{site}.00N"
                )
            )
        for site, level_shift in enumerate([1.0 * (month >= 180), 0]):
            value = regional_temp + level_shift + rng.gauss(0, 0.2)
            rows.append(
                make_temperature_reading(
                    dt, f"{value:.2f}", f"Remote {site}", "60.00S", f"{site}80.00E"
                )
            )

    results = homogenize_site_series(
        make_dataframe(spark, "temperature_readings", rows)
    ).collect()
    assert len(results) == len(rows)
    jumps = {(row.city, row.reading_month): row.jump for row in results if row.jump}
    expected_jumps = {
        ("Site 0", date(1990, 1, 1)): 2.0,
        ("Site 0", date(2002, 1, 1)): -1.5,
    }
    expected_jumps["Remote 0", date(1995, 1, 1)] = 1.0
    assert jumps == pytest.approx(expected_jumps, abs=0.15)
    for row in results:
        later_jumps = [
            jump
            for (city, jump_month), jump in jumps.items()
            if city == row.city and jump_month > row.reading_month
        ]
        assert row.adjusted_temp == pytest.approx(
            row.temp_c + sum(later_jumps), abs=0.02
        )
        assert row.tested


def test_all_long_sample_series_are_tested_and_few_have_changepoints(sample):
    grouped_by_site = homogenize_site_series(sample.temperature_readings).groupBy(
        *SITE_KEY_COLUMNS
    )
    site_stats_df = grouped_by_site.agg(
        count("*").alias("n"), every("tested"), count("jump") > 0
    )
    is_tested, has_changepoint = np.array(
        [row[-2:] for row in site_stats_df.filter("n >= 48").collect()]
    ).T
    assert is_tested.all() and 0 < has_changepoint.mean() < 0.15


def test_matches_ports_to_sites_in_the_same_region(spark):
    sites = [
        ("4", "Portland", "45.5N", "122.7W"),
        ("-5", "Portland", "43.7N", "70.3W"),
        ("5", "Eugene", "44.1N", "123.1W"),
        ("-7", "Bangor", "44.8N", "68.8W"),
        ("-12", "Duluth", "46.8N", "92.1W"),
        ("1", "Salem", "42.5N", "70.9W"),
        ("20", "Portland", "38.3S", "141.6E", "Australia"),
        ("-9", "Ottawa", "45.4N", "75.7W", "Canada"),
    ]
    expected = {
        "PORTLAND, OR": ("name", 4.0),
        "PORTLAND, PIER 4, ME (SEASONAL)": ("name", -5.0),
        "EUGENE, OR": ("name", 5.0),
        "BANGOR, ME": ("name", -7.0),
        "SALEM, MA": ("name", 1.0),
        "PORTLND, ME": ("spelling", -5.0),
        "CALAIS, ME": ("region", -7.0),
        "PORTLAND, AUSTRALIA": ("name", 20.0),
        "SYDNEY, AUSTRALIA": ("region", 20.0),
        "BANGOR, CANADA": ("country", -9.0),
        "DULUTTH, MN": ("spelling", -12.0),
        "ELY, MN": ("region", -12.0),
        "NOME, AK": ("country", -5.0),
        "OPEN SEA": ("unlocated", None),
    }
    labels = [
        (format_port_label(f"{i:03d}", label),) for i, label in enumerate(expected)
    ]
    readings_df = make_dataframe(
        spark,
        "temperature_readings",
        [make_temperature_reading("2000-02-01", *s) for s in sites],
    )
    results = (
        locate_ports(make_dataframe(spark, "port_labels", labels), readings_df)
        .orderBy("code")
        .collect()
    )
    assert [(row.method, row.avg_temp) for row in results] == list(expected.values())


def test_ports_fall_back_to_nearby_site_when_city_is_held_out(sample):
    readings_df = sample.temperature_readings
    located_ports = (
        locate_ports(sample.port_labels, readings_df)
        .filter("statename IS NOT NULL")
        .collect()
    )
    assert all(port.avg_temp is not None for port in located_ports)
    held_out_cities = sorted(
        {port.site_city for port in located_ports if port.method == "name"}
    )[::3]
    estimates_df = locate_ports(
        sample.port_labels, readings_df.filter(~col("city").isin(held_out_cities))
    )

    ground_truth = [
        port.asDict()
        for port in located_ports
        if port.site_city in held_out_cities and port.method == "name"
    ]
    ground_truth = make_dataframe(
        sample.spark, "code string, latitude string, longitude string", ground_truth
    )
    ground_truth = ground_truth.select("code", parse_site_point().alias("truth"))
    joined_df = estimates_df.filter("method <> 'country'").join(ground_truth, "code")
    distances_km = [
        row[0]
        for row in joined_df.select(
            chord_distance(parse_site_point(), "truth") / 1000
        ).collect()
    ]
    assert len(distances_km) >= 10 and np.median(distances_km) < 600
