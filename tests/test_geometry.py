"""Test spatial operators against brute force on dense clusters, the poles and the date line."""

import random
from collections import Counter

import numpy as np
import pytest

from landfall.functions.geo import EARTH_RADIUS_M, to_point
from landfall.operators import neighbours
from landfall.operators.neighbours import nearest_neighbours
from landfall.operators.point_sets import (
    assign_contiguous_regions,
    compute_set_diameters,
)
from tests.comparison import collect_sorted_rows
from tests.tables import make_dataframe

# Latitude, longitude, width in degrees and point count per cluster. Only a few point pairs link
# the first two clusters, and the third is just beyond the distance threshold from the second.
POINT_CLUSTERS = [
    (40.0, -100.0, 0.02, 400),
    (40.916, -100.0, 0.02, 200),
    (41.838, -100.0, 0.02, 200),
    (10.0, 180.0, 3, 150),
    (89.5, 0.0, 1.5, 100),
    (-30.0, 20.0, 0.00002, 60),
    (5.0, 5.0, 0, 40),
    (0.0, 0.0, 170, 300),
]


@pytest.fixture(scope="module")
def world():
    """Return ``(place, crowd, latitude, longitude)`` rows and their distance matrix in metres."""
    rng, rows = random.Random(3), []
    for cluster_id, (latitude, longitude, width, size) in enumerate(POINT_CLUSTERS):
        for _ in range(size):
            point_lat = min(latitude + width * (rng.random() - 0.5), 90.0)
            point_lon = (longitude + 2 * width * (rng.random() - 0.5) + 180) % 360 - 180
            rows.append((len(rows), cluster_id, point_lat, point_lon))
    lat, lon = np.radians([row[2:] for row in rows]).T
    haversine = (
        np.sin((lat[:, None] - lat) / 2) ** 2
        + np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return rows, 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(0, 1)))


@pytest.fixture(scope="module")
def places(spark, world):
    df = make_dataframe(
        spark, "place int, crowd int, north double, east double", world[0]
    )
    return df.select("place", "crowd", to_point("north", "east").alias("point"))


def test_nearest_neighbours_match_brute_force(places, world):
    expected = []
    for place, distances in enumerate(np.floor(world[1] + 0.5).astype(int)):
        nearest = [
            other
            for other in np.argsort(distances, kind="stable")[:4]
            if other != place
        ]
        in_range = [other for other in nearest[:3] if distances[other] <= 500_000]
        expected += [
            (place, rank, other, distances[other])
            for rank, other in enumerate(in_range, 1)
        ]
    assert collect_sorted_rows(nearest_neighbours(places, 3, 500_000)) == expected


def test_dense_cluster_search_is_exact_and_scales_near_linearly(spark, monkeypatch):
    candidate_counts = Counter()
    original_shown = neighbours._shown

    def count_candidates(candidates_df):
        candidate_counts[size] += candidates_df.count()
        return original_shown(candidates_df)

    monkeypatch.setattr(neighbours, "_shown", count_candidates)
    for size in (1000, 4000):
        coordinates = sorted(
            (30 + np.random.default_rng(0).uniform(0, 1e-5, (size, 2))).tolist()
        )
        rows = [(place, *position) for place, position in enumerate(coordinates)]
        df = make_dataframe(spark, "place int, north double, east double", rows)
        cluster_df = df.select("place", to_point("north", "east").alias("point"))
        points = np.array([row.point for row in sorted(cluster_df.collect())])
        actual = collect_sorted_rows(nearest_neighbours(cluster_df, 3, 500_000))
        for place, point in enumerate(points):
            distances = np.floor(np.linalg.norm(points - point, axis=1) + 0.5)
            nearest = [
                other
                for other in np.argsort(distances, kind="stable")[:4]
                if other != place
            ]
            assert [row[2] for row in actual[3 * place : 3 * place + 3]] == nearest[:3]
    # An all-pairs search would produce 16 times as many candidates.
    assert candidate_counts[4000] < 8 * candidate_counts[1000]


def test_cluster_diameters_match_brute_force(places, world):
    rows, distances = world
    clusters = np.array([row[1] for row in rows])
    expected = {
        c: distances[np.ix_(clusters == c, clusters == c)].max()
        for c in range(len(POINT_CLUSTERS))
    }
    assert dict(compute_set_diameters(places, "crowd").collect()) == pytest.approx(
        expected, abs=1e-5
    )


def test_global_diameter_matches_brute_force(places, world):
    [(_, diameter)] = compute_set_diameters(
        places.selectExpr("0 AS globe", "point"), "globe"
    ).collect()
    assert diameter == pytest.approx(world[1].max(), abs=1e-5)


def test_contiguous_regions_match_brute_force(places, world):
    adjacency = np.floor(world[1] + 0.5) <= 100_000
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(adjacency)).min(1), labels
    ):
        labels = next_labels
    assert labels[400] == 0 and labels[600] == 600

    regions = collect_sorted_rows(
        assign_contiguous_regions(places, 100_000).select("place", "region")
    )
    region_labels: dict[str, int] = {}
    assert [
        region_labels.setdefault(region, place) for place, region in regions
    ] == labels.tolist()
