"""Nearest-neighbour search and spatial clustering of measurement locations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from landfall.functions.geo import to_point
from landfall.functions.values import read_latitude, read_longitude
from landfall.operators.joins import lookup_join
from landfall.operators.neighbours import nearest_neighbours
from landfall.operators.point_sets import assign_contiguous_regions
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.sources.inputs import InputTables


def parse_site_point() -> Column:
    """Parse a row's coordinate strings into a spatial ``point``."""
    return to_point(read_latitude("latitude"), read_longitude("longitude")).alias(
        "point"
    )


def site_location_key() -> Column:
    """Build a sortable ``place`` key from the raw coordinate strings.

    The same coordinates in different formats produce different keys.
    """
    return struct("latitude", "longitude").alias("place")


def positions(readings: DataFrame, *keys: str) -> DataFrame:
    """Return distinct locations with valid coordinates and their points, per ``keys`` if given."""
    coordinates = select_with_pushdown_barrier(
        readings.select(*keys, "latitude", "longitude").distinct(),
        *keys,
        site_location_key(),
        read_latitude("latitude").alias("north"),
        read_longitude("longitude").alias("east"),
    )
    valid_coordinates = coordinates.dropna(subset=["north", "east"])
    return valid_coordinates.select(
        *keys, "place", to_point("north", "east").alias("point")
    )


def find_nearest_sites(
    readings: DataFrame, k: int = 3, max_metres: int = 500_000
) -> DataFrame:
    """Find each location's ``k`` nearest neighbours within ``max_metres`` (great-circle)."""
    return nearest_neighbours(positions(readings), k, max_metres).selectExpr(
        "place.latitude",
        "place.longitude",
        "neighbour_no",
        "neighbour.latitude AS near_latitude",
        "neighbour.longitude AS near_longitude",
        "distance_m",
    )


def assign_site_regions(readings: DataFrame, link_metres: int = 100_000) -> DataFrame:
    """Cluster locations into connected components, linking those at most ``link_metres`` apart.

    Regions can cross borders. Each is identified by its minimum location key.
    """
    members = assign_contiguous_regions(positions(readings), link_metres)
    regions = members.groupBy("region").agg(
        F.min("place").alias("smallest"), count("*").alias("positions")
    )
    return lookup_join(members, regions, ["region"]).selectExpr(
        "place.latitude",
        "place.longitude",
        "smallest.latitude AS region_latitude",
        "smallest.longitude AS region_longitude",
        "positions",
    )


def run_nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's three nearest neighbours, to cross-check or replace its readings."""
    return find_nearest_sites(InputTables(spark, data_dir).temperature_readings)


def run_site_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions, so climate data can be aggregated by location instead of by name."""
    return assign_site_regions(InputTables(spark, data_dir).temperature_readings)
