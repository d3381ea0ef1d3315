"""Exact k-nearest-neighbour search on the globe, at a cost independent of point density."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    conv,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from landfall.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    arc_to_chord,
    chord_distance,
    vector_length,
    whole_metres,
)
from landfall.operators.aggregates import top_per_key
from landfall.operators.joins import doubly_salted_join, salted_join
from landfall.sources.workspace import Workspace, checkpoint_dataframe

# Distances are compared in whole metres, so a place this much farther away can still tie.
_TIE_SLACK_M = 1.01

# Initial voxel width in metres, and the number of times it is halved per refinement step.
_SPOT_M, _HALVINGS = 1.0, 2

_CELL_KEYS = ["level", *(f"cell_{axis}" for axis in AXES)]


def nearest_neighbours(places: DataFrame, k: int, max_metres: int) -> DataFrame:
    """Return the ``k`` nearest other places within ``max_metres`` of each place.

    ``places`` has a unique, sortable ``place`` ID and its ``point``. The result has ``place``, a
    one-based ``neighbour_no``, ``neighbour`` and ``distance_m``; ties go to the lower neighbour ID.

    A fixed grid would compare all pairs in a dense cell. Instead, each point first gets a search
    radius guaranteed to contain its neighbours, and searches a grid whose cells are of that size
    (Connor and Kumar, "Fast Construction of k-Nearest Neighbor Graphs for Point Clouds", 2010).
    All distances within a metre tie, so points are joined to voxels (``spot``) that list only their
    lowest place IDs. A voxel is subdivided only if it might omit a better neighbour.
    """
    queries = checkpoint_dataframe(
        _with_search_radius(places.select("place", "point"), k, max_metres)
    )
    voxels = checkpoint_dataframe(_aggregate_voxels(queries, k, _SPOT_M))
    any_truncated = voxels.agg(bool_or("spot.hides_places")).scalar()
    levels, needs_refinement = queries.agg(collect_set("level"), any_truncated).first()
    pairs = doubly_salted_join(
        _assign_grid_cells(voxels, levels), _explode_search_cells(queries), _CELL_KEYS
    )
    pairs = pairs.filter(_box_distance_bounds()[0] <= col("reach")).select(
        "place", "point", "spot"
    )

    nearest = (
        _refine_candidates(pairs, queries, k)
        if needs_refinement
        else _top_k_neighbours(_shown(pairs), k)
    )
    in_range = nearest.filter(col("distance_m") <= max_metres)
    return in_range.select("place", "neighbour_no", "neighbour", "distance_m")


def _voxel_key(width: float) -> Column:
    return struct(*(floor(col("point")[axis] / width).alias(axis) for axis in AXES))


def _aggregate_voxels(places: DataFrame, k: int, width: float) -> DataFrame:
    """Build a ``spot`` struct per voxel with its bounding box and ``k + 1`` lowest-ID places."""
    voxelized = places.select("place", "point", _voxel_key(width).alias("cube"))
    top_places = top_per_key(voxelized, ["cube"], ["place"], k + 1, "rank")
    representatives = top_places.groupBy("cube").agg(
        collect_list(struct("place", "point")).alias("shown")
    )
    low, high = (
        struct(*(agg(f"point.{a}").alias(a) for a in AXES)) for agg in (F.min, F.max)
    )
    boxes = voxelized.groupBy("cube").agg(
        low.alias("low"),
        high.alias("high"),
        ((count("*") > k + 1) & (low != high)).alias("hides_places"),
    )
    return boxes.join(representatives, "cube").select(struct("*").alias("spot"))


def _box_distance_bounds() -> tuple[Column, Column]:
    """Return the minimum and maximum distance from ``point`` to the bounding box of ``spot``."""
    point = col("point")
    low = col("spot.low")
    high = col("spot.high")
    gaps = [(low[axis] - point[axis], point[axis] - high[axis]) for axis in AXES]
    min_distance = vector_length(greatest(*gap, lit(0)) for gap in gaps)
    return min_distance, vector_length(least(*gap) for gap in gaps)


def _shown(met: DataFrame) -> DataFrame:
    candidates = met.select("place", "point", explode("spot.shown").alias("other"))
    distance = whole_metres(chord_distance("point", "other.point")).alias("distance_m")
    neighbour = col("other.place").alias("neighbour")
    return candidates.filter("other.place <> place").select(
        "place", neighbour, distance
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_key(
        candidates, ["place"], ["distance_m", "neighbour"], k, "neighbour_no"
    )


def _refine_candidates(met: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """Subdivide voxels until no omitted place could outrank the current k-th neighbour.

    If all places in a voxel are at the same distance, those it lists already rank highest.
    """
    min_distance, max_distance = map(whole_metres, _box_distance_bounds())
    lower_bound = struct(
        min_distance.alias("distance_m"),
        array_max("spot.shown.place").alias("neighbour"),
    )
    can_improve = isnull("last") | (lower_bound < col("last"))
    parent = struct(
        *(shiftright(f"spot.cube.{axis}", _HALVINGS).alias(axis) for axis in AXES)
    )
    with Workspace(met.sparkSession) as workspace:
        met, width = workspace.store(met), _SPOT_M
        top_k = workspace.store(_top_k_neighbours(_shown(met), k))
        while True:
            kth_best = top_k.filter(col("neighbour_no") == k)
            kth_best = kth_best.select(
                "place", struct("distance_m", "neighbour").alias("last")
            )
            unresolved = met.filter(
                col("spot.hides_places") & (min_distance < max_distance)
            )
            unresolved = unresolved.join(kth_best, "place", "left").filter(can_improve)
            to_split = workspace.store(
                unresolved.selectExpr("place", "point", "spot.cube AS parent")
            )
            if to_split.isEmpty():
                return workspace.result(top_k)
            width /= 2**_HALVINGS
            children = _aggregate_voxels(places, k, width).withColumn("parent", parent)
            stale, met = (met, top_k, to_split), workspace.store(
                salted_join(to_split, children, ["parent"])
            )
            top_k = workspace.store(
                _top_k_neighbours(
                    _shown(met).union(top_k.drop("neighbour_no")).distinct(), k
                )
            )
            workspace.discard(*stale)


def _z_order() -> Column:
    """Return the point's Z-order (Morton) code, at a resolution of about six metres."""
    bits = 21

    def spread_bits(axis: str) -> Column:
        quantized = floor((col("point")[axis] / EARTH_RADIUS_M + 1) / 2 * (2**bits - 1))
        # Parsing binary digits as octal spaces them three bits apart for interleaving.
        return conv(F.bin(quantized), 8, 10).cast("bigint")

    return spread_bits("x") * 4 + spread_bits("y") * 2 + spread_bits("z")


def _with_search_radius(places: DataFrame, k: int, max_metres: int) -> DataFrame:
    """Add each place's search radius and the grid ``level`` whose cells are twice as wide.

    Any ``k`` other places bound the radius, and those adjacent in Z-order give a tight bound.
    """
    sort_keys = ["z_order", "point", "place"]
    z_ordered = (
        checkpoint_dataframe(places)
        .withColumn("z_order", _z_order())
        .repartitionByRange(*sort_keys)
    )
    window = (
        Window.partitionBy("stretch").orderBy(*sort_keys).rowsBetween(-2 * k, 2 * k)
    )
    chords = sort_array(
        transform("beside", lambda other: chord_distance("point", other))
    )
    radius = least(get(chords, k), lit(arc_to_chord(max_metres))) + _TIE_SLACK_M
    return (
        z_ordered.withColumn("stretch", spark_partition_id())
        .withColumn("beside", collect_list("point").over(window))
        .select("place", "point", radius.alias("reach"))
        .withColumn("level", ceil(log2(2 * col("reach"))))
    )


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate / F.pow(2.0, "level"))


def _assign_grid_cells(voxels: DataFrame, levels: list[int]) -> DataFrame:
    """Assign each voxel to one cell per grid level in use; there are at most 25 levels."""
    cells = (_cell_index(col("spot.low")[axis]).alias(f"cell_{axis}") for axis in AXES)
    with_levels = voxels.withColumn("level", explode(lit(levels).cast("array<bigint>")))
    return with_levels.select("level", *cells, "spot")


def _explode_search_cells(queries: DataFrame) -> DataFrame:
    """Explode each place into the cells its search radius overlaps at its level (at most eight)."""
    cells, radius = queries, col("reach")
    for axis in AXES:
        centre = col("point")[axis]
        cell_indices = sequence(
            _cell_index(centre - radius), _cell_index(centre + radius)
        )
        cells = cells.withColumn(f"cell_{axis}", explode(cell_indices))
    return cells
