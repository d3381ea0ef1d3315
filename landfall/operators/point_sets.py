"""Exact distances within and between sets of places, without an all-pairs comparison.

Both searches use the dual-tree method (Gray and Moore, "N-Body Problems in Statistical Learning",
2000): compare bounding boxes, prune the box pairs that cannot improve on the best distance so far,
and split the remaining boxes that have too many points. Points are compared only between leaves.
"""

import itertools
import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    from_json,
    least,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from landfall.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    arc_to_chord,
    chord_distance,
    chord_to_arc,
    vector_length,
    whole_metres,
)
from landfall.operators.graphs import connected_components
from landfall.operators.joins import lookup_join
from landfall.sources.workspace import checkpoint_dataframe, materialize

# A box with more points than this is split before its points are compared.
MAX_LEAF_POINTS = 32

# A split divides a box's longest side into this many slices; other axes use the same slice width.
_SLICES = 4

_PAIR_KEYS = ["left_set", "right_set"]


def compute_set_diameters(points: DataFrame, key: str) -> DataFrame:
    """Return the maximum great-circle distance ``span_m`` between two points of each ``key``."""
    members = checkpoint_dataframe(
        points.select(col(key).alias("set"), "point").distinct()
    )
    self_pairs = members.selectExpr("set AS left_set", "set AS right_set").distinct()
    diameters = _search_max_scores(
        members, self_pairs, chord_to_arc, _chord_upper_bound
    )
    return diameters.select(col("left_set").alias(key), col("score").alias("span_m"))


def assign_contiguous_regions(places: DataFrame, link_metres: int) -> DataFrame:
    """Add a ``region`` label by single-linkage clustering with a threshold of ``link_metres``.

    Space is divided into voxels small enough that all places in one are linked. Regions are the
    connected components of the graph whose edges join nearby voxels with at least one linked pair.
    """
    voxel_width = 0.999 * arc_to_chord(link_metres + 0.5) / math.sqrt(3)
    voxel = array(*(floor(col("point")[axis] / voxel_width) for axis in AXES))
    places = checkpoint_dataframe(
        places.withColumns({"cube": voxel, "set": concat_ws(",", voxel)})
    )

    # Two voxel widths exceed the threshold, so linked voxels are at most two apart on each axis.
    forward_offsets = [
        offset
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    ]
    offset_array = from_json(lit(json.dumps(forward_offsets)), "array<array<bigint>>")
    voxels = places.select("set", "cube").distinct()
    candidate_pairs = (
        voxels.withColumn("step", explode(offset_array))
        .selectExpr(
            "set AS left_set",
            "concat_ws(',', cube[0] + step[0], cube[1] + step[1], cube[2] + step[2]) AS right_set",
        )
        .join(voxels.selectExpr("set AS right_set"), "right_set")
    )
    edges = _search_max_scores(
        places.select("set", "point").distinct(),
        candidate_pairs,
        lambda metres: whole_metres(metres) <= link_metres,
        _chord_lower_bound,
    )
    labels = connected_components(edges.filter("score").select(*_PAIR_KEYS)).toDF(
        "set", "component"
    )
    labelled = lookup_join(places, labels, ["set"], "left")
    region = coalesce("component", "set")
    return labelled.withColumn("region", region).drop("component", "set", "cube")


def _chord_upper_bound() -> Column:
    """Return an upper bound on the chord distance between points in boxes ``l`` and ``r``.

    The farthest corners give a loose bound for boxes on opposite sides of the globe, as they lie
    outside the sphere. There the bound uses the distance from ``l`` to the antipodes of ``r``.
    """
    corner_distance = vector_length(
        expr(f"greatest(l.max_{axis} - r.min_{axis}, r.max_{axis} - l.min_{axis})")
        for axis in AXES
    )
    antipode_distance = vector_length(
        expr(f"greatest(l.min_{axis} + r.min_{axis}, -l.max_{axis} - r.max_{axis}, 0D)")
        for axis in AXES
    )
    # The extra square metre allows for rounding error in the coordinates.
    return least(
        corner_distance,
        sqrt((2 * EARTH_RADIUS_M) ** 2 + 1 - F.pow(antipode_distance, 2)),
    )


def _chord_lower_bound() -> Column:
    """Return a lower bound on the chord distance between points in boxes ``l`` and ``r``."""
    return vector_length(
        expr(f"greatest(l.min_{axis} - r.max_{axis}, r.min_{axis} - l.max_{axis}, 0D)")
        for axis in AXES
    )


def _search_max_scores(
    members: DataFrame,
    set_pairs: DataFrame,
    score_fn: Callable[[Column], Column],
    bound_fn: Callable[[], Column],
) -> DataFrame:
    """Return the maximum of ``score_fn`` over the chord distances between each pair of sets.

    ``members`` has distinct rows of ``set`` and ``point``. ``bound_fn`` returns a chord distance
    that scores at least as high as any between two boxes.
    """
    members = members.select(_root_box("set").alias("box"), "point")
    pairs = set_pairs.select(
        *_PAIR_KEYS,
        _root_box("left_set").alias("left_box"),
        _root_box("right_set").alias("right_box"),
    )
    all_scores = None
    while True:
        boxes = _bounding_boxes(members)
        scored_pairs = materialize(
            _join_both_sides(pairs, boxes).select(
                *pairs.columns,
                score_fn(chord_distance("l.witness", "r.witness")).alias("score"),
                score_fn(bound_fn()).alias("hope"),
                expr(f"greatest(l.points, r.points) > {MAX_LEAF_POINTS} AS is_crowded"),
            )
        )
        scores = scored_pairs.select(*_PAIR_KEYS, "score")
        all_scores = scores if all_scores is None else all_scores.unionByName(scores)
        pairs = (
            scored_pairs.drop("score")
            .join(_max_score_per_pair(all_scores), _PAIR_KEYS)
            .filter("hope > score")
        )
        if pairs.filter("is_crowded").isEmpty():
            break
        members, pairs = _split_large_boxes(members, boxes, pairs)

    leaf_boxes = members.join(_distinct_boxes(pairs), "box", "left_semi").groupBy("box")
    leaf_points = leaf_boxes.agg(collect_list("point").alias("points"))
    max_score = array_max(
        transform(
            "l.points",
            lambda a: array_max(
                transform("r.points", lambda b: score_fn(chord_distance(a, b)))
            ),
        )
    )
    leaf_scores = _join_both_sides(pairs, leaf_points).select(
        *_PAIR_KEYS, max_score.alias("score")
    )
    return _max_score_per_pair(all_scores.unionByName(leaf_scores))


def _root_box(set_col: str) -> Column:
    return struct(col(set_col).alias("set"), lit("").alias("path"))


def _max_score_per_pair(scores: DataFrame) -> DataFrame:
    return scores.groupBy(*_PAIR_KEYS).agg(F.max("score").alias("score"))


def _bounding_boxes(members: DataFrame) -> DataFrame:
    return members.groupBy("box").agg(
        count("*").alias("points"),
        F.min("point").alias("witness"),
        *(F.min(f"point.{axis}").alias(f"min_{axis}") for axis in AXES),
        *(F.max(f"point.{axis}").alias(f"max_{axis}") for axis in AXES),
    )


def _distinct_boxes(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(left_box, right_box)) AS box").distinct()


def _join_both_sides(pairs: DataFrame, box_data: DataFrame) -> DataFrame:
    """Join ``box_data`` to both sides of each pair, aliased as ``l`` and ``r``."""
    with_left = pairs.join(box_data.alias("l"), expr("left_box = l.box"))
    return with_left.join(box_data.alias("r"), expr("right_box = r.box"))


def _split_large_boxes(
    members: DataFrame, boxes: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the oversized boxes still in ``pairs``, and pair their child boxes instead."""
    longest_side = "greatest(max_x - min_x, max_y - min_y, max_z - min_z)"
    slice_indices = (
        expr(
            f"least(int({_SLICES} * try_divide(point.{a} - min_{a}, {longest_side})), {_SLICES - 1})"
        )
        for a in AXES
    )
    path_suffix = when(col("points") > MAX_LEAF_POINTS, concat(*slice_indices))
    child_box = col("box").withField("path", concat_ws("", "box.path", path_suffix))
    active_members = lookup_join(
        members, boxes.join(_distinct_boxes(pairs), "box"), ["box"]
    )
    child_members = materialize(
        active_members.select("box", child_box.alias("part"), "point")
    )
    child_pairs = _join_both_sides(
        pairs, child_members.select("box", "part").distinct()
    )
    return (
        child_members.selectExpr("part AS box", "point"),
        child_pairs.selectExpr(
            *_PAIR_KEYS, "l.part AS left_box", "r.part AS right_box"
        ),
    )
