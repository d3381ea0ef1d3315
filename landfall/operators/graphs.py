"""Graph algorithms built on iterative joins. They run to convergence, with no iteration limit."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructField, StructType

from landfall import settings
from landfall.operators.aggregates import count_by
from landfall.operators.joins import salted_join
from landfall.operators.kernels import contract_links
from landfall.sources.workspace import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component.

    ``edges`` has two non-null columns of the same type, integer or string. The result has ``node``
    and ``component``, and omits nodes that are their own label.

    Edges point from a node to a smaller parent. In each iteration, tasks first contract their local
    edges. A node left with a single edge is pruned as a leaf, since it will inherit its parent's
    label. The rest go through large-star and small-star (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), so the graph is fully contracted in roughly O(log n) iterations,
    the last of which processes the remaining edges as a single chunk. Parent joins are salted, so a
    giant component is never concentrated in one task.
    """
    chunk_size = settings.get_max_edges_per_task(edges.sparkSession)
    with Workspace(edges.sparkSession) as workspace:
        active_edges, levels = (
            workspace.store(edges.toDF("node", "parent").filter("node <> parent")),
            [],
        )
        while active_edges.count() > chunk_size:
            contracted = workspace.store(
                _contract_edges(active_edges, chunk_size).distinct()
            )
            levels.append(workspace.store(_mark_leaves(contracted)))
            workspace.discard(active_edges, contracted)
            core = levels[-1].filter("NOT is_leaf").drop("is_leaf")
            active_edges = workspace.store(
                _small_star(_remap_parents(core, _get_min_parents(core)))
            )

        labels = _contract_edges(active_edges.coalesce(1), chunk_size)
        for level in reversed(levels):
            core_labels, leaves = workspace.store(labels), level.filter("is_leaf").drop(
                "is_leaf"
            )
            labels = core_labels.unionByName(_remap_parents(leaves, core_labels))
        return workspace.result(labels.toDF("node", "component"))


def _contract_edges(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract edges within each partition, leaving each node at most one parent per chunk."""
    schema = StructType(
        [StructField(field.name, field.dataType) for field in edges.schema]
    )
    # Sort so that a retried task produces the same chunks and the same edges.
    sorted_edges = edges.sortWithinPartitions("parent", "node")
    return sorted_edges.mapInArrow(
        partial(contract_links, chunk_size=chunk_size), schema
    )


def _mark_leaves(edges: DataFrame) -> DataFrame:
    """Add ``is_leaf``, which is true if the edge's ``node`` has degree 1."""
    degrees = count_by(edges.selectExpr("explode(array(node, parent)) AS node"), "node")
    return edges.join(degrees, "node").selectExpr("node", "parent", "n = 1 AS is_leaf")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _remap_parents(edges: DataFrame, parent_mapping: DataFrame) -> DataFrame:
    """Replace each edge's parent with its single match in ``parent_mapping``, if any."""
    joined = salted_join(
        edges, parent_mapping.toDF("parent", "above"), ["parent"], "left"
    )
    return joined.select("node", coalesce("above", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its few other parents to the node's minimum parent."""
    with_min_parent = edges.withColumn(
        "lowest", F.min("parent").over(Window.partitionBy("node"))
    )
    remapped = with_min_parent.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return remapped.distinct()


def resolve_successor_chains(edges: DataFrame) -> DataFrame:
    """Follow ``(node, successor)`` edges, one per node, to each chain's terminal node.

    Returns each source ``node`` with its ``final`` node and the ``hops`` to it; both are null if the
    path enters a cycle. Pointer jumping doubles the distance covered in each iteration. Once an
    iteration resolves no new paths, all remaining paths lead into cycles.
    """
    edges = edges.toDF("node", "final")
    non_terminals = edges.select(col("node").alias("final"), lit(True).alias("is_open"))
    paths = edges.join(non_terminals, "final", "left").withColumn(
        "hops", lit(1).cast("bigint")
    )
    with Workspace(edges.sparkSession) as workspace:
        paths = workspace.store(paths.fillna({"is_open": False}))
        prev_unresolved, num_unresolved = None, paths.filter("is_open").count()
        while num_unresolved not in (0, prev_unresolved):
            joined = paths.alias("a").join(
                paths.alias("b"), expr("a.final = b.node"), "left"
            )
            extended = joined.selectExpr(
                "a.node",
                "coalesce(b.final, a.final) AS final",
                "a.hops + coalesce(b.hops, 0) AS hops",
                "coalesce(b.is_open, false) AS is_open",
            )
            prev_paths, paths = paths, workspace.store(extended)
            workspace.discard(prev_paths)
            prev_unresolved, num_unresolved = (
                num_unresolved,
                paths.filter("is_open").count(),
            )
        result_exprs = (
            "if(is_open, NULL, final) AS final",
            "if(is_open, NULL, hops) AS hops",
        )
        return workspace.result(paths.selectExpr("node", *result_exprs))
