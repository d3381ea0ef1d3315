"""Verify that web archive replicas are identical, and locate any differences.

Each replica is hashed into a Merkle tree: records, offset ranges, larger ranges, files, hash
buckets of files (shelves), and the root. If the roots match, the replicas are identical. Otherwise
the audit descends level by level, comparing only the children of mismatched nodes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from landfall.llm.warc import compute_record_digests
from landfall.operators.rows import literal_rows
from landfall.sources.workspace import Workspace, passing_folder

# Trees are only comparable if they were built with the same values.
_SHELVES = 4096
_LONG_RANGE_BYTES = 2**24
_RANGE_BYTES = 2**16
_TREE_DEPTH = 4

_NODE_SCHEMA = "node array<string>, digest string"
_RECORD_SCHEMA = (
    "offset bigint, length bigint, digest string, record_id string, url string"
)

# (finding, key columns) rules for matching records across replicas, applied in order.
_MATCH_RULES = [
    ("intact", ["offset", "length", "digest"]),
    ("moved", ["length", "digest"]),
    ("altered", ["record_id"]),
    ("altered", ["offset"]),
]


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree stored in ``folder``, one table per level. ``node`` is a path from the root."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, records: DataFrame, folder: str) -> "MerkleTree":
        """Build and store a replica's tree from its :func:`compute_record_digests` output.

        ``folder`` must be new or empty.
        """
        tree = cls(records.sparkSession, folder)
        path_exprs = [f"crc32(file) % {_SHELVES}", "file"]
        path_exprs += [
            f"offset div {size}" for size in (_LONG_RANGE_BYTES, _RANGE_BYTES)
        ]
        node = array(*(F.expr(expr).cast("string") for expr in path_exprs))
        record = struct("offset", "length", "digest", "record_id", "url")
        _hash_parent_nodes(records, node, record).write.parquet(tree._path(_TREE_DEPTH))
        for depth in reversed(range(_TREE_DEPTH)):
            parents = _hash_parent_nodes(
                tree.level(depth + 1), _ancestor(depth), struct("node", "digest")
            )
            parents.drop("children").write.parquet(tree._path(depth))
        return tree

    def level(self, depth: int) -> DataFrame:
        """Read the ``(node, digest)`` rows at a depth. The root is at 0; an empty tree has none."""
        return self.spark.read.schema(_NODE_SCHEMA).parquet(self._path(depth))

    def records(self, leaf_nodes: DataFrame) -> DataFrame:
        """Read the records under the given leaf nodes."""
        schema = f"{_NODE_SCHEMA}, children array<struct<{_RECORD_SCHEMA}>>"
        matched = (
            self.spark.read.schema(schema)
            .parquet(self._path(_TREE_DEPTH))
            .join(leaf_nodes, "node")
        )
        return matched.selectExpr("node[1] AS file", "inline(children)")

    def _path(self, depth: int) -> str:
        return f"{self.folder}/level{depth}"


def _ancestor(depth: int) -> Column:
    return F.slice("node", 1, depth)


def _hash_parent_nodes(df: DataFrame, parent: Column, child: Column) -> DataFrame:
    children = sort_array(collect_list(child)).alias("children")
    parents = df.groupBy(parent.alias("node")).agg(children)
    return parents.withColumn("digest", sha2(to_json("children"), 256))


def audit(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return the records that differ between ``replica`` and ``trusted``; none if the roots match.

    The result has ``file``, ``offset``, ``length``, ``record_id``, ``url`` and ``finding``:
    'altered', 'missing', 'moved' (unchanged, but elsewhere in its file) or 'extra'. Values come
    from ``replica`` for extra records and from ``trusted`` otherwise. Identical records are matched
    in offset order. If a file is absent or empty, all of its records are reported as missing.
    """
    with Workspace(trusted.spark) as workspace:
        mismatched = workspace.store(
            _find_mismatched_nodes(trusted.level(0), replica.level(0))
        )
        if mismatched.isEmpty():
            empty_df = literal_rows(trusted.spark, [], f"file string, {_RECORD_SCHEMA}")
            return _classify_differences(empty_df, empty_df)
        for depth in range(1, _TREE_DEPTH + 1):
            parents, is_child = mismatched.toDF("parent"), _ancestor(depth - 1) == col(
                "parent"
            )
            levels = (
                tree.level(depth).join(parents, is_child) for tree in (trusted, replica)
            )
            mismatched = workspace.store(_find_mismatched_nodes(*levels))
        return workspace.result(
            _classify_differences(
                trusted.records(mismatched), replica.records(mismatched)
            )
        )


def audit_replica(
    spark: SparkSession, trusted_folder: str, replica_folder: str
) -> DataFrame:
    """Hash two folders of WARC files and :func:`audit` the second against the first."""
    with passing_folder(spark) as temp_dir:
        trusted = MerkleTree.build(
            compute_record_digests(spark, trusted_folder), f"{temp_dir}/trusted"
        )
        replica = MerkleTree.build(
            compute_record_digests(spark, replica_folder), f"{temp_dir}/replica"
        )
        return audit(trusted, replica)


def _find_mismatched_nodes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the nodes whose digests differ or that exist on only one side."""
    is_mismatch = F.expr("count(*) = 1 OR min(digest) <> max(digest)").alias(
        "is_disputed"
    )
    return (
        left.union(right)
        .groupBy("node")
        .agg(is_mismatch)
        .filter("is_disputed")
        .select("node")
    )


def _classify_differences(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    records = trusted.withColumn("is_trusted", lit(True))
    records = records.union(replica.withColumn("is_trusted", lit(False)))
    records = records.withColumn("finding", lit(None).cast("string"))
    for finding, keys in _MATCH_RULES:
        window = Window.partitionBy("file", "finding", *keys)
        num_trusted = count_if("is_trusted").over(window)
        num_replica = count("*").over(window) - num_trusted
        row_num = row_number().over(window.orderBy("is_trusted", "offset"))
        is_matched = row_num - when(col("is_trusted"), num_replica).otherwise(
            0
        ) <= least(num_trusted, num_replica)
        records = records.withColumn(
            "finding", coalesce("finding", when(is_matched, finding))
        )
    differences = records.filter(
        "finding IS NULL OR is_trusted AND finding <> 'intact'"
    )
    finding = "coalesce(finding, if(is_trusted, 'missing', 'extra')) AS finding"
    return differences.selectExpr(
        "file", "offset", "length", "record_id", "url", finding
    )
