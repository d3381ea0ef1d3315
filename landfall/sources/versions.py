"""Versioned Parquet datasets that stay readable during full or partition-level overwrites."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import StructType

from landfall.operators.rows import no_rows
from landfall.sources.folders import Folder

COMMIT_MARKER = "_COMPLETE"

# Versions are written often and retained, and Spark's default codec compresses key columns poorly.
_CODEC = "zstd"


def _numbers(root: Folder) -> list[int]:
    return sorted(
        int(name[1:]) for name in root.names() if name[0] == "v" and name[1:].isdigit()
    )


def _get_version_folder(root: Folder, number: int) -> Folder:
    return root / f"v{number:06d}"


def _get_next_version_folder(root: Folder) -> Folder:
    return _get_version_folder(root, max(_numbers(root), default=0) + 1)


def _find_latest_committed_version(root: Folder) -> Folder | None:
    versions_desc = (
        _get_version_folder(root, number) for number in reversed(_numbers(root))
    )
    return next(
        (folder for folder in versions_desc if (folder / COMMIT_MARKER).exists()), None
    )


class VersionedDataset:
    """A dataset stored as numbered version folders. Readers see the latest committed version.

    Spark's overwrite mode deletes the target before writing, so a failed job loses the data and a
    job cannot read the path it overwrites. Writing to a new folder avoids both. Concurrent writers
    are not supported. Old versions are left for a retention job; see :meth:`superseded`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)

    def current(self) -> Folder | None:
        """Return the latest committed version's folder, or ``None`` before the first commit."""
        return _find_latest_committed_version(self._root)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"{self._root.path} has no complete version")
        return self.spark.read.parquet(current.path)

    def publish(
        self, rows: DataFrame | None = None, markers: Iterable[str] = ()
    ) -> Folder:
        """Commit a new version containing ``rows`` (empty if ``None``) and any marker files."""
        version = _get_next_version_folder(self._root)
        if rows is not None:
            rows.write.parquet(version.path, compression=_CODEC)
        for marker in (*markers, COMMIT_MARKER):
            version.mark(marker)
        return version

    def replace(self, rows: DataFrame) -> DataFrame:
        """Commit ``rows``, which may derive from the current version, and read them back."""
        return self.spark.read.schema(rows.schema).parquet(self.publish(rows).path)

    def superseded(self) -> list[str]:
        """Return the paths of older versions, which can be deleted once their readers finish."""
        current = self.current()
        paths = [
            _get_version_folder(self._root, number).path
            for number in _numbers(self._root)
        ]
        return paths[: paths.index(current.path)] if current else []


class PartitionedDataset:
    """A partitioned dataset in which each commit rewrites only the affected partitions.

    ``partition_expr`` is a SQL expression mapping each row to an integer partition ID, with at
    most a few thousand distinct values. Each commit writes its partitions to a new version folder
    and publishes them atomically through a manifest listing every partition's current folder.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: str
    ):
        self.spark = spark
        self._root = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self.part = expr(partition_expr)
        self._written_here: set[str] = set()

    def _listing(self) -> dict:
        current = _find_latest_committed_version(self._root)
        return (
            json.loads(current.read_note(COMMIT_MARKER))
            if current
            else {"stamp": None, "parts": {}}
        )

    def stamp(self) -> int | None:
        """Return the ``stamp`` recorded with the latest commit."""
        return self._listing()["stamp"]

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition IDs of ``rows``."""
        return set(rows.agg(collect_set(self.part)).first()[0])

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default)."""
        folders = self._listing()["parts"]
        selected = (
            folders.keys()
            if partitions is None
            else folders.keys() & map(str, partitions)
        )
        if not selected:
            return no_rows(self.spark, self._schema)
        paths = ((self._root / folders[partition]).path for partition in selected)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def replace_parts(
        self, rows: DataFrame, stamp: int | None = None, kept: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving other partitions untouched.

        ``kept`` holds existing rows from this dataset to carry forward. They are already clustered
        by partition, so they are written without a shuffle.
        """
        folders = self._listing()["parts"]
        version = _get_next_version_folder(self._root)
        columns = [*self._schema.names, self.part.alias("part")]
        output_df = rows.select(columns).hint("rebalance", "part")
        if kept is not None:
            output_df = output_df.unionByName(kept.select(columns))
        output_df.write.partitionBy("part").parquet(version.path, compression=_CODEC)
        names = (name for name in version.names() if name.startswith("part="))
        new_folders = {
            name.removeprefix("part="): f"{version.name}/{name}" for name in names
        }
        version.write_note(
            COMMIT_MARKER, json.dumps({"stamp": stamp, "parts": folders | new_folders})
        )
        self._written_here.update(new_folders.values())

    def superseded(self) -> list[str]:
        """Return the partition paths not in the current manifest, which new readers never open."""
        versions = (
            _get_version_folder(self._root, number) for number in _numbers(self._root)
        )
        stored = {
            f"{v.name}/{name}"
            for v in versions
            for name in v.names()
            if name[:5] == "part="
        }
        unreferenced = stored - set(self._listing()["parts"].values())
        return [(self._root / folder).path for folder in sorted(unreferenced)]

    def remove_superseded(self) -> None:
        """Delete superseded partitions written by this instance, keeping those of earlier runs."""
        for folder in self._written_here - set(self._listing()["parts"].values()):
            file_system, path = (self._root / folder).hadoop()
            file_system.delete(path, True)
            self._written_here.remove(folder)
