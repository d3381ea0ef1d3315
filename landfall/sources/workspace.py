"""Materialization of intermediate results on shared storage so they survive executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.folders import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        folder = _delete_on_exit(Folder(spark, tempfile.mkdtemp(prefix="landfall-")))
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def _create_unique_folder(spark: SparkSession) -> Folder:
    """Create a folder with a unique name, so it is safe to delete later."""
    return (
        Folder(spark, get_shared_folder(spark)) / f"landfall-{uuid.uuid4().hex}"
    ).create()


def _delete_folder(folder: Folder) -> None:
    file_system, path = folder.hadoop()
    file_system.delete(path, True)


def _delete_on_exit(folder: Folder) -> str:
    file_system, path = folder.hadoop()
    file_system.deleteOnExit(path)
    return folder.path


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return _delete_on_exit(_create_unique_folder(spark))


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new temporary folder on shared storage, deleted when the ``with`` block exits."""
    folder = _create_unique_folder(spark)
    try:
        yield folder.path
    finally:
        _delete_folder(folder)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a sibling staging path that replaces ``path`` if the ``with`` block succeeds.

    Existing data is moved to a sibling ``_replaced`` folder rather than deleted.
    """
    target = Folder(spark, path)
    suffix = uuid.uuid4().hex
    staging_folder = target.parent / f"_{target.name}-{suffix}"
    try:
        yield staging_folder.path
    except BaseException:
        _delete_folder(staging_folder)
        raise
    if target.exists():
        target.move_to(
            (target.parent / "_replaced").create() / f"{target.name}-{suffix}"
        )
    staging_folder.move_to(target)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``df``. Best for small to medium results."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``scratch_dir`` or a new scratch folder, and read it back.

    Best for large results and iterative jobs: later reads benefit from column pruning, and the
    optimizer sees the actual size instead of an estimate whose error compounds across iterations.
    """
    spark = df.sparkSession
    path = f"{scratch_dir or create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session config value for the duration of the ``with`` block.

    Overlapping blocks are reference-counted, and the last to exit unsets the key. A value already
    set on the session by other code is left unchanged.
    """
    ref_key = spark, key
    with _settings_lock:
        is_managed = ref_key in _setting_ref_counts or spark.conf.get(key, None) is None
        if is_managed:
            _setting_ref_counts[ref_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts[ref_key] -= is_managed
            if not _setting_ref_counts[ref_key]:
                del _setting_ref_counts[ref_key]
                if is_managed:
                    spark.conf.unset(key)


def _eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files after each write instead of at a later garbage collection."""
    return passing_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


class Workspace:
    """Context manager that stores a multi-step job's intermediate tables and deletes them on exit.

    Each step's shuffle files are deleted once its table is materialized, so peak shuffle disk
    usage is that of the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: list[tuple[DataFrame, Folder]] = []

    def __enter__(self) -> "Workspace":
        self._folder = _create_unique_folder(self.spark)
        return self

    def __exit__(self, *_) -> None:
        _delete_folder(self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for use within the ``with`` block."""
        folder = self._folder / uuid.uuid4().hex
        with _eager_shuffle_cleanup(self.spark):
            materialized_df = materialize(df, folder.path)
        self._tables.append((materialized_df, folder))
        return materialized_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete intermediate tables early, ignoring DataFrames not stored by this workspace."""
        for table, folder in self._tables:
            if any(table is df for df in dfs):
                _delete_folder(folder)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for use after the ``with`` block exits."""
        with _eager_shuffle_cleanup(self.spark):
            return materialize(df)
