"""Base class and shared helpers for streaming jobs: query startup and deduplication."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landfall.operators.kernels import count_copies

# State is unbounded without a watermark, so keep it on disk and use changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream."""
    reader = spark.readStream.schema(schema)
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(path)


def pre_aggregate_duplicates(stream: DataFrame) -> DataFrame:
    """Combine duplicate rows map-side and record their count in ``copies``.

    Streaming ``dropDuplicates`` has no partial aggregation and would shuffle every duplicate of a
    row to the same task.
    """
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in stream.dtypes)
    return stream.mapInArrow(count_copies, f"{schema_ddl}, copies bigint")


def deduplicate_stream(
    stream: DataFrame, key_cols: Sequence[str] = ("delivery_id",)
) -> DataFrame:
    """Drop duplicates by ``key_cols``, however late they arrive. Only the keys are kept in state."""
    return (
        pre_aggregate_duplicates(stream).drop("copies").dropDuplicates(list(key_cols))
    )


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output under ``folder``."""

    #: The source table name and the columns that the job reads from it.
    source: str
    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform` output, which may be replayed after a crash."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, stream: DataFrame, every: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one.

        ``every`` is a trigger interval such as ``"1 minute"``. Without it, the query processes the
        available data and stops. The number of state ``partitions`` is fixed permanently on the
        first start and defaults to the session's shuffle partitions.
        """
        spark = stream.sparkSession
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # These settings can only be passed via the session conf, which a query copies on start.
        with _query_start_lock:
            conf = {
                key: spark.conf.get(key, value)
                for key, value in _STATE_STORE_DEFAULTS.items()
            }
            if partitions:
                conf["spark.sql.shuffle.partitions"] = str(partitions)
            with _temporary_spark_conf(spark, conf):
                return writer.start()
