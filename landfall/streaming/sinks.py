"""Exactly-once Parquet sinks for ``foreachBatch``."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from landfall.operators.rows import no_rows
from landfall.sources.folders import Folder
from landfall.sources.versions import PartitionedDataset
from landfall.sources.workspace import Workspace


def drain(df: DataFrame) -> None:
    """Write a replayed batch to the no-op sink so that the streaming state still advances."""
    df.write.format("noop").mode("append").save()


class BatchFolderSink:
    """An append-only Parquet dataset with one folder per batch, committed by a marker file."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._root = Folder(spark, path)
        self._marks = self._root / "_complete"
        self._schema = StructType.fromDDL(schema)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(int(name) for name in self._marks.names() if name.isdigit())

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, leaving an already committed batch unchanged."""
        if (self._marks / str(batch_id)).exists():
            drain(df)
            return
        df.select(*self._schema.names).write.parquet(
            self.path_of(batch_id), mode="overwrite"
        )
        self._marks.mark(str(batch_id))

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            self.path_of(i)
            for i in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return no_rows(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def path_of(self, batch_id: int) -> str:
        """Return the output path of a batch."""
        return (self._root / f"batch={batch_id}").path


class IncrementalAggregateTable(PartitionedDataset):
    """An aggregate table that each batch updates by rewriting only the affected partitions.

    ``combine`` aggregates rows while preserving their schema. It must never merge rows from
    different partitions, and must be associative and commutative, like sum and max, so that the
    result does not depend on how the input was batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema, partition_expr)
        self._combine = combine

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table, unless it is already committed.

        Partition versions superseded by the previous batch are deleted, which gives readers a
        grace period of one batch.
        """
        if (last_batch_id := self.stamp()) is not None and batch_id <= last_batch_id:
            drain(df)
            return
        self.remove_superseded()
        with Workspace(df.sparkSession) as workspace:
            new_df = workspace.store(
                df.observe(metrics := Observation(), collect_set(self.part))
            )
            existing_df = self.read(*metrics.get.values())
            self.replace_parts(
                self._combine(existing_df.unionByName(new_df)), stamp=batch_id
            )
