"""Streaming jobs that clean the arrival feed and maintain the current state of each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when

from landfall.functions import records as fields
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import create_scratch_folder
from landfall.streaming.job import StreamJob, deduplicate_stream
from landfall.streaming.replay import replay
from landfall.streaming.sinks import BatchFolderSink, IncrementalAggregateTable

# Keys are assigned in increasing order, so a batch touches few key ranges. Distant ranges wrap
# around to share a partition.
_KEYS_PER_RANGE, _PARTS = 2**24, 4093


class CleanArrivalsJob(StreamJob):
    """Appends each air arrival message exactly once, no matter how late duplicates arrive."""

    source = "arrival_feed"
    columns = ("delivery_id", "change_kind", "cicid", "i94mode", "i94port", "visatype")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = BatchFolderSink(
            spark,
            f"{folder}/messages",
            "delivery_id bigint, change_kind string, cicid bigint, i94port string, visatype string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        cleaned = stream.filter(fields.is_air_travel() & ~fields.is_deletion()).select(
            "delivery_id",
            "change_kind",
            fields.record_key(),
            fields.port(),
            fields.visa_type(),
        )
        return deduplicate_stream(cleaned)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.messages.write(batch, batch_id)

    def read(self) -> DataFrame:
        return self.messages.read()


class CurrentArrivalsJob(StreamJob):
    """Maintains each record's latest message by event time (``sent_at``) and its message count.

    Deleted records are kept as tombstones so that an older, late message cannot restore them.
    """

    source = "arrival_feed"
    columns = (
        "delivery_id",
        "sent_at",
        "change_kind",
        "cicid",
        "i94port",
        "visatype",
        "depdate",
    )

    _DETAILS = ("withdrawn", "i94port", "visatype", "departure_date")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = IncrementalAggregateTable(
            spark,
            f"{folder}/records",
            "cicid bigint, sent_at timestamp_ntz, delivery_id bigint, withdrawn boolean,"
            " i94port string, visatype string, departure_date date, messages bigint",
            f"pmod(cicid div {_KEYS_PER_RANGE}, {_PARTS})",
            self._latest,
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = F.max(struct("sent_at", "delivery_id", *self._DETAILS)).alias("latest")
        records = df.groupBy("cicid").agg(latest, F.sum("messages").alias("messages"))
        return records.select("cicid", "latest.*", "messages")

    def transform(self, stream: DataFrame) -> DataFrame:
        is_upsert = ~fields.is_deletion()
        messages = select_with_pushdown_barrier(
            stream,
            fields.record_key(),
            "sent_at",
            "delivery_id",
            fields.is_deletion().alias("withdrawn"),
            when(is_upsert, fields.port()).alias("i94port"),
            when(is_upsert, fields.visa_type()).alias("visatype"),
            when(is_upsert, fields.departure_date()).alias("departure_date"),
        )
        return deduplicate_stream(messages.filter("cicid IS NOT NULL"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.records.add(batch.withColumn("messages", lit(1)), batch_id)

    def read(self) -> DataFrame:
        return self.records.read().drop("sent_at")


def run_stream_clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through :class:`CleanArrivalsJob`."""
    return replay(
        CleanArrivalsJob(spark, create_scratch_folder(spark)),
        InputTables(spark, data_dir),
    )


def run_stream_current_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through :class:`CurrentArrivalsJob`."""
    return replay(
        CurrentArrivalsJob(spark, create_scratch_folder(spark)),
        InputTables(spark, data_dir),
    )
