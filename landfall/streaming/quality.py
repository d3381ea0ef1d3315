"""Streaming data quality checks for the arrival feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from landfall.functions.records import has_overlong_code, record_key
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import create_scratch_folder
from landfall.streaming.job import StreamJob, pre_aggregate_duplicates
from landfall.streaming.replay import replay
from landfall.streaming.sinks import IncrementalAggregateTable

_COUNT_COLUMNS = ("messages", "copies", "bad_keys", "too_long")


class FeedQualityJob(StreamJob):
    """Maintains a pass/fail result per sent date. Failures are reported but do not stop the job."""

    source = "arrival_feed"
    columns = ("delivery_id", "sent_at", "cicid", "i94port", "visatype")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self.report = IncrementalAggregateTable(
            spark,
            f"{folder}/report",
            f"sent_date date, {counts_ddl}, passed boolean",
            "year(sent_date)",
            self._per_day,
        )

    @staticmethod
    def _per_day(df: DataFrame) -> DataFrame:
        totals = df.groupBy("sent_date").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        return totals.withColumn("passed", expr("bad_keys = 0 AND too_long = 0"))

    def transform(self, stream: DataFrame) -> DataFrame:
        """Expand each input row into a message row and a receipt row used for counting.

        Messages are deduplicated. Receipts are pre-aggregated by day and then given a UUID, so they
        always survive deduplication and their ``copies`` sum to the number of rows received.
        """
        flagged_df = stream.select(
            expr("date(sent_at) AS sent_date"),
            "delivery_id",
            record_key().isNull().cast("int").alias("bad_key"),
            has_overlong_code().cast("int").alias("overlong"),
        )
        stack_expr = "stack(2, delivery_id, bad_key, overlong, NULL, 0, 0)"
        aggregated_df = pre_aggregate_duplicates(
            flagged_df.selectExpr(
                "sent_date", f"{stack_expr} (message, bad_keys, too_long)"
            )
        )
        keyed_df = aggregated_df.withColumn(
            "receipt", expr("if(message IS NULL, uuid(), NULL)")
        )
        return keyed_df.dropDuplicates(["message", "receipt"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.selectExpr(
            "sent_date",
            "bigint(message IS NOT NULL) AS messages",
            # The duplicate count is the number of rows received minus one per new message.
            "if(message IS NULL, copies, -1) AS copies",
            "bad_keys",
            "too_long",
            "boolean(NULL) AS passed",
        )
        self.report.add(counts, batch_id)

    def read(self) -> DataFrame:
        return self.report.read()


def run_stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through :class:`FeedQualityJob`."""
    return replay(
        FeedQualityJob(spark, create_scratch_folder(spark)),
        InputTables(spark, data_dir),
    )
