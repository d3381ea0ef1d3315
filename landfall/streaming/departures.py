"""Match arrivals to their departure reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, count, expr, lit, when
from pyspark.sql.types import StructType

from landfall import settings
from landfall.functions import records as fields
from landfall.operators.joins import doubly_salted_join
from landfall.operators.rows import no_rows, select_with_pushdown_barrier
from landfall.sources.folders import Folder
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import Workspace, create_scratch_folder
from landfall.streaming.job import StreamJob, deduplicate_stream
from landfall.streaming.replay import replay
from landfall.streaming.sinks import BatchFolderSink

# A departure report only matches if it is sent within this many days after the arrival message.
MAX_REPORT_DELAY_DAYS = 30

# Upper bound on the size of one integer key in a broadcast hash table.
_BYTES_PER_KEY = 64

_EVENT_SCHEMA = (
    "delivery_id bigint, sent_at timestamp_ntz, cicid bigint, departure_date date,"
    " period int, batch bigint"
)


def _pairs(arrival_events: DataFrame, report_events: DataFrame) -> DataFrame:
    """Join the arrivals in ``arrival_events`` to the departure reports in ``report_events``.

    The join keys are ``cicid`` and the ``sent_at`` period, with each arrival exploded into its own
    period and the next. This avoids joining an event to the entire history of its key.
    """
    reports = report_events.filter("departure_date IS NOT NULL")
    arrivals = arrival_events.filter("departure_date IS NULL").selectExpr(
        "cicid",
        "explode(array(period, period + 1)) AS period",
        "delivery_id AS arrival_id",
        "sent_at AS announced_at",
    )
    deadline = f"announced_at + INTERVAL {24 * MAX_REPORT_DELAY_DAYS} HOURS"
    return (
        doubly_salted_join(reports, arrivals, ["cicid", "period"])
        .filter(f"sent_at BETWEEN announced_at AND {deadline}")
        .selectExpr("arrival_id", "delivery_id AS report_id", "cicid", "departure_date")
    )


class MatchDeparturesJob(StreamJob):
    """Matches each new arrival to all its on-time departure reports, regardless of delivery order.

    Events are logged to Parquet because the state of a stream-stream join could never be evicted.
    The log is partitioned by ``sent_at`` period, and a batch reads only its own and adjacent
    periods. Previous events are joined only to new events, never to each other again.
    """

    source = "arrival_feed"
    columns = ("delivery_id", "sent_at", "change_kind", "cicid", "depdate")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._log = Folder(spark, f"{folder}/events")
        self.pairs = BatchFolderSink(
            spark,
            f"{folder}/pairs",
            "arrival_id bigint, report_id bigint, cicid bigint, departure_date date",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return deduplicated arrivals (null ``departure_date``) and reports (non-null)."""
        events = select_with_pushdown_barrier(
            stream,
            "delivery_id",
            "sent_at",
            fields.record_key(),
            when(fields.is_correction(), fields.departure_date()).alias(
                "departure_date"
            ),
            fields.is_new_record().alias("is_arrival"),
        )
        valid_df = events.filter(
            "cicid IS NOT NULL AND (is_arrival OR departure_date IS NOT NULL)"
        )
        return deduplicate_stream(valid_df.drop("is_arrival"))

    def logged(self, periods: set[int] | None = None) -> DataFrame:
        """Read the event log for the given periods, or for all periods by default."""
        partition_dirs = {
            name for name in self._log.names() if name.startswith("period=")
        }
        if periods is not None:
            partition_dirs &= {f"period={period}" for period in periods}
        if not partition_dirs:
            return no_rows(self.spark, StructType.fromDDL(_EVENT_SCHEMA))
        reader = self.spark.read.schema(_EVENT_SCHEMA).option(
            "basePath", self._log.path
        )
        return reader.parquet(*((self._log / name).path for name in partition_dirs))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        period = expr(f"int(floor(unix_date(date(sent_at)) / {MAX_REPORT_DELAY_DAYS}))")
        with Workspace(self.spark) as workspace:
            new_df = workspace.store(
                batch.withColumns({"period": period, "batch": lit(batch_id)})
            )
            row_count, periods = new_df.agg(count("*"), collect_set("period")).first()
            # Use dynamic overwrite so that a replayed batch replaces only its own partitions.
            writer = new_df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                self._log.path, mode="overwrite", partitionBy=["period", "batch"]
            )

            nearby_df = self.logged(
                {period + offset for period in periods for offset in (-1, 0, 1)}
            )
            if row_count * _BYTES_PER_KEY <= settings.get_broadcast_threshold(
                self.spark
            ):
                # Broadcast a small batch's keys to prefilter the log and avoid shuffling all of it.
                nearby_df = nearby_df.join(
                    broadcast(new_df.select("cicid")), "cicid", "left_semi"
                )
            prior_df = nearby_df.filter(col("batch") < batch_id)
            self.pairs.write(
                _pairs(new_df, nearby_df).union(_pairs(prior_df, new_df)), batch_id
            )

    def read(self) -> DataFrame:
        """Return the matched pairs, plus each unmatched arrival with null report columns."""
        pairs = self.pairs.read()
        last_batch_id = max(self.pairs.batches(), default=-1)
        arrivals = self.logged().filter(
            f"departure_date IS NULL AND batch <= {last_batch_id}"
        )
        unmatched_df = arrivals.selectExpr("delivery_id AS arrival_id", "cicid").join(
            pairs.select("arrival_id").distinct(), "arrival_id", "left_anti"
        )
        return pairs.unionByName(unmatched_df, allowMissingColumns=True)


def run_stream_match_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through :class:`MatchDeparturesJob`."""
    return replay(
        MatchDeparturesJob(spark, create_scratch_folder(spark)),
        InputTables(spark, data_dir),
    )
