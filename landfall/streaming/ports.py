"""Streaming per-port aggregations: daily arrival counts and sessionization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from landfall.functions import records as fields
from landfall.operators.rows import select_with_pushdown_barrier
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import create_scratch_folder
from landfall.streaming.job import StreamJob, deduplicate_stream
from landfall.streaming.replay import replay
from landfall.streaming.sinks import IncrementalAggregateTable

# An arrival is late if it is reported more than this many days after the arrival date.
ON_TIME_THRESHOLD_DAYS = 3

# A port's session ends after more than this many hours of inactivity.
SESSION_GAP_HOURS = 6


class PortDailyCountsJob(StreamJob):
    """Counts new air arrivals per port and day. Late reports count toward their arrival date."""

    source = "arrival_feed"
    columns = ("delivery_id", "sent_at", "change_kind", "i94mode", "i94port", "arrdate")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = IncrementalAggregateTable(
            spark,
            f"{folder}/counts",
            "i94port string, arrival_date date, arrivals bigint, late_arrivals bigint,"
            " last_sent_at timestamp_ntz",
            "unix_date(arrival_date) div 30",
            self._per_port_and_day,
        )

    @staticmethod
    def _per_port_and_day(df: DataFrame) -> DataFrame:
        return df.groupBy("i94port", "arrival_date").agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("late_arrivals").alias("late_arrivals"),
            F.max("last_sent_at").alias("last_sent_at"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        air_arrivals = stream.filter(fields.is_new_record() & fields.is_air_travel())
        parsed_df = select_with_pushdown_barrier(
            air_arrivals, "delivery_id", "sent_at", fields.port(), fields.arrival_date()
        )
        return deduplicate_stream(parsed_df.filter("arrival_date IS NOT NULL"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        partial_aggregates = batch.selectExpr(
            "i94port",
            "arrival_date",
            "1L AS arrivals",
            f"bigint(datediff(date(sent_at), arrival_date) > {ON_TIME_THRESHOLD_DAYS}) AS late_arrivals",
            "sent_at AS last_sent_at",
        )
        self.counts.add(partial_aggregates, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each port's sessions that overlap or are at most ``SESSION_GAP_HOURS`` apart.

    Sessions that start in the same gap-sized time bucket always merge, so they are pre-aggregated.
    This leaves the window only a few rows per day to sort, even for the busiest port.
    """
    session_aggs = (
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("messages").alias("messages"),
    )
    day = expr("date(first_sent_at) AS day")
    time_bucket = expr(f"hour(first_sent_at) div {SESSION_GAP_HOURS} AS part")
    window = Window.partitionBy("i94port").orderBy("first_sent_at")
    max_prior_end = F.max("last_sent_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = expr(
        f"first_sent_at > heard_until + INTERVAL {SESSION_GAP_HOURS} HOURS"
    )
    return (
        sessions.groupBy("i94port", day, time_bucket)
        .agg(*session_aggs)
        .withColumn("heard_until", max_prior_end)
        .withColumn("session", count_if(is_new_session).over(window))
        .groupBy("i94port", "session")
        .agg(*session_aggs)
        .drop("session")
    )


class PortSessionsJob(StreamJob):
    """Sessionizes each port's messages. A late message can merge two existing sessions."""

    source = "arrival_feed"
    columns = ("delivery_id", "sent_at", "i94port")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sessions = IncrementalAggregateTable(
            spark,
            f"{folder}/sessions",
            "i94port string, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz,"
            " messages bigint",
            "pmod(hash(i94port), 16)",
            merge_sessions,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.filter("i94port <> ''").select(*self.columns))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        single_message_sessions = batch.selectExpr(
            "i94port",
            "sent_at AS first_sent_at",
            "sent_at AS last_sent_at",
            "1L AS messages",
        )
        self.sessions.add(single_message_sessions, batch_id)

    def read(self) -> DataFrame:
        return self.sessions.read()


def run_stream_port_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through :class:`PortDailyCountsJob`."""
    return replay(
        PortDailyCountsJob(spark, create_scratch_folder(spark)),
        InputTables(spark, data_dir),
    )


def run_stream_port_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed through :class:`PortSessionsJob`."""
    return replay(
        PortSessionsJob(spark, create_scratch_folder(spark)),
        InputTables(spark, data_dir),
    )
