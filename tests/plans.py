"""Helpers to inspect stage metrics and physical plans, including plans of intermediate writes."""

import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_CAPTURE_PLANS_KEY = "spark.landfall.test.watch"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return Spark's metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


class PlanRecorder:
    """Record write and checkpoint plans in watched sessions while the monkeypatch is active."""

    def __init__(self, spark: SparkSession, monkeypatch):
        self._plans = defaultdict(list)
        df_class = type(spark.range(0))
        write = df_class.write.fget
        checkpoint = df_class.checkpoint
        monkeypatch.setattr(
            df_class, "write", property(lambda df: write(self._noted(df)))
        )
        monkeypatch.setattr(
            df_class, "checkpoint", lambda df: checkpoint(self._noted(df))
        )

    def watch(self, spark: SparkSession) -> tuple[SparkSession, list[str]]:
        """Return a cloned session and the list that collects its batch and streaming plans."""
        session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
        session.conf.set("spark.sql.maxMetadataStringLength", "1000")
        session.conf.set(_CAPTURE_PLANS_KEY, capture_id := uuid.uuid4().hex)
        return session, self._plans[capture_id]

    def _noted(self, df: DataFrame) -> DataFrame:
        if capture_id := df.sparkSession.conf.get(_CAPTURE_PLANS_KEY, None):
            self._plans[capture_id].append(get_physical_plan(df))
        return df
