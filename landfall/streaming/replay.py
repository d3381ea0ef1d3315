"""Replay a stored table through a streaming job, including a restart from its checkpoint."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, pmod

from landfall import settings
from landfall.sources.folders import Folder
from landfall.sources.inputs import InputTables
from landfall.sources.workspace import create_scratch_folder
from landfall.streaming.job import StreamJob, read_landing_stream

# The deliveries to move into the landing folder before each run of the job.
_DELIVERIES_BY_RUN = ((0, 1), (2,))

_BYTES_PER_PARTITION = 16 * 2**20


def _estimate_state_partitions(input_dir: Folder) -> int:
    """Estimate the number of state partitions from the core count and input size.

    Each partition commits a state store in every batch, so extra partitions add overhead.
    """
    spark = input_dir.spark
    estimate = max(
        spark.sparkContext.defaultParallelism, input_dir.size() // _BYTES_PER_PARTITION
    )
    return min(estimate, settings.get_shuffle_partitions(spark))


def replay(job: StreamJob, inputs: InputTables) -> DataFrame:
    """Stream the job's source table in three deliveries and return the job's result.

    The job processes two batches, stops, and restarts from its checkpoint for the third. Rows are
    assigned round-robin, so duplicates and related rows arrive in different batches, out of order.
    """
    source_df = inputs.table(job.source).select(*job.columns)
    scratch_dir = Folder(job.spark, create_scratch_folder(job.spark))
    staging_dir = scratch_dir / "outbox"
    landing_dir = (scratch_dir / "inbox").create()
    bucket = pmod(monotonically_increasing_id(), sum(map(len, _DELIVERIES_BY_RUN)))
    source_df.withColumn("delivery", bucket).write.partitionBy("delivery").parquet(
        staging_dir.path
    )
    partitions = _estimate_state_partitions(staging_dir)

    for deliveries in _DELIVERIES_BY_RUN:
        files_per_batch = 1
        for delivery_number in deliveries:
            delivery_dir = staging_dir / f"delivery={delivery_number}"
            if files := delivery_dir.names():
                files_per_batch = max(files_per_batch, len(files))
                delivery_dir.move_to(landing_dir / f"delivery-{delivery_number}")
        stream = read_landing_stream(
            job.spark, landing_dir.path, source_df.schema, files_per_batch
        )
        job.start(stream, partitions=partitions).awaitTermination()
    return job.read()
