"""Performance settings, read from the Spark session so they can be set with ``--conf``.

They only affect the execution strategy and never change results.
"""

from pyspark.sql import SparkSession

BROADCAST_THRESHOLD_CONF = "spark.landfall.broadcastBytes"
HOT_KEY_THRESHOLD_CONF = "spark.landfall.hotKeyRows"
MAX_EDGES_PER_TASK_CONF = "spark.landfall.taskLinks"
ROWS_PER_TASK_CONF = "spark.landfall.taskRows"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_THRESHOLD_CONF, str(64 * 2**20)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a hot key is worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, "5000"))


def get_max_edges_per_task(spark: SparkSession) -> int:
    """Return the maximum number of graph edges a task holds in memory at once."""
    return int(spark.conf.get(MAX_EDGES_PER_TASK_CONF, "1000000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target rows per task, used when counting values and sizing CSV files."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
