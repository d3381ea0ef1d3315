"""SparkSession setup for the CLI. Library code uses the session supplied by the caller."""

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    # Checkpoints only hold intermediate results, so clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "landfall") -> SparkSession.Builder:
    """Return a builder that leaves master, memory and partition settings to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_CONFIG)
