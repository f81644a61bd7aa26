"""SparkSession factories with default configuration tuned for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches run the same plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each expression slows down plan construction in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_cluster_session(app_name: str) -> SparkSession:
    """A session for ``spark-submit``, which supplies the master, resources and ``spark.checkpoint.dir``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF)
        .getOrCreate()
    )


def create_local_session(
    cores: int | str = "*",
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a local-mode session for development and tests."""
    local_conf = {
        "spark.app.name": "tillstream",
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": "8",
    }
    return SparkSession.builder.config(
        map={**DEFAULT_SPARK_CONF, **local_conf, **(settings or {})}
    ).getOrCreate()
