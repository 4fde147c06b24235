"""SparkSession factories tuned for these jobs. Results do not depend on any of the settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A streaming micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With isolation on, each streaming query starts its own Python workers and recompiles classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session that uses the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName("sheetmill")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with ``cores`` worker threads."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.bindAddress": "127.0.0.1",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Split files of only a few megabytes so their row groups are read in parallel.
        "spark.sql.files.openCostInBytes": "256k",
    }
    return get_cluster_session({**local_settings, **(settings or {})})
