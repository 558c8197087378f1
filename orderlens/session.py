"""SparkSession factory with the configuration the jobs are tuned for.

These settings do not affect results, so every job can also run in an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that take effect only at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The analyses share many stages, whose compiled code would be evicted from the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster configuration or `spark-submit`.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Duplicate rows compress very well, so a partition twice the median size may hold many times more rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer shuffled hash join over sort-merge join when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def create_session(
    app_name: str = "orderlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` extend and override the library defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, default in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark
