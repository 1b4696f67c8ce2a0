"""SparkSession factory with the settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from flowgauge.storage import is_local

# These settings do not affect results, so every job also accepts a caller-provided session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Limit partition coalescing so that a small shuffle writing many files still uses all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs block on metrics delivered as listener events, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    spark_conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("flowgauge").config(map=spark_conf).getOrCreate()
    )
    if is_local(spark) and spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        # By default Spark runs one listing task per directory, which only helps on a cluster.
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark
