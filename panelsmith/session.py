"""Spark session creation and default job configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults for sessions created by this package. A group applies only if the deployment sets none of its keys.
# Jobs never modify the configuration of a caller-provided session.
JOB_DEFAULTS = (
    # Measurements compress to a few bytes per row and sample vectors fan out about 100x, so even a megabyte is
    # expensive to process. These lower bounds spread modest inputs across all cores and do not affect large ones.
    {"spark.sql.files.openCostInBytes": "256k"},
    {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"},
    # Size estimates also miss that fan-out, so broadcast only tiny tables on an estimate and leave the rest to AQE.
    {
        "spark.sql.autoBroadcastJoinThreshold": "256k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    },
    # Split skewed join keys, such as many identical vectors, even if that adds a downstream shuffle.
    {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"},
)

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs hundreds of similar queries. These settings avoid recompiling generated code and rendering
    # the full query plan after every stage.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# In local mode, GC throughput matters more than pause times, and Python workers do not need TCP sockets.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    local_settings = (
        LOCAL_SETTINGS if master and master.split("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("panelsmith").config(
        map={**SESSION_SETTINGS, **local_settings, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_job_defaults(spark)
    return spark


def apply_job_defaults(spark: SparkSession) -> None:
    """Apply each group in :data:`JOB_DEFAULTS` unless the session already sets one of its keys."""
    for group in JOB_DEFAULTS:
        if all(spark.conf.get(key, None) is None for key in group):
            for key, value in group.items():
                spark.conf.set(key, value)
