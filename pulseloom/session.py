"""Spark session configuration tuned for this workload. The library also works with any other session."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 timestamps have no statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:InitialRAMPercentage=15 -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a chmod process for every local file it writes.
    _LOCAL_JVM_OPTIONS += (
        " -Djdk.lang.Process.launchMechanism=vfork -XX:+UseTransparentHugePages"
    )


def local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return Spark settings for local mode, where opening and listing files is cheap."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master and resources come from ``spark-submit`` or ``overrides``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("pulseloom").config(map=settings).getOrCreate()
