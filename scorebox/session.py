"""SparkSession builders. These are optional: the library also works with any existing session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.app.name": "scorebox",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use small input partitions: match documents compress so well that a few MB can occupy many cores.
    "spark.sql.files.openCostInBytes": str(256 << 10),
    "spark.sql.files.maxPartitionBytes": str(32 << 20),
    # Allow bucketed joins of stored tables when the join keys are a superset of the bucket key.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs the same few plans for several tables and seasons, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}
_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    # First-touch page faults are expensive, so tune the JVM to reuse memory.
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        " -Xms3g -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "2m",
    # Even a small table has one file per bucket per season, so keep its writes parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.artifact.isolation.enabled": "false",
}


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session in UTC, with one shuffle partition per core and no web UI."""
    local_settings = {**_LOCAL_SETTINGS, "spark.sql.shuffle.partitions": str(cores)}
    builder = SparkSession.builder.master(f"local[{cores}]")
    return builder.config(
        map={**_SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()


def get_cli_session() -> SparkSession:
    """Return the ``spark-submit`` session, falling back to the active session or a local one."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.config(map=_SETTINGS).getOrCreate()
    return SparkSession.getActiveSession() or local_session(os.cpu_count() or 1)
