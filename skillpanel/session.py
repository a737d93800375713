"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many stages explode compact arrays, so even small shuffle partitions can be expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile larger methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs with many steps would otherwise evict and recompile generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders trigger a remote lookup for every class used by generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or fetch a session. Sizing and ``spark.checkpoint.dir`` are left to the cluster."""
    builder = SparkSession.builder.appName("skillpanel")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()
