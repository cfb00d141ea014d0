"""SparkSession factory with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Attendance compresses to about five bytes per row, so default-sized splits would hold tens of millions of rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    # Recording a Python call site for every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs generate far more classes than the default cache size of 100, and reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds session artifacts, and an isolated class loader slows every compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` override the defaults. Omit ``master`` when ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("ciranda").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
