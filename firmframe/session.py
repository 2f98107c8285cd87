"""SparkSession configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Processing 1 MB of compressed HTML costs far more than opening a file, so split small inputs too.
    "spark.sql.files.openCostInBytes": "512k",
    # Legacy INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One lookup generates more classes than the default limit of 100; loops and streams reuse them all.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing a Python call site for every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the spark-submit value applies."""
    builder = SparkSession.builder.appName("firmframe")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_SPARK_CONFIG, **(config_overrides or {})}
    ).getOrCreate()
