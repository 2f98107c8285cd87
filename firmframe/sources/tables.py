"""Batch and streaming readers for the Parquet tables, using their declared schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import DataStreamReader

from firmframe.schemas import TABLES
from firmframe.sources.folders import Location

_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet``, either a single file or a folder, from ``data_dir``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read page captures, defaulting ``final_url`` to ``url`` where it is null or missing."""
    captures_df = spark.read.schema(TABLES["page_captures"]).parquet(path)
    return captures_df.withColumn("final_url", coalesce("final_url", "url"))


def create_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that splits a backlog into micro-batches, so a restart reprocesses at most one.

    The default batch size is large enough to use every core. A batch always contains at least one file.
    """
    batch_bytes = (
        batch_bytes or spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    )
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read the table as a stream: existing files first, then new files as they arrive."""
    path = table_path(data_dir, name)
    if Location(spark, path).is_file():
        # The file source requires a folder or a glob pattern, so match the single file with a glob.
        path = posixpath.join(
            posixpath.dirname(path), f"{{{posixpath.basename(path)}}}"
        )
    return create_stream_reader(spark, batch_bytes).schema(TABLES[name]).parquet(path)
