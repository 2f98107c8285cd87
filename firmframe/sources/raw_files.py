"""Readers that load folders of raw files with one row per file, for bulk processing jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_validate_utf8, xxhash64


def read_key_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read key files with the schema of the ``key_uploads`` table."""
    return _files(spark, path).toDF("upload_id", "file_name", "content")


def read_result_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with the schema of the ``result_files`` table; ``content`` is null for invalid UTF-8."""
    files_df = _files(spark, path).toDF("export_id", "file_name", "content")
    return files_df.withColumn(
        "content", try_validate_utf8(files_df.content.cast("string"))
    )


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's ID, path and binary content. The ID is a path hash, so it is stable across runs."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(xxhash64("path"), "path", "content")
    )
