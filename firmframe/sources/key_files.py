"""Key files: UTF-8 text with one tax ID per line and no header.

A byte-order mark (BOM) is not whitespace, so it is preserved in its line, as in uploaded files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    split,
    validate_utf8,
    when,
)

from firmframe.sources.tables import create_stream_reader

# Source file and block offset of a line. Large files are split into blocks and read in parallel.
ORIGIN_SCHEMA = "key_file string, block_start bigint"

# Sort columns for the lines within a file.
LINE_ORDER = ("block_start", "line_id")

_BOM = "\ufeff"


def read_key_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a key file, or a folder of them, as lines with origin columns, ``value`` and ``line_id``.

    Invalid UTF-8 fails the job rather than producing a corrupted key.
    """
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("key_file"),
        col("_metadata.file_block_start").alias("block_start"),
        validate_utf8("value").alias("value"),
        monotonically_increasing_id().alias("line_id"),
    )
    bom_files_df = _find_files_with_bom(spark, path)
    if bom_files_df.isEmpty():
        return lines_df
    first_blocks_df = lines_df.filter(lines_df.block_start == 0)
    bom_lines_df = (
        first_blocks_df.groupBy("key_file")
        .agg(F.min("line_id").alias("line_id"))
        .join(bom_files_df, "key_file")
    )
    joined_df = lines_df.join(
        bom_lines_df.select("line_id", lit(_BOM).alias("mark")), "line_id", "left"
    )
    return joined_df.withColumn("value", concat_ws("", "mark", "value")).select(
        *lines_df.columns
    )


def stream_key_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from existing and new key files in a folder, reading each file as a single block."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files_df = (
        create_stream_reader(spark).format("binaryFile").schema(schema).load(folder)
    )
    lines = explode(
        split(validate_utf8(files_df.content.cast("string")), r"\r\n|\r|\n")
    )
    return files_df.select("path", lit(0).cast("long"), lines).toDF(
        "key_file", "block_start", "value"
    )


def write_key_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``value`` column as a new folder of key files."""
    lines_df.select("value").write.text(path)


def _find_files_with_bom(spark: SparkSession, path: str) -> DataFrame:
    """Detect a BOM by size: Spark strips it, so the byte count is three short (two without a final newline)."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path", "_metadata.file_size", "value"
    )
    n_missing_bytes = F.max("file_size") - F.sum(octet_length("value") + 1)
    size_diff_df = lines_df.groupBy(lines_df.file_path.alias("key_file")).agg(
        n_missing_bytes.alias("n_missing")
    )
    is_compressed = size_diff_df.key_file.rlike(
        r"\.(gz|bz2|deflate|lz4|snappy|zstd?)\z"
    )
    return size_diff_df.filter(when(size_diff_df.n_missing > 0, ~is_compressed)).select(
        "key_file"
    )
