"""Readers and writers for the result CSV, which runs append to and cleaning overwrites.

The CSV is a folder with one numbered subfolder of part files per run, each file with its own header.
Records are in write order: by file name, then by position within the file. CSV from external tools is
also accepted, and is converted to this layout on the first write. All columns are read as strings,
because schema inference strips the leading zeros and plus signs that cleaning has to restore.
"""

import csv
import re
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StringType, StructField, StructType

from firmframe.functions.text import empty_to_null
from firmframe.operators.ordered import sort_globally, with_global_running_totals
from firmframe.sources.folders import Location
from firmframe.sources.foreign_csv import read_foreign_csv

# Quotes are escaped by doubling, and whitespace is never trimmed. Multiline CSV files are not
# splittable, so the number of records per file is capped.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "maxRecordsPerFile": 1_000_000,
}
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
    "recursiveFileLookup": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Temporary column for sorting records in write order.
_SORT_KEY_COLUMN = "_place_in_csv"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV with a header, configured so that values round-trip unchanged."""
    return df.write.format("csv").options(**_WRITE_OPTIONS)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all records, unordered, as string columns named by the header; empty and missing cells are null.

    A record with more cells than the header, an unclosed quote, mismatched headers or a legacy
    encoding fails the job, because continuing would drop or misalign values.
    """
    return _read_with_sort_key(spark, path).drop(_SORT_KEY_COLUMN)


def read_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read the records in write order, so that a CSV written from them preserves that order."""
    return sort_globally(_read_with_sort_key(spark, path), _SORT_KEY_COLUMN).drop(
        _SORT_KEY_COLUMN
    )


def read_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read the records with their 1-based ``position`` in write order."""
    return with_global_running_totals(
        _read_with_sort_key(spark, path), [_SORT_KEY_COLUMN], position=lit(1)
    ).drop(_SORT_KEY_COLUMN)


def read_part_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`csv_writer`, which Spark's built-in CSV reader can parse safely."""
    schema = StructType(
        [
            StructField(name, StringType())
            for name in _read_header(Location(spark, path))
        ]
    )
    return spark.read.options(**_READ_OPTIONS).csv(path, schema=schema)


def read_first_records(
    spark: SparkSession, path: str, limit: int, columns: Sequence[str]
) -> list[Row]:
    """Return the first ``limit`` records of a CSV written by this module, reading only the files needed."""
    rows: list[Row] = []
    for file in _iter_data_files(Location(spark, path).current()):
        rows += (
            read_part_files(spark, file.path).select(*columns).take(limit - len(rows))
        )
        if len(rows) == limit:
            break
    return rows


def append_results_csv(df: DataFrame, path: str, run_name: str | None = None) -> bool:
    """Atomically append the records, aligned to the existing header, without deduplicating.

    Passing ``run_name`` makes the append idempotent: if that run is already committed, nothing is
    written and False is returned, even after the CSV has been overwritten.
    """
    spark = df.sparkSession
    run_name = validate_run_name(run_name or uuid.uuid4().hex)
    target = Location(spark, path)
    target.finish_replacement()
    if not list_run_names(spark, path) and any(_iter_data_files(target)):
        overwrite_results_csv(read_in_order(spark, path), path, "imported")
    committed_runs = list_run_names(spark, path)
    if run_name in committed_runs:
        return False
    if committed_runs:
        df = _align_to_header(df, _read_header(target))
    return (target / _format_run_folder(len(committed_runs), run_name)).create(
        csv_writer(df).save
    )


def overwrite_results_csv(
    df: DataFrame, path: str, run_name: str = "rewritten"
) -> None:
    """Overwrite the CSV with ``df``, which may itself be derived from that CSV."""
    spark = df.sparkSession
    committed_runs = list_run_names(spark, path)

    def write_version(folder: str) -> None:
        csv_writer(df).save(
            f"{folder}/{_format_run_folder(len(committed_runs), validate_run_name(run_name))}"
        )
        # Keep an empty marker folder for each committed run so that appends stay idempotent.
        for run_index, name in enumerate(committed_runs):
            Location(
                spark, f"{folder}/{_format_run_folder(run_index, name)}"
            ).make_folder()

    Location(spark, path).replace(write_version)


def list_run_names(spark: SparkSession, path: str) -> list[str]:
    """Return the run names of all committed appends and overwrites, oldest first."""
    matches = (
        re.fullmatch(r"\d{8}-(.+)", name)
        for name in Location(spark, path).current().names()
    )
    return [match[1] for match in matches if match]


def validate_run_name(run_name: str) -> str:
    if not re.fullmatch(r"[\w.-]+", run_name):
        raise ValueError(
            f"A run name takes letters, digits, '_', '.' and '-' only: {run_name!r}"
        )
    return run_name


def _format_run_folder(run_index: int, run_name: str) -> str:
    return f"{run_index:08d}-{run_name}"


def _iter_data_files(source: Location) -> Iterator[Location]:
    if source.is_file():
        yield source
    else:
        for name in source.names():
            yield from _iter_data_files(source / name)


def _read_with_sort_key(spark: SparkSession, path: str) -> DataFrame:
    source = Location(spark, path).current()
    if list_run_names(spark, path):
        # Each part file is read by a single task, so IDs increase monotonically within it.
        sort_key = struct(
            "_metadata.file_path", monotonically_increasing_id().alias("record")
        )
        return read_part_files(spark, source.path).withColumn(
            _SORT_KEY_COLUMN, sort_key
        )
    header, records_df = read_foreign_csv(spark, source.path)
    columns = (
        empty_to_null(get("cells", index)).alias(name)
        for index, name in enumerate(_disambiguate_column_names(header))
    )
    return records_df.select(*columns, records_df.place.alias(_SORT_KEY_COLUMN))


def _read_header(source: Location) -> list[str]:
    for file in _iter_data_files(source):
        for header in filter(None, csv.reader(file.lines())):
            return header
    raise FileNotFoundError(f"No CSV with a header at {source.path}")


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def _disambiguate_column_names(header: list[str]) -> list[str]:
    """Append the column index to empty and duplicate header names, which Spark cannot handle."""
    names: list[str] = []
    for index, name in enumerate(header):
        needs_suffix = not name or name.lower() in map(str.lower, names)
        names.append(f"{name}_{index}" if needs_suffix else name)
    return names


def _align_to_header(df: DataFrame, header: list[str]) -> DataFrame:
    unknown_columns = [name for name in df.columns if name not in header]
    if unknown_columns:
        raise ValueError(
            f"The result CSV has no column for: {', '.join(unknown_columns)}"
        )
    columns_by_name = {name: _quoted_column(name) for name in df.columns}
    null_column = lit(None).cast("string")
    return df.select(
        *(columns_by_name.get(name, null_column).alias(name) for name in header)
    )
