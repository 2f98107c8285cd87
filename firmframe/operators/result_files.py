"""Process result CSV files stored as one table row per file, each with its own header.

Each file is validated, parsed and rewritten within its row, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    concat,
    exists,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from firmframe.functions import csv_text
from firmframe.functions.text import empty_to_null
from firmframe.operators.cleaning import AUDITS, REPAIRS
from firmframe.operators.frames import with_columns_once
from firmframe.schemas import REQUIRED_COLUMNS, STORED_COLUMNS

STATUS_OK = "ok"


def parse_result_files(files: DataFrame) -> DataFrame:
    """Parse each file, adding ``header``, ``records`` (arrays of cells) and ``status``.

    The status is the first match among 'empty', 'open_quote', 'missing_columns', 'extra_cells'
    and 'ok'. Short records, unknown columns and any column order are accepted.
    """
    lines, header = col("_lines"), col("header")
    data_lines = F.slice(lines, 2, size(lines))
    status = (
        when(header.isNull(), "empty")
        .when(csv_text.ends_inside_quotes(try_element_at(lines, lit(-1))), "open_quote")
        .when(
            size(array_except(lit(list(REQUIRED_COLUMNS)), header)) > 0,
            "missing_columns",
        )
        .when(
            exists("records", lambda cells: size(cells) > size(header)), "extra_cells"
        )
        .otherwise(STATUS_OK)
    )
    parsed = with_columns_once(
        with_columns_once(files, _lines=csv_text.split_records(files.content)),
        header=csv_text.split_cells(get(lines, 0)),
        records=transform(data_lines, lambda record: csv_text.split_cells(record)),
    )
    return parsed.withColumn("status", status).drop("_lines")


def validate_result_files(parsed: DataFrame) -> DataFrame:
    """Return each file's status and, for accepted files, the record count."""
    n_records = when(parsed.status == STATUS_OK, size("records").cast("long"))
    return parsed.select("export_id", "status", n_records.alias("n_records"))


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their original content and rejection reason."""
    return parsed.filter(parsed.status != STATUS_OK).select(
        "export_id", "file_name", parsed.status.alias("reason"), "content"
    )


def column_positions(header: Column) -> Column:
    """Return a struct with each known column's first zero-based index in the header, or -1 if absent."""
    indices = (
        (array_position(header, name) - 1).cast("int").alias(name)
        for name in STORED_COLUMNS
    )
    return struct(*indices)


def select_known_cells(cells: Column, positions: Column) -> list[Column]:
    """Return the nine known columns of a record, with null for missing or empty cells."""
    return [
        empty_to_null(get(cells, positions[name])).alias(name)
        for name in STORED_COLUMNS
    ]


def explode_file_records(parsed: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record, keeping unknown columns in ``other_cells``."""
    header, cells = col("header"), col("cells")
    columns = transform(
        header, lambda name, index: struct(name.alias("title"), index.alias("at"))
    )
    unknown_columns = F.filter(
        columns,
        lambda column: ~column.title.isin(*STORED_COLUMNS)
        | (array_position(header, column.title) <= column.at),
    )
    other_cells = transform(
        "unknown",
        lambda column: struct(
            column.title.alias("column"), get(cells, column.at).alias("value")
        ),
    )
    return (
        _filter_accepted_files(parsed)
        .withColumn("unknown", unknown_columns)
        .select(
            "export_id",
            "positions",
            "unknown",
            posexplode("records").alias("pos", "cells"),
        )
        .select(
            "export_id",
            (col("pos") + 1).cast("long").alias("record_no"),
            *select_known_cells(cells, col("positions")),
            other_cells.alias("other_cells"),
        )
    )


def clean_files(parsed: DataFrame) -> DataFrame:
    """Rewrite each accepted file with cleaned cells and report its issue counts before cleaning.

    The header, column order, record order and values of unknown columns are preserved.
    """
    positions = col("positions")

    def clean_cell(value: Column, index: Column) -> Column:
        result = value
        for name, repair in REPAIRS.items():
            result = when(index == positions[name], repair(value)).otherwise(result)
        return result

    def count_issues(column: str) -> Column:
        name, is_issue = AUDITS[column]
        issues = F.filter(
            "records", lambda cells: is_issue(get(cells, positions[column]))
        )
        return size(issues).cast("long").alias(name)

    records = transform("records", lambda cells: transform(cells, clean_cell))
    lines = transform(concat(array("header"), records), csv_text.join_cells)
    return _filter_accepted_files(parsed).select(
        "export_id",
        "file_name",
        concat(array_join(lines, "\n"), lit("\n")).alias("content"),
        size("records").cast("long").alias("n_rows"),
        *map(count_issues, AUDITS),
    )


def _filter_accepted_files(parsed: DataFrame) -> DataFrame:
    return parsed.filter(parsed.status == STATUS_OK).withColumn(
        "positions", column_positions(parsed.header)
    )
