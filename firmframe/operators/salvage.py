"""Recover records from result files that failed validation.

Handles four kinds of malformed input: an unexpected delimiter, a missing column, an unclosed quote
left by a crash, and a record appended to a truncated one without a line break.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    array_max,
    array_prepend,
    arrays_overlap,
    col,
    flatten,
    format_string,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    trim,
    when,
)

from firmframe.functions import csv_text
from firmframe.operators.frames import with_columns_once
from firmframe.operators.result_files import column_positions, select_known_cells
from firmframe.schemas import STORED_COLUMNS

DELIMITERS = (",", ";", "\t", "|")

# Matches a tax ID at the end of a cell, either in its original form or after numeric coercion.
_TRAILING_PIB_PATTERN = r"(?:[0-9]{7}\.0|0[0-9]{7}|(?<![0-9])[0-9]{7,8})\z"


def salvage_records(rejected: DataFrame) -> DataFrame:
    """Return one row per recoverable record in the rejected files.

    ``repair`` indicates reliability. 'intact' and 'unglued' records are complete. 'cut_short' records
    lack trailing cells and may end in a partial value. 'overlong' records have more cells than the
    header; the extra cells are kept in ``surplus`` because values may have shifted.
    """
    delimiter = col("delimiter")
    lines = col("lines")
    header = col("header")
    content = csv_text.strip_bom(col("content"))
    files = with_columns_once(rejected, delimiter=_detect_delimiter(content))
    files = with_columns_once(files, lines=_split_records_leniently(content, delimiter))
    files = with_columns_once(
        files, header=_parse_header_names(get(lines, 0), delimiter)
    )
    records = transform(
        F.slice(lines, 2, size(lines)),
        lambda line: struct(
            csv_text.split_cells(line, delimiter).alias("cells"),
            csv_text.ends_inside_quotes(line, delimiter).alias("cut"),
        ),
    )
    n_columns = col("width")
    positions = col("positions")
    cells = col("piece.cells")
    recovered = flatten(
        transform(
            records,
            lambda record: _split_concatenated_records(
                record, n_columns, positions.pib
            ),
        )
    )
    surplus = F.slice(cells, n_columns + 1, size(cells))
    return (
        files.filter(arrays_overlap(header, lit(list(STORED_COLUMNS))))
        .withColumns({"positions": column_positions(header), "width": size(header)})
        .select("*", posexplode(recovered).alias("pos", "piece"))
        .select(
            "export_id",
            (col("pos") + 1).cast("long").alias("record_no"),
            *select_known_cells(cells, positions),
            col("reason").alias("rejected_as"),
            "delimiter",
            "piece.repair",
            when(size(surplus) > 0, csv_text.join_cells(surplus)).alias("surplus"),
        )
    )


def _parse_header_names(line: Column, delimiter: Column) -> Column:
    return transform(
        csv_text.split_cells(line, delimiter), lambda name: lower(trim(name))
    )


def _detect_delimiter(content: Column) -> Column:
    """Return the delimiter that yields the most known header names; ties follow ``DELIMITERS`` order."""
    first_line = regexp_extract(content, r"[^\r\n]++", 0)
    known_columns = lit(list(STORED_COLUMNS))
    scored = transform(
        lit(list(DELIMITERS)),
        lambda delimiter, index: struct(
            size(
                array_intersect(
                    _parse_header_names(first_line, delimiter), known_columns
                )
            ),
            -index,
            delimiter.alias("mark"),
        ),
    )
    return array_max(scored).mark


def _split_records_leniently(content: Column, delimiter: Column) -> Column:
    """Split content into records, limiting an improperly closed quote to its own line."""
    quoted_pattern = rf'"{csv_text.QUOTED_TEXT}"(?![^%1$s\r\n])'
    cell_pattern = rf"(?>{quoted_pattern}|[^%1$s\r\n]*+)"
    record_pattern = format_string(
        rf"(?=[^\r\n]){cell_pattern}(?:[%1$s]{cell_pattern})*+", delimiter
    )
    return regexp_extract_all(content, record_pattern, 0)


def _split_concatenated_records(
    record: Column, n_columns: Column, pib_index: Column
) -> Column:
    """Split a line into one or two records, each a struct of ``cells`` and ``repair``.

    An appended record is complete, so it occupies the last ``n_columns`` cells. The first of these,
    the boundary cell, may start with the tail of the truncated record.
    """

    def make_record(cells: Column, repair: str) -> Column:
        return struct(cells.alias("cells"), lit(repair).alias("repair"))

    cells = record.cells
    n_extra = size(cells) - n_columns
    has_surplus = array_join(F.slice(cells, n_columns + 1, size(cells)), "") != ""

    # Assume a second record if its tax ID cell ends in a tax ID, or is empty and there are surplus values.
    pib_cell = get(cells, n_extra + pib_index)
    is_concatenated = (pib_index >= 0) & (
        pib_cell.rlike(_TRAILING_PIB_PATTERN) | (has_surplus & (pib_cell == ""))
    )
    boundary_cell = get(cells, n_extra)
    truncated_tail = when(
        pib_index == 0, regexp_replace(boundary_cell, _TRAILING_PIB_PATTERN, "")
    ).otherwise("")
    first = array_append(F.slice(cells, 1, n_extra), truncated_tail)
    second = array_prepend(
        F.slice(cells, n_extra + 2, n_columns),
        substr(boundary_cell, length(truncated_tail) + 1),
    )
    return (
        when(
            (n_extra > 0) & is_concatenated,
            array(make_record(first, "cut_short"), make_record(second, "unglued")),
        )
        .when(has_surplus, array(make_record(cells, "overlong")))
        .when(record.cut | (n_extra < 0), array(make_record(cells, "cut_short")))
        .otherwise(array(make_record(F.slice(cells, 1, n_columns), "intact")))
    )
