"""Parse and serialize CSV stored in a string column, where each row may have a different header.

Spark's CSV reader needs one schema for all files, and ``from_csv`` parses a single record. These
expressions split arbitrary text into records and cells. A cell that starts with a double quote is quoted
up to its closing quote; other quotes and all backslashes are literal. The patterns use possessive
quantifiers, so they run in linear time and constant stack space regardless of cell length. In a pattern,
``%1$s`` is a placeholder for the delimiter, which may vary by row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from firmframe.functions.text import all_matches, null_to_empty

# Matches the content of a quoted cell, excluding the enclosing quotes.
QUOTED_TEXT = '(?:[^"]++|"")*+'


def strip_bom(content: Column) -> Column:
    return when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )


def split_records(content: Column) -> Column:
    """Split a file's content into records, ignoring a leading byte-order mark."""
    return find_records(strip_bom(content))


def find_records(text: Column) -> Column:
    """Extract raw comma-separated records, skipping empty lines; LF, CRLF or CR terminates a record."""
    cell_pattern = rf'(?:"{QUOTED_TEXT}"?+)?+[^,\r\n]*+'
    return all_matches(text, rf"(?=[^\r\n]){cell_pattern}(?:,{cell_pattern})*+")


def ends_inside_quotes(record: Column, delimiter: Column | str = ",") -> Column:
    pattern = rf'\A(?:(?:"{QUOTED_TEXT}"|(?!"))[^%1$s]*+[%1$s])*+"{QUOTED_TEXT}\z'
    return regexp_like(record, format_string(pattern, lit(delimiter)))


def split_raw_cells(record: Column, delimiter: Column | str = ",") -> Column:
    """Split a record into raw cells, keeping quotes; an unclosed quote consumes the rest of the record."""
    delimiter_col = lit(delimiter)
    cell_pattern = format_string(
        f'((?:"{QUOTED_TEXT}"|"(?s:.*)(?=.))?+[^%1$s]*+)[%1$s]', delimiter_col
    )
    return regexp_extract_all(concat(record, delimiter_col), cell_pattern, 1)


def unquote(cell: Column) -> Column:
    """Unquote and unescape a quoted cell; other cells are returned unchanged."""
    quoted, suffix = (
        regexp_extract(cell, f'(?s)"({QUOTED_TEXT})"?(.*)', group) for group in (1, 2)
    )
    value = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(cell.startswith('"'), value).otherwise(cell)


def split_cells(record: Column, delimiter: Column | str = ",") -> Column:
    """Split a record into unquoted cell values."""
    unquoted = transform(split_raw_cells(record, delimiter), unquote)
    simple_split = split(record, concat(lit("\\"), lit(delimiter)))
    return when(record.contains('"'), unquoted).otherwise(simple_split)


def join_cells(values: Column) -> Column:
    """Serialize values as a comma-separated record that round-trips, writing nulls as empty cells."""

    def serialize_cell(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[",\r\n\ufeff]'), quoted).otherwise(
            null_to_empty(value)
        )

    # A single empty cell must be quoted to distinguish it from an empty line.
    is_single_empty = (size(values) == 1) & (null_to_empty(values[0]) == "")
    return when(is_single_empty, '""').otherwise(
        array_join(transform(values, serialize_cell), ",")
    )
