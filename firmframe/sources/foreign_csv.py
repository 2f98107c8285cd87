"""A lossless, splittable reader for CSV files produced by external tools.

Spark's CSV reader supports one line separator per file, reads a multiline file in a single task,
and accepts unclosed quotes. This module reads files as text lines, so they stay splittable. Whether
a line starts inside quotes is derived from the preceding lines, each of which preserves, toggles or
resets the quote state. Records are then reassembled using the rules in :mod:`firmframe.functions.csv_text`.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    is_valid_utf8,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from firmframe.functions import csv_text
from firmframe.operators.ordered import GroupOrder
from firmframe.sources.workspace import (
    materialize,
    materialize_measured,
    scratch_tables,
)

_FILE_LINE_ORDER = GroupOrder("file", ["block", "line"])


def read_foreign_csv(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the header and the data records, each with its ``cells`` and a file-order sort key, ``place``.

    LF, CRLF and CR all terminate a record, and empty lines are skipped. Raises ``ValueError`` on invalid
    UTF-8, an unclosed quote, mismatched headers or a record with more cells than the header.
    """
    with scratch_tables() as retain:
        records_df, max_cells = materialize_measured(
            _parse_records(_read_lines(spark, path)), F.max(size("cells"))
        )
        first_records_df = records_df.groupBy("place.file").agg(
            F.min(struct("place", "cells")).alias("first")
        )
        headers_df = materialize(first_records_df.select("first.*"))
        headers = headers_df.select("cells").distinct().take(2)
        if not headers:
            raise FileNotFoundError(f"No CSV with a header at {path}")
        if len(headers) > 1:
            raise ValueError(f"The files in {path} have different headers")
        if max_cells > len(headers[0].cells):
            raise ValueError(f"A record in {path} has more cells than the header")
        return headers[0].cells, retain(records_df).join(
            retain(headers_df), "place", "left_anti"
        )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LF-delimited lines, with ``starts_inside`` flagging those that begin inside a quoted cell."""
    value = col("value")
    # A carriage return terminates a record, so like a comma it can precede a new cell.
    ends_in_quotes = partial(csv_text.ends_inside_quotes, delimiter=",\r")
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        "value",
        (value.contains('"') & ends_in_quotes(value)).alias("opens"),
        (~value.contains('"') | ends_in_quotes(concat(lit('"'), value))).alias("stays"),
    )
    opens_quote = col("opens")
    stays_quoted = col("stays")
    toggle_parity = col("n_swaps") % 2 == 1
    toggles_state = opens_quote & ~stays_quoted
    toggle_counts_df = _FILE_LINE_ORDER.with_running_totals(
        _FILE_LINE_ORDER.slice(lines_df), n_swaps=toggles_state.cast("int")
    )
    toggle_counts_df, n_invalid_utf8 = materialize_measured(
        toggle_counts_df, count_if(~is_valid_utf8(value))
    )
    if n_invalid_utf8:
        raise ValueError(f"{path} is not UTF-8")

    # The quote state is its value at the last reset, inverted once for each toggle since then.
    state_df = _FILE_LINE_ORDER.with_previous(
        toggle_counts_df,
        "last_set",
        when(opens_quote == stays_quoted, opens_quote != toggle_parity),
    )
    starts_inside = coalesce("last_set", lit(False)) != (toggle_parity != toggles_state)
    lines_df = materialize(state_df.withColumn("starts_inside", starts_inside))
    ends_inside = when(col("starts_inside"), stays_quoted).otherwise(opens_quote)
    eof_state_df = lines_df.groupBy("file").agg(
        max_by(ends_inside, struct(*_FILE_LINE_ORDER.order)).alias("inside")
    )
    if unclosed := eof_state_df.filter("inside").first():
        raise ValueError(f"{unclosed.file} has an open quote")
    return lines_df


def _parse_records(lines_df: DataFrame) -> DataFrame:
    numbered_df = _FILE_LINE_ORDER.with_running_totals(
        lines_df, number=(~lines_df.starts_inside).cast("int")
    )
    text_df = numbered_df.groupBy("file", "number").agg(
        _concat_ordered_lines().alias("text")
    )
    records_df = text_df.select(
        "*", posexplode(csv_text.find_records(text_df.text)).alias("part", "record")
    )
    sort_key = struct("file", "number", "part")
    return records_df.select(
        sort_key.alias("place"), csv_text.split_cells(records_df.record).alias("cells")
    )


def _concat_ordered_lines() -> Column:
    return array_join(
        sort_array(collect_list(struct(*_FILE_LINE_ORDER.order, "value"))).value, "\n"
    )
