"""DataFrame utilities shared across operators."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Return the latest full row for each key according to ``order_by``, plus any extra aggregates.

    Uses an aggregation instead of a window, so partial aggregation reduces a skewed key to one row per
    task before the shuffle.
    """
    value_columns = [name for name in df.columns if name != key]
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("_last")
    grouped = df.groupBy(key).agg(latest_row, *extra_aggs)
    return grouped.select(key, "_last.*", *grouped.columns[2:])


def sum_where(amount: str, condition: Column) -> Column:
    """Return an aggregate expression that sums ``amount`` where ``condition`` holds. Other rows count as 0."""
    return F.sum(when(condition, col(amount)).otherwise(0))


def with_columns_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Spark inlines a regular column's expression into every downstream filter or lambda that references
    it. Generator output is not inlined.
    """
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return input_df.select("*", inline(array(struct(*aliased_columns))))


def build_range_predicates(column: str, boundaries: Sequence[int]) -> list[Column]:
    """Build predicates that split a non-null column into ``[lower, upper)`` ranges at ascending ``boundaries``."""
    below_boundary = [
        lit(False),
        *(col(column) < boundary for boundary in boundaries),
        lit(True),
    ]
    return [
        ~below_lower & below_upper
        for below_lower, below_upper in pairwise(below_boundary)
    ]


def build_id_range_predicates(df: DataFrame, column: str, parts: int) -> list[Column]:
    """Build predicates that split a non-null integer column into equal-width ranges."""
    if parts == 1:
        return [lit(True)]
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(column), F.max(column)).first()
    )
    return build_range_predicates(
        column,
        [min_id + (max_id - min_id + 1) * part // parts for part in range(1, parts)],
    )


def split_by_range(df: DataFrame, column: str, parts: int) -> list[DataFrame]:
    """Split a DataFrame into the ranges defined by :func:`build_id_range_predicates`."""
    return [
        df.filter(predicate)
        for predicate in build_id_range_predicates(df, column, parts)
    ]
