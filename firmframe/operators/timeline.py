"""Event-time operators: sessionization and a forward as-of join from requests to captures."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from firmframe.functions.times import periods_since_epoch
from firmframe.operators.ordered import GroupOrder

SESSION_GAP = timedelta(minutes=30)
MAX_CAPTURE_DELAY = timedelta(hours=24)

_MICROSECOND = timedelta(microseconds=1)


def to_single_record_sessions(results: DataFrame) -> DataFrame:
    """Convert each saved record into a single-record session."""
    started_at, ended_at = (
        results.saved_at.alias(name) for name in ("started_at", "ended_at")
    )
    return results.select(
        "run_id", started_at, ended_at, lit(1).cast("long").alias("n_rows")
    )


def combine_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge sessions within a run that overlap or are at most ``gap`` apart.

    Sessions that start in the same time bucket of length ``gap`` always merge, so they are pre-aggregated.
    The window then processes at most one row per bucket, regardless of the run's record count.
    """
    session_aggs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_rows").alias("n_rows"),
    )
    time_bucket = periods_since_epoch(
        sessions.started_at, int(gap.total_seconds())
    ).alias("period")
    run_window = Window.partitionBy("run_id").orderBy("period")
    previous_end = F.max("ended_at").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("started_at") - unix_micros(previous_end)
    return (
        sessions.groupBy("run_id", time_bucket)
        .agg(*session_aggs)
        .withColumn("after_break", idle_micros > gap // _MICROSECOND)
        .withColumn("session", count_if("after_break").over(run_window))
        .groupBy("run_id", "session")
        .agg(*session_aggs)
        .drop("session")
    )


def join_first_capture_after(
    keys: DataFrame, searches: DataFrame, max_delay: timedelta = MAX_CAPTURE_DELAY
) -> DataFrame:
    """Join each key line to the earliest search for its key at or after ``queued_at``, within ``max_delay``.

    Unmatched lines get null ``page_id`` and ``captured_at``; ties go to the lowest ``page_id``. A range
    join would pair every line of a hot key with every search for it. Instead, both inputs are unioned
    and sorted per key by descending time, and each line takes the nearest preceding search in that order.
    """
    events = keys.select("pib", "line_id", keys.queued_at.alias("at")).unionByName(
        searches.select("pib", "page_id", searches.captured_at.alias("at")).distinct(),
        allowMissingColumns=True,
    )
    sort_keys = {
        "age": -unix_micros("at"),
        "is_line": isnotnull("line_id"),
        "reversed_id": bitwise_not(coalesce("line_id", "page_id")),
    }
    latest_first = GroupOrder("pib", list(sort_keys))
    search = when(~col("is_line"), struct("page_id", col("at").alias("captured_at")))
    with_next_search = latest_first.with_previous(
        latest_first.slice(events.withColumns(sort_keys)), "next", search
    )
    delay_micros = unix_micros("next.captured_at") - unix_micros("at")
    return (
        with_next_search.filter("is_line")
        .withColumn(
            "next", when(delay_micros <= max_delay // _MICROSECOND, col("next"))
        )
        .select("line_id", "pib", col("at").alias("queued_at"), "next.*")
    )
