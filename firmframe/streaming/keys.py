"""Streaming jobs that process key lines."""

import hashlib
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from firmframe.functions.times import periods_since_epoch
from firmframe.operators import lookup
from firmframe.operators.joins import prefilter
from firmframe.operators.keys import clean_keys
from firmframe.operators.timeline import MAX_CAPTURE_DELAY, join_first_capture_after
from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.schemas import RESULT_COLUMNS, string_columns_ddl
from firmframe.sources.folders import Location
from firmframe.sources.merge_table import MergeTable
from firmframe.sources.workspace import materialize
from firmframe.streaming.batches import BatchLog, StreamJob

# The lookup table is partitioned by key hash so that a small batch reads only a few partitions.
_CAPTURES_PER_PARTITION = 5_000_000
_MAX_PARTITIONS = 4096


class IncrementalEnrichment(StreamJob):
    """Enriches incoming key lines from a static table of captures and writes each batch.

    ``origin`` is the DDL schema of the stream's provenance columns, which are kept in the output.
    All search results are precomputed into a lookup table stored with the job, so neither batches nor
    restarts read any HTML. The table is rebuilt only if the captures or the rules have changed.
    """

    def __init__(
        self,
        captures: DataFrame,
        folder: str,
        origin: str = "line_id bigint",
        rules: SiteRules = DEFAULT_RULES,
    ):
        super().__init__(captures.sparkSession, folder)
        self._captures = captures
        self._origin = StructType.fromDDL(origin).names
        self._rules = rules
        schema = f"{origin}, {string_columns_ddl(RESULT_COLUMNS)}"
        self.records = BatchLog(self.spark, f"{folder}/records", schema)

    @cached_property
    def _answers(self) -> tuple[DataFrame, Column]:
        """The lookup table for all keys with a search page, and its ``part`` partition expression."""
        # Captures with the same ID are identical, so the IDs are enough to fingerprint the table.
        n_captures, checksum = self._captures.agg(
            count("*"), F.sum(F.hash("page_id"))
        ).first()
        version = hashlib.sha256(
            repr((n_captures, checksum, self._rules)).encode()
        ).hexdigest()[:16]
        partition = pmod(
            F.hash("pib"),
            lit(min(_MAX_PARTITIONS, 1 + n_captures // _CAPTURES_PER_PARTITION)),
        )

        def write_lookup_table(path: str) -> None:
            keys = lookup.get_distinct_keys(
                lookup.get_search_captures(self._captures, self._rules)
            )
            records = lookup.to_result_record(
                lookup.look_up_fields(keys, self._captures, self._rules)
            )
            records.withColumn("part", partition).hint(
                "rebalance", "part"
            ).write.partitionBy("part").parquet(path)

        location = Location(self.spark, f"{self.folder}/answers/{version}")
        location.create(write_lookup_table)
        return (
            self.spark.read.schema(
                f"{string_columns_ddl(RESULT_COLUMNS)}, part int"
            ).parquet(location.path),
            partition,
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return clean_keys(lines.select(*self._origin, "value"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lookup_df, partition = self._answers
        partition_ids = batch_df.agg(collect_set(partition)).first()[0]
        candidates = prefilter(
            lookup_df.filter(lookup_df.part.isin(partition_ids)), batch_df, "pib"
        )
        records = lookup.join_lookup_results(batch_df, candidates).select(
            *self._origin, *RESULT_COLUMNS
        )
        self.records.append(records, batch_id)

    def read(self) -> DataFrame:
        return self.records.read()


class KeyRegister(StreamJob):
    """Maintains a running line count per key and appends each key to a work list when first seen."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.work_list = BatchLog(spark, f"{folder}/work_list", "pib string")
        self.register = MergeTable(
            spark,
            f"{folder}/register",
            "pib string, n_lines bigint, first_queued_at timestamp, last_queued_at timestamp",
            _aggregate_by_key,
            key="pib",
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        keys = clean_keys(lines).select("pib", lit(1), "queued_at", "queued_at")
        return keys.toDF("pib", "n_lines", "first_queued_at", "last_queued_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = materialize(_aggregate_by_key(batch_df))
        self.work_list.append(
            self.work_list.unseen(totals.select("pib"), "pib", batch_id), batch_id
        )
        self.register.merge(totals, batch_id)

    def read(self) -> DataFrame:
        return self.register.read()


class KeyCaptureDelay(StreamJob):
    """Joins the key line stream to the search capture stream, regardless of arrival order.

    A match is never final, since an earlier capture may arrive late. All events are therefore logged,
    each batch recomputes the matches close in time to its events, and each line keeps its earliest match.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: SiteRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self.events = BatchLog(
            spark,
            f"{folder}/events",
            "pib string, at timestamp, line_id bigint, page_id bigint",
        )
        self.matches = MergeTable(
            spark,
            f"{folder}/matches",
            "line_id bigint, pib string, queued_at timestamp, page_id bigint, captured_at timestamp",
            _get_earliest_matches,
            key="line_id",
        )

    def prepare(self, lines: DataFrame, captures: DataFrame) -> DataFrame:
        keys = clean_keys(lines).select("pib", lines.queued_at.alias("at"), "line_id")
        searches = lookup.get_search_captures(captures, self._rules).select(
            "pib", captures.captured_at.alias("at"), "page_id"
        )
        return keys.unionByName(searches, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.append(batch_df, batch_id)
        events = materialize(
            _filter_near_arrivals(self.events.read(), self.events.read_batch(batch_id))
        )
        keys = events.dropna(subset="line_id").withColumnRenamed("at", "queued_at")
        searches = events.dropna(subset="page_id").withColumnRenamed(
            "at", "captured_at"
        )
        self.matches.merge(join_first_capture_after(keys, searches), batch_id)

    def read(self) -> DataFrame:
        delay_us = unix_micros("captured_at") - unix_micros("queued_at")
        return (
            self.matches.read()
            .withColumn("delay_ms", floor(delay_us / 1000))
            .drop("captured_at")
        )


def _aggregate_by_key(totals: DataFrame) -> DataFrame:
    agg_df = totals.groupBy("pib").agg(
        F.sum("n_lines"), F.min("first_queued_at"), F.max("last_queued_at")
    )
    return agg_df.toDF(*totals.columns)


def _filter_near_arrivals(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return a superset of the events within ``MAX_CAPTURE_DELAY`` of a new event with the same key."""
    period_seconds = int(MAX_CAPTURE_DELAY.total_seconds())
    period = periods_since_epoch(col("at"), period_seconds)
    min_period, max_period = (
        bound or 0 for bound in new_events.agg(F.min(period), F.max(period)).first()
    )
    start, end = (
        timestamp_seconds(lit(n * period_seconds))
        for n in (min_period - 1, max_period + 2)
    )
    key_periods = new_events.select(
        "pib", explode(sequence(period - 1, period + 1)).alias("period")
    )
    events_in_range = events.filter(events.at.between(start, end)).withColumn(
        "period", period
    )
    return prefilter(events_in_range, key_periods, "pib", "period").drop("period")


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    capture = when(isnotnull("page_id"), struct("captured_at", "page_id"))
    earliest = matches.groupBy("line_id", "pib", "queued_at").agg(
        F.min(capture).alias("best")
    )
    return earliest.select(
        "line_id", "pib", "queued_at", "best.page_id", "best.captured_at"
    )
