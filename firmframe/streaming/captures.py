"""Streaming jobs that process page captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from firmframe.functions.times import utc_hour
from firmframe.operators.frames import get_latest_per_key
from firmframe.operators.monitoring import extract_profile_records
from firmframe.operators.pages import is_blocked
from firmframe.rules import DEFAULT_RULES, SiteRules
from firmframe.schemas import PROFILE_FIELDS, string_columns_ddl
from firmframe.sources.merge_table import MergeTable
from firmframe.sources.workspace import materialize
from firmframe.streaming.batches import BatchLog, StreamJob

_HEALTH_COUNT_COLUMNS = ("n_captures", "n_blocked", "n_failed")


class CurrentProfiles(StreamJob):
    """Maintains one record per profile, extracted from its latest usable capture."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: SiteRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self.profiles = MergeTable(
            spark,
            f"{folder}/profiles",
            f"url string, page_id bigint, captured_at timestamp, {string_columns_ddl(PROFILE_FIELDS)}",
            lambda records: get_latest_per_key(
                records, "url", ["captured_at", "page_id"]
            ),
            key="url",
        )

    def prepare(self, captures: DataFrame) -> DataFrame:
        return extract_profile_records(captures, self._rules)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profiles.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.profiles.read()


class CaptureHealth(StreamJob):
    """Counts the captures per UTC hour that were blocked by the sign-up wall or failed to load.

    Captures are deduplicated against a log of all page IDs, however late a duplicate arrives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: SiteRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self.counted = BatchLog(spark, f"{folder}/counted", "page_id bigint")
        counts_ddl = ", ".join(f"{name} bigint" for name in _HEALTH_COUNT_COLUMNS)
        self.hours = MergeTable(
            spark,
            f"{folder}/hours",
            f"hour_start timestamp, {counts_ddl}",
            _sum_by_hour,
        )

    def prepare(self, captures: DataFrame) -> DataFrame:
        blocked = is_blocked(self._rules)
        return captures.select(
            "page_id",
            utc_hour(captures.captured_at).alias("hour_start"),
            blocked.cast("long").alias("n_blocked"),
            (~blocked & isnull("html")).cast("long").alias("n_failed"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_captures = self.counted.unseen(
            materialize(batch_df.distinct()), "page_id", batch_id
        )
        self.hours.merge(
            _sum_by_hour(new_captures.withColumn("n_captures", lit(1))), batch_id
        )
        self.counted.append(new_captures.select("page_id"), batch_id)

    def read(self) -> DataFrame:
        n_unusable = col("n_blocked") + col("n_failed")
        return self.hours.read().withColumn(
            "unusable_share", n_unusable / col("n_captures")
        )


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _HEALTH_COUNT_COLUMNS)
    )
