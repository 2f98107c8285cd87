"""Streaming jobs that process result records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from firmframe.functions.cleaning import is_valid_pib
from firmframe.operators.cleaning import AUDITS, audit_results, clean_results
from firmframe.operators.timeline import to_single_record_sessions, combine_sessions
from firmframe.schemas import STORED_COLUMNS, string_columns_ddl
from firmframe.sources.merge_table import MergeTable
from firmframe.streaming.batches import BatchLog, StreamJob


class ResultCleaner(StreamJob):
    """Cleans and audits all incoming records, and quarantines those without a valid tax ID."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"row_id bigint, {string_columns_ddl(STORED_COLUMNS)}"
        self.clean = BatchLog(spark, f"{folder}/clean", schema)
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", schema)
        count_columns = ["n_rows", *(name for name, _ in AUDITS.values())]
        self.audit = MergeTable(
            spark,
            f"{folder}/audit",
            ", ".join(f"{name} bigint" for name in count_columns),
            lambda audits: audits.agg(
                *(F.sum(name).alias(name) for name in count_columns)
            ),
        )

    def prepare(self, results: DataFrame) -> DataFrame:
        return results.select("row_id", *STORED_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = clean_results(batch_df)
        is_valid = is_valid_pib(col("pib"))
        self.clean.append(cleaned_df.filter(is_valid), batch_id)
        self.quarantine.append(cleaned_df.filter(~is_valid), batch_id)
        self.audit.merge(audit_results(batch_df), batch_id)

    def read(self) -> DataFrame:
        clean_df, quarantine_df = (
            table.read().select(
                "row_id", lit(name).alias("destination"), *STORED_COLUMNS
            )
            for name, table in (("clean", self.clean), ("quarantine", self.quarantine))
        )
        return clean_df.union(quarantine_df)


class RunSessions(StreamJob):
    """Sessionizes each run's records; a late record may extend a session or merge two sessions."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sessions = MergeTable(
            spark,
            f"{folder}/sessions",
            "run_id bigint, started_at timestamp, ended_at timestamp, n_rows bigint",
            combine_sessions,
        )

    def prepare(self, results: DataFrame) -> DataFrame:
        return to_single_record_sessions(results)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.sessions.read()
