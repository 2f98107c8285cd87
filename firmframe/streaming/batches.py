"""Shared streaming components: the base job class, micro-batch storage and cross-batch deduplication."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmframe.operators.joins import prefilter
from firmframe.sources.folders import Location
from firmframe.sources.workspace import scratch_tables


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder.

    Spark replays interrupted micro-batches. Each table skips batches it has already committed, which
    gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last stored batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with an ``availableNow`` trigger, or on an ``every`` interval like '1 minute'."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._store_and_tidy)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables():
            self.store(batch_df, batch_id)


class BatchLog:
    """An append-only Parquet table with one ``batch=N`` partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._folder = Location(spark, path)
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        (self._folder / f"batch={batch_id}").create(df.write.parquet)

    def read(self) -> DataFrame:
        paths = [self._folder.path] if self._folder.exists() else []
        return (
            self._folder.spark.read.schema(self._schema).parquet(*paths).drop("batch")
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        reader = self._folder.spark.read.schema(self._schema)
        return reader.parquet(f"{self._folder.path}/batch={batch_id}")

    def unseen(self, df: DataFrame, key: str, batch_id: int) -> DataFrame:
        """Return the rows whose key is not in any earlier batch. ``df`` should be materialized.

        The log is not shuffled. If keys increase over time, predicate pushdown skips most of it.
        """
        if not self._folder.names():
            return df
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        log_df = self._folder.spark.read.schema(f"{self._schema}, batch long").parquet(
            self._folder.path
        )
        seen_keys = log_df.filter(
            (log_df.batch < batch_id) & log_df[key].between(min_key, max_key)
        ).select(key)
        return df.join(prefilter(seen_keys, df, key), key, "left_anti")
