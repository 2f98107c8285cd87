"""A Parquet table that supports upserts in sequentially numbered batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firmframe.operators.joins import prefilter, get_prefilter_rejects
from firmframe.sources.folders import Location

_FULL, _CHANGES = "full", "changes"


class MergeTable:
    """A merge-on-read table backed by plain Parquet folders.

    ``combine_fn`` reduces rows of the table's schema to one row per key, and must give the same result
    regardless of how the rows are batched. Each batch is stored as a delta, which readers merge
    with the latest full snapshot; once ``max_changes`` deltas accumulate, the next batch compacts them
    into a new snapshot. The cost of writing a delta thus scales with the batch, not the table. Batches
    are committed atomically, and earlier folders are immutable. If ``key`` is set, snapshot rows
    unaffected by any delta are passed through without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine_fn: Callable[[DataFrame], DataFrame],
        key: str | None = None,
        max_changes: int = 16,
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema
        self._combine = combine_fn
        self._key = key
        self._max_changes = max_changes

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch, or an empty DataFrame if there is none."""
        active_versions = _get_active_versions(self._folder.names())
        snapshot_df = self._scan(active_versions[:1])
        return (
            self._changed(snapshot_df, self._scan(active_versions[1:]))
            if len(active_versions) > 1
            else snapshot_df
        )

    def merge(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Upsert ``df`` as ``batch_id`` (default: the next ID). Return False if it is already committed."""
        active_versions = _get_active_versions(self._folder.names())
        next_batch_id = (
            int(active_versions[-1].partition("-")[0]) + 1 if active_versions else 0
        )
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id < next_batch_id:
            return False
        version_type = (
            _CHANGES if 0 < len(active_versions) <= self._max_changes else _FULL
        )
        if active_versions and version_type == _FULL:
            output_df = self._changed(
                self._scan(active_versions[:1]),
                df.unionByName(self._scan(active_versions[1:])),
            )
        else:
            output_df = self._combine(df)
        return (self._folder / f"{batch_id:010d}-{version_type}").create(
            output_df.write.parquet
        )

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer need, for use by a retention policy."""
        versions = self._folder.names()
        return [
            f"{self._folder.path}/{version}"
            for version in versions[
                : len(versions) - len(_get_active_versions(versions))
            ]
        ]

    def _changed(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if self._key is None:
            return self._combine(snapshot_df.unionByName(changes_df))
        upserted_df = self._combine(
            prefilter(snapshot_df, changes_df, self._key).unionByName(changes_df)
        )
        return get_prefilter_rejects(snapshot_df, changes_df, self._key).unionByName(
            upserted_df
        )

    def _scan(self, versions: list[str]) -> DataFrame:
        paths = [f"{self._folder.path}/{version}" for version in versions]
        return self._spark.read.schema(self._schema).parquet(*paths)


def _get_active_versions(versions: list[str]) -> list[str]:
    """Return the latest full snapshot and the deltas after it."""
    return versions[
        max(
            (
                index
                for index, version in enumerate(versions)
                if version.endswith(_FULL)
            ),
            default=0,
        ) :
    ]
