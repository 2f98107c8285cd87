"""Find records with duplicate keys in large datasets where most keys are unique."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from firmframe.llm.arrays import (
    to_list_array,
    find_runs,
    mix_hash64,
    rebatch_by_text_bytes,
)
from firmframe.llm.memory import limit_arrow_batches
from firmframe.operators.sizing import get_shuffle_partitions

# Number of records a task processes at a time, on both sides of the shuffle.
_RECORDS_PER_BLOCK = 400_000


def find_records_with_duplicate_keys(
    docs: DataFrame,
    make_records: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    n_records: int,
    distinct: bool = False,
) -> DataFrame:
    """Build records from batches of ``docs`` and return those whose key (the first column) is duplicated.

    ``n_records`` is the estimated total. With ``distinct``, identical records count as one, but may still
    be returned more than once. Records are packed into arrays for the single shuffle, which is much
    cheaper than shuffling rows. Each block sends one record per key to that key's bucket. The remaining
    records are known duplicates and are salted across buckets, so hot keys do not cause skew.
    """
    limit_arrow_batches(docs.sparkSession)
    n_buckets = max(get_shuffle_partitions(docs), n_records // _RECORDS_PER_BLOCK + 1)
    record_schema = StructType.fromDDL(schema)

    def partition_block(records: pa.Table) -> pa.RecordBatch:
        if distinct:
            records = records.group_by(
                record_schema.names, use_threads=False
            ).aggregate([])
        keys = records[0].to_numpy()
        is_first, is_duplicate = _duplicate_key_masks(keys)
        buckets = (
            mix_hash64(np.where(is_first, keys, keys + np.arange(len(keys))))
            % n_buckets
        )
        order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
        starts, _ = find_runs(buckets[order])
        bucketed = records.append_column("shared", pa.array(is_duplicate)).take(order)
        list_columns = {
            name: to_list_array(starts, bucketed[name].combine_chunks())
            for name in bucketed.column_names
        }
        return pa.record_batch(
            {"bucket": buckets[order[starts]].astype(np.int64), **list_columns}
        )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            partition_block,
            _coalesce_batches(map(make_records, rebatch_by_text_bytes(batches))),
        )

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        records = pa.table(
            {
                name: pc.list_flatten(bucket[name])
                for name in (*record_schema.names, "shared")
            }
        )
        if distinct:
            deduplicated = records.group_by(
                record_schema.names, use_threads=False
            ).aggregate([("shared", "any")])
            records = deduplicated.rename_columns({"shared_any": "shared"})
        _, is_duplicate = _duplicate_key_masks(records[0].to_numpy())
        return records.select(record_schema.names).filter(
            is_duplicate | records["shared"].to_numpy()
        )

    arrays_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>"
        for field in record_schema
    )
    # Sort deterministically so that a retried task produces the same blocks and bucket assignments.
    sorted_docs = docs.sortWithinPartitions(xxhash64(*docs.columns))
    packed = sorted_docs.mapInArrow(
        partition_batches, f"bucket long, {arrays_ddl}, shared array<boolean>"
    )
    return packed.groupBy("bucket").applyInArrow(select_duplicates, record_schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, n_records = [], 0
    for batch in batches:
        pending.append(batch)
        n_records += len(batch)
        if n_records >= _RECORDS_PER_BLOCK:
            yield pa.Table.from_batches(pending)
            pending, n_records = [], 0
    if n_records:
        yield pa.Table.from_batches(pending)


def _duplicate_key_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each key, and all occurrences of duplicate keys."""
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    is_first, is_duplicate = np.zeros((2, len(keys)), bool)
    is_first[order[starts]] = True
    is_duplicate[order] = np.repeat(lengths > 1, lengths)
    return is_first, is_duplicate
