"""Find repeated windows within passage shards and across the shards of a split anchor."""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from firmframe.llm.arrays import (
    slice_by_budget,
    get_string_buffers,
    run_start_mask,
    find_runs,
    mix_hash64,
    rebatch_by_group,
)
from firmframe.llm.passages import PASSAGE_KEY_COLUMNS, rolling_hashes
from firmframe.llm.suffix_array import compute_lcp_array, merge_runs, build_suffix_array

# Each row holds either the offsets of a passage's first and last repeated windows, or a sorted run
# to merge within a bucket.
MATCH_SCHEMA = "bucket long, high long, low long, first long, last long, run binary"
_MATCH_ARROW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("bucket", "high", "low", "first", "last")),
        ("run", pa.binary()),
    ]
)


def _run_dtype(window: int) -> np.dtype:
    return np.dtype(
        [("prefix", f"S{window}"), ("high", "<i8"), ("low", "<i8"), ("at", "<i4")]
    )


def search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole passage groups into shards and search each shard for repeated windows."""
    for batch in rebatch_by_group(batches, "group"):
        offsets, _ = get_string_buffers(batch["text"])
        boundaries = np.append(find_runs(batch["group"].to_numpy())[0], len(batch))
        for groups in slice_by_budget(np.diff(offsets[boundaries]), shard_bytes):
            yield from _search_shard(
                batch[boundaries[groups.start] : boundaries[groups.stop]],
                window,
                n_buckets,
            )


def _search_shard(
    shard: pa.RecordBatch, window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    offsets, data = get_string_buffers(shard["text"])
    high, low, copies, is_split = (
        shard[name].to_numpy(False)
        for name in (*PASSAGE_KEY_COLUMNS, "copies", "split")
    )
    suffix_array = build_suffix_array(data)
    # Identical windows are adjacent in the suffix array and get the same ID.
    window_ids = np.cumsum(compute_lcp_array(data, suffix_array, window) < window)
    passage_idx = np.repeat(np.arange(len(shard)), np.diff(offsets))[suffix_array]
    in_bounds = suffix_array + window <= offsets[passage_idx + 1]
    suffix_array = suffix_array[in_bounds]
    window_ids = window_ids[in_bounds]
    passage_idx = passage_idx[in_bounds]
    positions = suffix_array - offsets[passage_idx]

    is_repeated = np.bincount(window_ids, copies[passage_idx])[window_ids] > 1
    yield _aggregate_match_bounds(
        high[passage_idx[is_repeated]],
        low[passage_idx[is_repeated]],
        positions[is_repeated],
    )

    to_merge = np.flatnonzero(run_start_mask(window_ids) & is_split[passage_idx])
    if len(to_merge):
        buckets = (
            mix_hash64(rolling_hashes(data, window)[suffix_array[to_merge]]) % n_buckets
        ).astype(np.int64)
        to_merge = to_merge[np.argsort(buckets, kind="stable")]
        buckets = np.sort(buckets)
        prefixes = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))[
            suffix_array[to_merge]
        ]
        fields = [
            prefixes,
            high[passage_idx[to_merge]],
            low[passage_idx[to_merge]],
            positions[to_merge],
        ]
        starts, _ = find_runs(buckets)
        sorted_runs = np.split(
            np.asarray(np.rec.fromarrays(fields, dtype=_run_dtype(window))), starts[1:]
        )
        yield _build_match_batch(
            bucket=buckets[starts], run=[run.tobytes() for run in sorted_runs]
        )


def merge_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Pass through within-shard matches, which must come first, then merge each bucket's sorted runs."""
    for batch in batches:
        yield batch.filter(batch["run"].is_null())
        if batch["run"].null_count < len(batch):
            rows = (
                row
                for run_batch in chain([batch], batches)
                for row in zip(run_batch["bucket"], run_batch["run"])
            )
            for _, bucket_rows in groupby(
                (row for row in rows if row[1].is_valid), key=itemgetter(0)
            ):
                sorted_runs = (
                    np.frombuffer(run.as_py(), _run_dtype(window))
                    for _, run in bucket_rows
                )
                for matches in filter(len, merge_runs(sorted_runs)):
                    yield _aggregate_match_bounds(
                        matches["high"], matches["low"], matches["at"]
                    )


def _aggregate_match_bounds(
    high: np.ndarray, low: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    """Return a match batch with the first and last repeated-window offset of each passage."""
    windows = pa.table({"high": high, "low": low, "at": positions.astype(np.int64)})
    bounds = windows.group_by(PASSAGE_KEY_COLUMNS, use_threads=False).aggregate(
        [("at", "min"), ("at", "max")]
    )
    high, low, first, last = (
        bounds[name].to_numpy() for name in (*PASSAGE_KEY_COLUMNS, "at_min", "at_max")
    )
    return _build_match_batch(bucket=high, high=high, low=low, first=first, last=last)


def _build_match_batch(**columns: np.ndarray | list) -> pa.RecordBatch:
    n_rows = len(columns["bucket"])
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type))
        for field in _MATCH_ARROW_SCHEMA
    ]
    return pa.record_batch(arrays, _MATCH_ARROW_SCHEMA)
