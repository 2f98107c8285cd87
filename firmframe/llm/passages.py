"""Split texts into passages whose windows share an anchor (minimizer); see :mod:`firmframe.llm.repeated_text`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from firmframe.llm.arrays import (
    BATCH_BYTES,
    slice_by_budget,
    indices_within_ranges,
    digest_columns,
    get_string_buffers,
    run_start_mask,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BLOCK = 1 << 16

# A passage is keyed by the two halves of its digest.
PASSAGE_KEY_COLUMNS = ["high", "low"]
OCCURRENCE_SCHEMA = (
    "anchor long, high long, low long, doc_id long, content long, start int, length int"
)
EXTRACTED_PASSAGE_SCHEMA = (
    "group long, split boolean, high long, low long, copies long, text binary"
)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width`` consecutive bytes. Used only for partitioning, so collisions are harmless."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(data), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers, out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:-width]) * inverse_powers[
        : len(data) - width + 1
    ]


def _find_anchored_passages(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, first window index and window count of each passage in a text."""
    hashes = minimizers = rolling_hashes(data, window // 2)
    span = 1
    hashes_per_window = window - window // 2 + 1
    while step := min(span, hashes_per_window - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    is_start = run_start_mask(minimizers)
    # A run that continues past an occurrence of its anchor may repeat itself, so split it into two passages.
    split_points = (
        np.flatnonzero(
            (hashes[: len(minimizers) - 1] == minimizers[1:]) & ~is_start[1:]
        )
        + 1
    )
    if len(split_points):
        is_start[split_points[run_start_mask(minimizers[split_points])]] = True
    boundaries = np.append(np.flatnonzero(is_start), len(minimizers))
    return (
        minimizers[boundaries[:-1]],
        boundaries[:-1],
        boundaries[1:] - boundaries[:-1],
    )


def cut_passages(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return one occurrence row per passage. Every text must be at least ``window`` bytes long."""
    offsets, data = get_string_buffers(docs["text"])
    block_passages = []
    for doc_start, doc_end in zip(offsets.tolist(), offsets[1:].tolist()):
        for block_start in range(doc_start, doc_end - window + 1, _WINDOWS_PER_BLOCK):
            block = data[
                block_start : min(
                    doc_end, block_start + _WINDOWS_PER_BLOCK + window - 1
                )
            ]
            anchors, starts, lengths = _find_anchored_passages(block, window)
            block_passages.append((anchors, block_start + starts, lengths))
    anchors, starts, n_windows = map(np.concatenate, zip(*block_passages))
    # Periodic text produces long runs with one anchor. Split them so that a passage's windows all overlap.
    n_parts = -(-n_windows // window)
    run_idx = np.repeat(np.arange(len(starts)), n_parts)
    part_offsets = indices_within_ranges(n_parts) * window
    anchors, starts = anchors[run_idx], starts[run_idx] + part_offsets
    lengths = np.minimum(window, n_windows[run_idx] - part_offsets) + window - 1
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    keys = docs["key"].take(doc_idx)
    view = memoryview(data)
    return pa.record_batch(
        {
            "anchor": anchors.view(np.int64),
            **digest_columns(
                view[start : start + n]
                for start, n in zip(starts.tolist(), lengths.tolist())
            ),
            "doc_id": keys.field("doc_id"),
            "content": keys.field("content"),
            "start": (starts - offsets[doc_idx]).astype(np.int32),
            "length": lengths.astype(np.int32),
        }
    )


def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each text's ``requests`` into rows, replacing start and length with the passage's bytes."""
    for batch in batches:
        offsets, data = get_string_buffers(batch["text"])
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        starts = (
            offsets[batch["requests"].value_parent_indices()]
            + requests["start"].to_numpy()
        )
        lengths = requests["length"].to_numpy()
        for chunk in slice_by_budget(lengths, BATCH_BYTES):
            passages = [
                data[start : start + n].tobytes()
                for start, n in zip(starts[chunk], lengths[chunk])
            ]
            yield requests[chunk].drop_columns(["start", "length"]).append_column(
                "text", pa.array(passages)
            )
