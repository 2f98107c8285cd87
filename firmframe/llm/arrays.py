"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from collections.abc import Buffer, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from firmframe.llm.memory import release_unused_memory

# Intermediate arrays take tens of bytes per byte of text, so this bounds a task's memory usage.
BATCH_BYTES = 1 << 20


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``budget``; an oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + budget, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` each. ``texts`` must not contain nulls."""
    return slice_by_budget(pc.binary_length(texts).to_numpy(), target_bytes)


def rebatch_by_text_bytes(
    batches: Iterator[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches so that each holds about ``target_bytes`` in its ``text`` column."""
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["text"], target_bytes)
    )
    release_unused_memory()


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets buffer, including the final end offset, and the data buffer of a string array."""
    _, offsets, data = (
        texts.cast(pa.large_binary()).take(np.arange(len(texts))).buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])


def flatten_nonempty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return the non-empty strings in order, with their parent list indices."""
    values = lists.flatten()
    is_nonempty = pc.binary_length(values).to_numpy() > 0
    return (
        values.filter(is_nonempty),
        pc.list_parent_indices(lists).to_numpy()[is_nonempty],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words with the indices of their source texts."""
    return flatten_nonempty(pc.ascii_split_whitespace(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def digest_columns(buffers: Iterable[Buffer]) -> dict[str, np.ndarray]:
    """Return a 128-bit hash of each buffer, split into the ``high`` and ``low`` columns."""
    halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, buffers)), "<i8")
    return {"high": halves[::2], "low": halves[1::2]}


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to start offsets (exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def indices_within_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each length ``n``."""
    return np.arange(lengths.sum()) - np.repeat(lengths_to_offsets(lengths), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each range."""
    return np.repeat(starts, lengths) + indices_within_ranges(lengths)


def to_list_array(starts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and the start offset of each list."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Groups must be of bounded size."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_runs(combined[key].to_numpy())[0][-1]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending
