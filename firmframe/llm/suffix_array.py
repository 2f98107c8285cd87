"""Build a shard's suffix array and longest common prefix (LCP) array, and merge sorted runs."""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from firmframe.llm.arrays import find_runs

# Kasai's algorithm is vectorized across lanes that each cover this many consecutive positions.
_LANE_WIDTH = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling (Larsson and Sadakane, "Faster Suffix Sorting").

    Suffixes with the same first ``depth`` bytes form a group, ranked by its position in the sort
    order. Each pass sorts only the groups that still have multiple members, using the rank of the
    suffix ``depth`` bytes ahead, which doubles the depth.
    """
    n = len(data)
    keys, depth = _pack_prefixes(data)
    suffix_array = np.arange(n)
    positions = np.arange(n)
    # The extra entry is the empty suffix, which sorts first.
    ranks = np.zeros(n + 1, np.int64)
    while len(positions):
        key_order = np.argsort(keys)
        suffixes = suffix_array[positions] = suffix_array[positions[key_order]]
        starts, sizes = find_runs(keys[key_order])
        new_ranks = ranks[suffixes] = np.repeat(positions[starts] + 1, sizes)
        unsorted = np.flatnonzero(np.repeat(sizes > 1, sizes))
        positions = positions[unsorted]
        keys = new_ranks[unsorted] * (n + 1) + ranks.take(
            suffixes[unsorted] + depth, mode="clip"
        )
        depth *= 2
    return suffix_array


def _pack_prefixes(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack as many leading bytes of each suffix as fit into an int64; return the keys and prefix length."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    bits = max(1, int(codes[-1]).bit_length())
    depth = 63 // bits
    symbols = np.append(codes[data], np.zeros(depth, np.int64))
    keys = np.zeros(len(data), np.int64)
    for offset in range(depth):
        keys <<= bits
        keys |= symbols[offset : offset + len(data)]
    return keys, depth


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array, capped at ``limit``.

    Uses the algorithm of Kasai et al.: in text order, each LCP is at most one byte shorter than the
    previous one, so the comparison can resume from that offset.
    """
    n = len(data)
    predecessors = np.empty(n, np.int64)
    predecessors[suffix_array] = np.append(n, suffix_array[:-1])
    max_lcp = np.minimum(limit, n - np.maximum(predecessors, np.arange(n)))
    padded = np.append(data, np.zeros(limit + 8, np.uint8))
    short_windows, long_windows = (
        sliding_window_view(padded, width) for width in (8, limit)
    )
    lcp = np.zeros(n, np.int64)
    n_matched = np.zeros(n // _LANE_WIDTH + 1, np.int64)
    for step in range(min(_LANE_WIDTH, n)):
        current = np.arange(step, n, _LANE_WIDTH)
        prev = predecessors[step::_LANE_WIDTH]
        cap = max_lcp[step::_LANE_WIDTH]
        n_matched = n_matched[: len(current)]
        active = np.flatnonzero(
            (n_matched < cap)
            & (padded[current + n_matched] == padded[prev + n_matched])
        )
        for windows in (short_windows, long_windows):
            mismatches = (
                windows[current[active] + n_matched[active]]
                != windows[prev[active] + n_matched[active]]
            )
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = mismatches[np.arange(len(first_mismatch)), first_mismatch]
            n_matched[active] += np.where(
                has_mismatch, first_mismatch, windows.shape[1]
            )
            active = active[~has_mismatch & (n_matched[active] < cap[active])]
        lcp[step::_LANE_WIDTH] = np.minimum(n_matched, cap)
        n_matched = np.maximum(lcp[step::_LANE_WIDTH] - 1, 0)
    return lcp[suffix_array]


def merge_runs(sorted_runs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the records whose ``prefix`` occurs in multiple runs. Each run must be sorted and deduplicated.

    Runs of similar length are merged using binary search. Merged runs are deduplicated by prefix,
    so a prefix that occurs in every run takes no extra memory.
    """
    stack: list[np.ndarray] = []

    def merge_last_two() -> np.ndarray:
        right, left = stack.pop(), stack.pop()
        positions = np.searchsorted(left["prefix"], right["prefix"])
        is_duplicate = (
            left["prefix"][np.minimum(positions, len(left) - 1)] == right["prefix"]
        )
        stack.append(np.insert(left, positions[~is_duplicate], right[~is_duplicate]))
        return np.concatenate([left[positions[is_duplicate]], right[is_duplicate]])

    for run in sorted_runs:
        stack.append(run)
        while len(stack) > 1 and len(stack[-2]) < 2 * len(stack[-1]):
            yield merge_last_two()
    while len(stack) > 1:
        yield merge_last_two()
