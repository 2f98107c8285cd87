"""Shingle sets and their PartEnum signatures (Arasu et al., "Efficient Exact Set-Similarity Joins").

Sets that meet the similarity threshold differ in at most k shingles, where k depends on their size
band. For each band the shingle domain is hashed into k + 1 partitions of three cells, and a signature
is a set's content in two of a partition's three cells. Changing one or two signatures of a partition
takes one differing shingle and changing all three takes two, so similar sets share many signatures.
This allows prefix filtering: under a global ordering, a set needs only the shortest prefix of its
signatures that k differences cannot change entirely. The ordering puts boilerplate and empty cells
last, which keeps most high-frequency signatures out of the join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmframe.llm.arrays import (
    hash_strings,
    concat_ranges,
    run_start_mask,
    find_runs,
    mix_hash64,
    split_words,
    lengths_to_offsets,
)

# The largest set size of each band.
_BAND_UPPER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(56))).astype(np.int64)
_CELLS_PER_PARTITION = 3

# A signature covering this many shingles is considered selective enough.
_SUFFICIENT_SELECTIVITY = 3

# Number of leading hash bits used to index the boilerplate shingle lookup table.
SLOT_BITS = 24


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets, stored as the concatenation of each set's sorted 64-bit hashes."""

    hashes: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        return np.split(self.hashes, np.cumsum(self.sizes)[:-1])

    def slots(self) -> np.ndarray:
        return (self.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def build_shingle_sets(texts: pa.Array, n_words: int) -> ShingleSets:
    """Hash each ASCII-lowercased text's distinct ``n_words``-word shingles; a shorter text is one shingle."""
    words, text_idx = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(text_idx, minlength=len(texts))
    # Zero padding after each text stops shingles from crossing text boundaries and pads short texts.
    padded_hashes = np.zeros(len(words) + n_words * (len(texts) + 1), np.uint64)
    padded_hashes[np.arange(len(words)) + n_words * text_idx] = hash_strings(words)
    shingle_hashes = np.zeros(len(padded_hashes) - n_words, np.uint64)
    for offset in range(n_words):
        shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
        shingle_hashes += padded_hashes[offset : offset + len(shingle_hashes)]
    shingle_hashes = mix_hash64(shingle_hashes)
    starts = lengths_to_offsets(word_counts + n_words)
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    hashes = np.concatenate(
        [
            np.sort(shingle_hashes[start : start + n])
            for start, n in zip(starts, n_shingles)
        ]
    )
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    distinct_mask = run_start_mask(hashes, text_idx)
    return ShingleSets(
        hashes[distinct_mask],
        np.bincount(text_idx[distinct_mask], minlength=len(texts)),
    )


def compute_signatures(
    sets: ShingleSets, percent: int, is_boilerplate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return signatures and their set indices. Sets at least ``percent`` similar share a signature.

    ``is_boilerplate`` is a mask over slots. The guarantee holds for any mask, provided all sets use
    the same one.
    """
    set_idx, band_bounds, max_distances = _assign_size_bands(sets.sizes, percent)
    n_cells = _CELLS_PER_PARTITION * ((100 - percent) * band_bounds // percent + 1)
    sizes = sets.sizes[set_idx]
    cell_offsets = lengths_to_offsets(n_cells)
    total_cells = n_cells.sum()

    shingle_idx = concat_ranges(lengths_to_offsets(sets.sizes)[set_idx], sizes)
    slots = sets.slots()
    cells = np.repeat(cell_offsets, sizes) + (
        slots[shingle_idx] * np.repeat(n_cells, sizes) >> SLOT_BITS
    )
    cell_hashes = np.zeros(total_cells, np.uint64)
    np.add.at(cell_hashes, cells, sets.hashes[shingle_idx])
    n_informative, n_shingles = (
        np.minimum(
            _SUFFICIENT_SELECTIVITY,
            _leave_one_out_sums(np.bincount(cell_idx, minlength=total_cells)),
        )
        for cell_idx in (cells[~is_boilerplate[slots][shingle_idx]], cells)
    )

    selected, group_idx = _select_signature_prefixes(
        n_informative * (_SUFFICIENT_SELECTIVITY + 1) + n_shingles,
        n_cells,
        max_distances,
    )
    position_hashes = mix_hash64(
        band_bounds[group_idx] << 32 | selected - cell_offsets[group_idx]
    )
    return (_leave_one_out_sums(cell_hashes)[selected] + position_hashes).view(
        np.int64
    ), set_idx[group_idx]


def _assign_size_bands(
    sizes: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each set to the size bands it needs signatures for.

    Returns, per (set, band), the set index, the band's upper bound and the maximum Hamming distance
    to a matching set. A pair is matched in the band of its smaller set.
    """
    min_band = np.searchsorted(_BAND_UPPER_BOUNDS, -(-sizes * percent // 100))
    n_bands = (np.searchsorted(_BAND_UPPER_BOUNDS, sizes) - min_band + 1) * (sizes > 0)
    set_idx = np.repeat(np.arange(len(sizes)), n_bands)
    band_bounds = _BAND_UPPER_BOUNDS[concat_ranges(min_band, n_bands)]
    max_match_size = np.where(
        sizes[set_idx] <= band_bounds, sizes[set_idx] * 100 // percent, band_bounds
    )
    return (
        set_idx,
        band_bounds,
        (100 - percent) * (sizes[set_idx] + max_match_size) // (100 + percent),
    )


def _select_signature_prefixes(
    priorities: np.ndarray, n_signatures: np.ndarray, max_distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prefix-filter each (set, band) group, returning the selected signature indices and their groups.

    Signatures are taken by descending priority until ``max_distances`` differences cannot change them all.
    """
    group_idx = np.repeat(np.arange(len(n_signatures)), n_signatures)
    index_bits = len(priorities).bit_length()
    ranks = (
        (group_idx + 1) * (_SUFFICIENT_SELECTIVITY + 1) ** 2 - priorities
    ) << index_bits | np.arange(len(priorities))
    order = np.sort(ranks) & ((1 << index_bits) - 1)
    prefix_costs = lengths_to_offsets(_is_first_or_last_of_partition(ranks)[order])
    selected = order[
        prefix_costs
        <= (prefix_costs[lengths_to_offsets(n_signatures)] + max_distances)[group_idx]
    ]
    return selected, group_idx[selected]


def _leave_one_out_sums(cell_values: np.ndarray) -> np.ndarray:
    """For each cell, sum the other cells of its partition. These are the subsets PartEnum enumerates."""
    return (
        np.repeat(
            sum(
                cell_values[cell::_CELLS_PER_PARTITION]
                for cell in range(_CELLS_PER_PARTITION)
            ),
            _CELLS_PER_PARTITION,
        )
        - cell_values
    )


def _is_first_or_last_of_partition(ranks: np.ndarray) -> np.ndarray:
    by_cell = np.ascontiguousarray(ranks.reshape(-1, _CELLS_PER_PARTITION).T)
    return (
        (by_cell == by_cell.min(axis=0)) | (by_cell == by_cell.max(axis=0))
    ).T.ravel()


def intersection_sizes(sets: ShingleSets, batch_size: int = 2048) -> np.ndarray:
    """Return the matrix of exact pairwise intersection sizes. The diagonal is not meaningful."""
    n_sets = len(sets.sizes)
    order = np.argsort(sets.hashes, kind="stable")
    set_idx = np.repeat(np.arange(n_sets), sets.sizes)[order]
    starts, counts = find_runs(sets.hashes[order])
    # Only shared shingles contribute. Sorting them by their first set keeps the sets per batch few.
    shared = np.flatnonzero(counts > 1)
    shared = shared[np.argsort(set_idx[starts[shared]], kind="stable")]
    intersections = np.zeros((n_sets, n_sets), np.int32)
    for offset in range(0, len(shared), batch_size):
        batch = shared[offset : offset + batch_size]
        columns = np.repeat(np.arange(len(batch)), counts[batch])
        batch_sets, rows = np.unique(
            set_idx[concat_ranges(starts[batch], counts[batch])], return_inverse=True
        )
        incidence = np.zeros((len(batch_sets), len(batch)), np.float32)
        incidence[rows, columns] = 1
        intersections[np.ix_(batch_sets, batch_sets)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    return intersections
