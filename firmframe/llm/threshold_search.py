"""Exact top-k search by inner product with the threshold algorithm of Fagin, Lotem and Naor."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, floor, lit, transform

from firmframe.llm.neighbours import (
    Hits,
    SearchFn,
    Vectors,
    filter_finite_vectors,
    search_in_tiles,
)
from firmframe.sources.workspace import materialize

# Sentinel below any valid score: the squared-norm limit in ``quantize`` keeps scores within +/-2**62.
_NO_SCORE = np.iinfo(np.int64).min + 1
_MAX_SQUARED_LENGTH = 2.0**62


def quantize(rows: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component x quantized to the integer floor(scale * x).

    Rows are dropped if the ID is null, or if the vector is null, has a null or non-finite component,
    or has a norm large enough that its scores could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    in_range = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_LENGTH
    )
    return (
        filter_finite_vectors(rows)
        .filter(in_range)
        .withColumn("embedding", transform(scaled, lambda x: floor(x)))
    )


def top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tile_rows: int = 4096,
    tile_queries: int = 512,
) -> DataFrame:
    """Return up to ``k`` rows with the highest inner product for each query, excluding self-matches.

    Both inputs must come from :func:`quantize`. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``,
    with ties broken by ascending ID. The result is empty if either input is empty.
    """
    rows, queries = (
        materialize(df.withColumn("list_id", lit(0))) for df in (rows, queries)
    )
    return search_in_tiles(
        rows, queries, threshold_algorithm, k, "long", tile_rows, tile_queries
    )


def threshold_algorithm(rows: Vectors) -> SearchFn:
    """Sort the rows by each dimension once and return a search function that reuses the sorted lists."""
    lists = np.argsort(-rows[1], axis=0)
    return partial(
        _scan_sorted_lists,
        rows,
        lists,
        np.take_along_axis(rows[1], lists, axis=0).astype(np.float64),
    )


def _scan_sorted_lists(
    rows: Vectors, lists: np.ndarray, values: np.ndarray, queries: Vectors, k: int
) -> Hits:
    """Return candidate hits that include each query's top ``k``, stopping the scan early where possible.

    Each query scans every dimension's list to increasing depths, from the top for positive weights and
    from the bottom for negative ones. A row found in any list is fully scored against all active queries
    at once. The weighted sum of the values at the current depth is an upper bound on the score of any
    unseen row, so a query stops once its k-th best score exceeds it.
    """
    (row_ids, matrix), (query_ids, weights) = rows, queries
    n_rows = len(row_ids)
    # Rows with duplicate IDs may occupy several top-k slots.
    k += n_rows - len(np.unique(row_ids))
    top_scores = np.full((len(query_ids), k), _NO_SCORE)
    active_queries = np.arange(len(query_ids))
    seen = np.zeros(n_rows, bool)
    candidates, depth = [], 1
    while len(active_queries):
        active_weights = weights[active_queries]
        within_depth = np.zeros(n_rows, bool)
        # An all-zero query selects no list, so always scan the first one.
        within_depth[
            lists[
                :depth,
                (active_weights > 0).any(axis=0)
                | (np.arange(active_weights.shape[1]) == 0),
            ]
        ] = True
        within_depth[lists[-depth:, (active_weights < 0).any(axis=0)]] = True
        new_rows = np.flatnonzero(within_depth & ~seen)
        seen |= within_depth

        scores = _inner_products(active_weights, matrix[new_rows])
        scores[query_ids[active_queries, None] == row_ids[new_rows]] = _NO_SCORE
        top_scores[active_queries] = np.partition(
            np.hstack([top_scores[active_queries], scores]), -k, axis=1
        )[:, -k:]
        kth_score = top_scores[active_queries].min(axis=1)
        query_idx, row_idx = np.nonzero(
            scores >= np.maximum(kth_score, _NO_SCORE + 1)[:, None]
        )
        candidates.append(
            (
                active_queries[query_idx],
                row_ids[new_rows[row_idx]],
                scores[query_idx, row_idx],
            )
        )
        if seen.all():
            break

        terms = active_weights * np.where(
            active_weights > 0, values[depth], values[-1 - depth]
        )
        # Keep scanning on a tie, as an unseen row could have a smaller ID. The margin covers rounding error.
        upper_bound = terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1)
        active_queries = active_queries[upper_bound >= kth_score]
        depth = 2 * depth

    query_idx, ids, scores = map(np.concatenate, zip(*candidates))
    in_top_k = scores >= top_scores.min(axis=1)[query_idx]
    return query_ids[query_idx[in_top_k]], ids[in_top_k], scores[in_top_k]


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using the much faster float64 when sums stay below 2**53."""
    max_sum = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    dtype = np.float64 if max_sum < 2**53 else np.int64
    return (a.astype(dtype) @ b.T.astype(dtype)).astype(np.int64)
