"""Approximate maximum inner product search over balanced posting lists.

The design follows Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor
Search": boundary vectors are replicated to several clusters, and a query looks up centroids in an
in-memory graph and probes only the lists within some ratio of its nearest centroid's distance. An extra
dimension gives all vectors the same norm, which reduces inner product search to nearest neighbour search.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    count,
    exists,
    lit,
    struct,
    xxhash64,
)

from firmframe.llm.centroids import (
    fit_balanced_centroids,
    nearest_centroids,
    build_neighbour_graph,
    search_graph,
)
from firmframe.llm.neighbours import (
    Hits,
    SearchFn,
    Vectors,
    to_numpy_vectors,
    select_top_hits,
    filter_finite_vectors,
    hit_schema_ddl,
    merge_hits,
    search_in_tiles,
)
from firmframe.llm.sampling import bounded_sample
from firmframe.sources.workspace import materialize, materialize_measured, release

_log = logging.getLogger(__name__)

_TILE_ROWS, _TILE_QUERIES = 4096, 512


@dataclass(frozen=True)
class ProbeConfig:
    """A query retrieves ``width`` centroids and probes those within ``ratio`` times the nearest distance."""

    width: int
    ratio: float


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index of vectors. ``postings`` has ``list_id``, ``vec_id``, ``embedding`` and ``is_home``.

    ``head`` is the in-memory part: the centroids, their neighbour graph, and the number of vectors
    that have each centroid as their nearest (the postings flagged ``is_home``).
    """

    postings: DataFrame
    head: Broadcast
    n_dimensions: int

    def tune(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.97,
        sample_size: int = 256,
    ) -> ProbeConfig:
        """Find the smallest probe config meeting ``recall`` against brute force on up to ``sample_size`` queries."""
        centroids, graph, _ = self.head.value
        sample = (
            filter_valid_vectors(queries).orderBy(xxhash64("vec_id")).limit(sample_size)
        )
        ids, vectors = to_numpy_vectors(
            sample.toArrow().sort_by("vec_id"), self.n_dimensions
        )
        ground_truth = broadcast(
            self.brute_force((ids, vectors), k).select("query_id", "vec_id")
        )
        true_postings = (
            self.postings.join(ground_truth, "vec_id")
            .select("query_id", "vec_id", "list_id")
            .toArrow()
        )
        if not len(true_postings):
            return ProbeConfig(len(centroids), np.inf)
        query_ids, vec_ids, list_ids = (
            column.to_numpy() for column in true_postings.columns
        )
        pairs, pair_idx = np.unique(
            np.stack([query_ids, vec_ids]), axis=1, return_inverse=True
        )
        width = 32
        while True:
            candidates, distances = search_graph(
                _l2_normalize(vectors), centroids, graph, width
            )
            ratios = np.full((len(ids), len(centroids)), np.inf)
            np.put_along_axis(ratios, candidates, _distance_ratios(distances), axis=1)
            required_ratios = np.full(pairs.shape[1], np.inf)
            np.minimum.at(
                required_ratios,
                pair_idx,
                ratios[np.searchsorted(ids, query_ids), list_ids],
            )
            # Graph search may use half of the miss budget; ratio pruning uses the rest.
            if np.isfinite(required_ratios).mean() >= (1 + recall) / 2:
                config = ProbeConfig(
                    width, float(np.quantile(required_ratios, recall, method="higher"))
                )
                _log.info(
                    "%s has recall %.3f on %d queries",
                    config,
                    (required_ratios <= config.ratio).mean(),
                    len(ids),
                )
                return config
            width *= 2

    def search(self, queries: DataFrame, config: ProbeConfig, k: int = 20) -> DataFrame:
        """Return up to ``k`` nearest neighbours of each valid query from the probed lists, excluding itself.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the inner product of the original
        vectors in double precision. Ties go to the smaller id.
        """
        head, n_dimensions = self.head, self.n_dimensions

        def select_probe_lists(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            centroids, graph, sizes = head.value
            for block in _split_batches(batches, _TILE_QUERIES):
                _, vectors = to_numpy_vectors(block, n_dimensions)
                candidates, distances = search_graph(
                    _l2_normalize(vectors), centroids, graph, config.width
                )
                needs_more_rows = (
                    np.cumsum(sizes[candidates], axis=1) - sizes[candidates] <= 4 * k
                )
                query_idx, rank = np.nonzero(
                    needs_more_rows | (_distance_ratios(distances) <= config.ratio)
                )
                yield block.take(query_idx).append_column(
                    "list_id", pa.array(candidates[query_idx, rank])
                )

        valid_queries = filter_valid_vectors(queries)
        probes = materialize(
            valid_queries.mapInArrow(
                select_probe_lists, f"{valid_queries.schema.toDDL()}, list_id long"
            )
        )
        return search_in_tiles(
            self.postings,
            probes,
            _make_scan_search,
            k,
            "double",
            _TILE_ROWS,
            _TILE_QUERIES,
        )

    def brute_force(self, queries: Vectors, k: int) -> DataFrame:
        """Return the exact top ``k`` for a small set of queries, using one full scan of the vectors."""

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _split_batches(batches, _TILE_ROWS):
                yield select_top_hits(
                    _scan(to_numpy_vectors(block, queries[1].shape[1]), queries, k), k
                )

        return merge_hits(
            self.postings.filter("is_home").mapInArrow(
                scan_partition, hit_schema_ddl("double")
            ),
            k,
        )


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Drop rows with a null id or a vector that is null, all zeros, or has a null or non-finite component."""
    return filter_finite_vectors(rows).filter(exists("embedding", lambda x: x != 0))


def build_index(
    rows: DataFrame,
    list_rows: int = 128,
    sample_components: int = 8 << 20,
    max_replicas: int = 4,
    boundary_ratio: float = 1.1,
) -> PostingIndex:
    """Index every valid row. An empty table produces an index that returns no hits.

    Centroids are fitted on a sample of at most ``sample_components`` vector components. There is one
    centroid per ``list_rows`` rows but at most one per 16 sampled rows, which bounds the in-memory
    part; beyond that, lists grow and are searched in tiles. A vector is assigned to its nearest
    centroid and to those within ``boundary_ratio`` times that distance, up to ``max_replicas`` in total.
    """
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    stats = struct(count("*"), F.max(F.size("embedding")), F.max(squared_norm))
    rows, (n_rows, n_dimensions, max_squared_norm) = materialize_measured(
        filter_valid_vectors(rows), stats
    )
    n_dimensions, max_squared_norm = n_dimensions or 1, max_squared_norm or 1.0

    def map_to_unit_sphere(block: pa.Table | pa.RecordBatch) -> np.ndarray:
        scaled = to_numpy_vectors(block, n_dimensions)[1] / np.sqrt(max_squared_norm)
        extra_component = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return np.column_stack([scaled, extra_component])

    row_hash = xxhash64("vec_id", "embedding")
    sample = bounded_sample(
        rows, row_hash, lit(n_dimensions), sample_components
    ).withColumn("luck", row_hash)
    points = (
        map_to_unit_sphere(sample.toArrow().sort_by("luck"))
        if n_rows
        else np.zeros((1, n_dimensions + 1))
    )
    centroids = fit_balanced_centroids(
        points, max(1, min(n_rows // list_rows, len(points) // 16))
    )
    sc = rows.sparkSession.sparkContext
    broadcast_centroids = sc.broadcast(centroids)

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches, _TILE_ROWS):
            nearest, distances = nearest_centroids(
                map_to_unit_sphere(block), broadcast_centroids.value, max_replicas
            )
            row_idx, rank = np.nonzero(_distance_ratios(distances) <= boundary_ratio)
            replicas = block.take(row_idx).append_column(
                "list_id", pa.array(nearest[row_idx, rank])
            )
            yield replicas.append_column("is_home", pa.array(rank == 0))

    postings = materialize(
        rows.mapInArrow(
            assign_to_lists, f"{rows.schema.toDDL()}, list_id long, is_home boolean"
        )
    )
    release(rows)
    primary_counts = postings.filter("is_home").groupBy("list_id").count().toArrow()
    sizes = np.bincount(
        primary_counts["list_id"].to_numpy(),
        primary_counts["count"].to_numpy(),
        len(centroids),
    )
    head = sc.broadcast((centroids, build_neighbour_graph(centroids), sizes))
    return PostingIndex(postings, head, n_dimensions)


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _l2_normalize(queries: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    return queries / np.where(norms > 0, norms, 1)


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    """Divide each row of ascending distances by its first, with an epsilon in case that is zero."""
    return (distances + 1e-6) / (distances[:, :1] + 1e-6)


def _make_scan_search(rows: Vectors) -> SearchFn:
    return partial(_scan, rows)


def _scan(rows: Vectors, queries: Vectors, k: int) -> Hits:
    """Score all rows and return a superset of each query's top ``k`` hits, excluding self-matches."""
    (row_ids, row_matrix), (query_ids, query_matrix) = rows, queries
    non_self_mask = query_ids[:, None] != row_ids
    approx_scores = np.where(non_self_mask, query_matrix @ row_matrix.T, -np.inf)
    # Increase k because rows with duplicate ids may occupy several of the top positions.
    k = min(len(row_ids), k + len(row_ids) - len(np.unique(row_ids)))
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(row_matrix, axis=1).max()
    )
    thresholds = np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance
    query_idx, row_idx = np.nonzero(
        non_self_mask & (approx_scores >= thresholds[:, None])
    )
    # Rescore in a fixed order: matmul's summation order varies by position, and equal vectors must tie exactly.
    scores = np.zeros(len(query_idx))
    for query_components, row_components in zip(
        query_matrix.T.copy(), row_matrix.T.copy()
    ):
        scores += query_components[query_idx] * row_components[row_idx]
    return query_ids[query_idx], row_ids[row_idx], scores
