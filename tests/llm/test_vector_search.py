import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmframe.llm import neighbours, queries, queries_sql, threshold_search
from firmframe.llm.centroids import (
    fit_balanced_centroids,
    nearest_centroids,
    build_neighbour_graph,
    search_graph,
)
from firmframe.llm.neighbours import select_top_hits
from firmframe.llm.posting_index import ProbeConfig, build_index
from tests.llm.corpora import VECTOR_SCHEMA, read_stored_rows, with_conflicting_columns
from tests.support import assert_matches_sql, create_df, collect_rows

INVALID_VECTORS = [
    (900, None),
    (920, [1.0, None]),
    (940, [math.nan]),
    (960, [-math.inf]),
    (None, [9.0, 9.0]),
]


def brute_force(vectors, k=20):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id in sorted(ids[ids % 20 == 0].tolist()):
        scores = (matrix * vectors[query_id]).sum(axis=1)
        nearest = [
            i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(nearest, 1)
        )


def compute_recall(hits, vectors):
    ground_truth = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force(vectors)
    }
    assert len(hits) == len(ground_truth)
    assert all(
        score == pytest.approx(np.dot(vectors[a], vectors[b]), abs=1e-12)
        for a, _, b, score in hits
    )
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    return len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in hits}
    ) / len(ground_truth)


def make_clustered_vectors(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, 16))
    points = centres[rng.integers(30, size=n_rows)] + 0.4 * rng.normal(
        size=(n_rows, 16)
    )
    return points.astype(np.float32).astype(np.float64)


@settings(deadline=None)
@given(
    st.integers(1, 200),
    st.integers(1, 5),
    st.sampled_from([1, 50, 9 * 10**8]),
    st.integers(0, 1000),
)
def test_early_termination_matches_brute_force(n_rows, n_dimensions, max_value, seed):
    matrix = np.random.default_rng(seed).integers(
        -max_value, max_value + 1, (n_rows, n_dimensions)
    )
    ids = np.arange(n_rows)
    top_hits = select_top_hits(
        threshold_search.threshold_algorithm((ids, matrix))(
            (ids[::20], matrix[::20]), 3
        ),
        3,
    )
    actual = [
        (row["query_id"], *hit)
        for row in top_hits.to_pylist()
        for hit in zip(row["vec_id"], row["score"])
    ]
    expected = brute_force(dict(enumerate(matrix)), 3)
    assert actual == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_threshold_prunes_most_rows_in_low_dimensions(monkeypatch):
    matrix = np.random.default_rng(0).integers(-1000, 1000, (4000, 2))
    scored_counts = []
    monkeypatch.setattr(
        threshold_search,
        "_inner_products",
        lambda a, b: scored_counts.append(len(b)) or a @ b.T,
    )
    threshold_search.threshold_algorithm((np.arange(4000), matrix))(
        (np.array([-1]), np.array([[3, -2]])), 5
    )
    assert sum(scored_counts) < 600


def test_exact_search_handles_ties_and_edge_case_rows_across_tiles(spark, at_scale):
    points = np.round(make_clustered_vectors(300)[:, :2])
    edge_cases = [
        *INVALID_VECTORS,
        (980, [1e30, 1.0]),
        (300, []),
        (301, [-0.001]),
        (7, points[7].tolist()),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, [*enumerate(points.tolist()), *edge_cases])
    )
    quantized_df = threshold_search.quantize(vectors_df)
    hits_df = threshold_search.top_k(
        quantized_df,
        quantized_df.filter("vec_id % 20 = 0"),
        tile_rows=50,
        tile_queries=4,
    )
    assert collect_rows(hits_df) == list(
        brute_force(dict(enumerate(64 * points)) | {300: [0, 0], 301: [-1, 0]})
    )


def test_blocks_grow_to_size_limit_and_queries_are_batched(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_COMPONENTS", 100 * 64)
    monkeypatch.setattr(neighbours, "_SCORES_AT_ONCE", 300)
    points = np.round(make_clustered_vectors(1000))
    quantized_df = threshold_search.quantize(
        create_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    )
    queries_df = quantized_df.filter("vec_id % 20 = 0")
    assert [
        df.agg(neighbours._n_blocks(2, 4)).first()[0]
        for df in (quantized_df, queries_df)
    ] == [10, 4]
    hits_df = threshold_search.top_k(
        quantized_df, queries_df, tile_rows=2, tile_queries=2
    )
    assert collect_rows(hits_df) == list(brute_force(dict(enumerate(64 * points))))


def test_exact_search_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_neighbours(spark, data_dir),
        data_dir,
        queries_sql.EXACT_NEIGHBOURS,
    )


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    points = make_clustered_vectors(8000)
    centroids = fit_balanced_centroids(points, 200)
    exact_nearest, _ = nearest_centroids(points, centroids, 1)
    assert np.bincount(exact_nearest[:, 0]).max() < 2.5 * 40
    approx_nearest, _ = search_graph(
        points[:500], centroids, build_neighbour_graph(centroids), 16
    )
    assert (approx_nearest[:, 0] == exact_nearest[:500, 0]).mean() > 0.98


def test_index_covers_all_rows_and_has_high_recall_on_skewed_data(spark, at_scale):
    points = make_clustered_vectors(4500) * np.random.default_rng(1).choice(
        [0.5, 1, 2], (4500, 1)
    )
    points[::3] = points[0]
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    index = build_index(vectors_df, list_rows=32)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.postings.filter("is_home").count() == 4500 < index.postings.count()
    assert (
        compute_recall(
            collect_rows(index.search(queries_df, index.tune(queries_df))),
            dict(enumerate(points)),
        )
        >= 0.95
    )
    assert index.search(queries_df, ProbeConfig(32, 1.0)).count() == 225 * 20


def test_small_index_with_edge_case_rows_returns_all_valid_vectors(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [2.0, 1.0],
        2: [2.0, -1.0],
        20: [-1.0, 0.5],
        3: [0.5, 0.0],
    }
    input_rows = [
        *(valid_vectors | {3: [0.5]}).items(),
        *INVALID_VECTORS,
        (40, [0.0, -0.0]),
        (60, []),
        (1, valid_vectors[1]),
    ]
    vectors_df = with_conflicting_columns(create_df(spark, VECTOR_SCHEMA, input_rows))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert collect_rows(index.search(queries_df, index.tune(queries_df))) == list(
        brute_force(valid_vectors)
    )


def test_approximate_search_meets_recall_target_on_dataset(spark, large_data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(large_data_dir, "embeddings")
    }
    assert (
        compute_recall(
            collect_rows(queries.approximate_neighbours(spark, large_data_dir)), vectors
        )
        >= 0.95
    )
