"""Balanced clustering of a sample, and a neighbour graph for searching the resulting centroids.

Centroids have one more dimension than the points. It acts as a distance penalty on oversized clusters,
so that plain nearest-centroid assignment gives balanced clusters, even for points outside the sample.
"""

import numpy as np

# Distance matrices are computed in chunks of about this many entries.
_MAX_MATRIX_ENTRIES = 1 << 21

# Clusters up to this multiple of the mean size are not penalized.
_MAX_CLUSTER_IMBALANCE = 1.2


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest centroids, nearest first."""
    k, results = min(k, len(centroids)), []
    sq_norms = (centroids**2).sum(axis=1)
    for chunk in np.array_split(
        points, 1 + len(points) * len(centroids) // _MAX_MATRIX_ENTRIES
    ):
        sq_distances = sq_norms - 2 * chunk @ centroids[:, : points.shape[1]].T
        nearest = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        sq_distances = np.take_along_axis(sq_distances, nearest, axis=1) + (
            chunk**2
        ).sum(axis=1, keepdims=True)
        order = np.argsort(sq_distances, axis=1, kind="stable")
        results.append(
            [
                np.take_along_axis(values, order, axis=1)
                for values in (nearest, sq_distances)
            ]
        )
    nearest, sq_distances = map(np.concatenate, zip(*results))
    return nearest, np.sqrt(np.maximum(sq_distances, 0))


def fit_balanced_centroids(
    sample: np.ndarray, n_clusters: int, n_iterations: int = 4
) -> np.ndarray:
    """Bisect the sample into equal-sized clusters, then refine them with size-penalized k-means."""
    labels = np.empty(len(sample), np.int64)
    pending = [(np.arange(len(sample)), 0, n_clusters)]
    while pending:
        members, first_label, n_labels = pending.pop()
        if n_labels == 1:
            labels[members] = first_label
        else:
            half = n_labels // 2
            left, right = _bisect_cluster(
                sample[members], len(members) * half // n_labels
            )
            pending += [
                (members[left], first_label, half),
                (members[right], first_label + half, n_labels - half),
            ]

    means = np.zeros((n_clusters, sample.shape[1]))
    penalties = np.zeros(n_clusters)
    for _ in range(n_iterations):
        sizes = np.bincount(labels, minlength=n_clusters)
        sums = np.stack(
            [np.bincount(labels, column, n_clusters) for column in sample.T], axis=1
        )
        means[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        candidates, distances = nearest_centroids(
            sample, np.column_stack([means, np.sqrt(penalties)]), 12
        )
        sq_distances = distances**2 - penalties[candidates]
        # Update penalties in small fractions of the median distance gap across a point's candidates.
        gap = np.median(distances[:, -1] ** 2 - distances[:, 0] ** 2)
        for step in range(10, 40):
            labels = candidates[
                np.arange(len(sample)),
                (sq_distances + penalties[candidates]).argmin(axis=1),
            ]
            relative_sizes = (
                np.bincount(labels, minlength=n_clusters) * n_clusters / len(sample)
            )
            penalties = np.maximum(
                0,
                penalties
                + gap / step * np.tanh(relative_sizes - _MAX_CLUSTER_IMBALANCE),
            )
    unique_indices = np.unique(means.round(12), axis=0, return_index=True)[1]
    return np.column_stack([means, np.sqrt(penalties)])[unique_indices]


def _bisect_cluster(points: np.ndarray, n_left: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.arange(len(points))
    for _ in range(8):
        direction = points[order[n_left:]].mean(axis=0) - points[order[:n_left]].mean(
            axis=0
        )
        order = np.argsort(points @ direction, kind="stable")
    return order[:n_left], order[n_left:]


def build_neighbour_graph(centroids: np.ndarray, degree: int = 24) -> np.ndarray:
    """Build a k-NN graph of the centroids, with edges at power-of-two index offsets to keep it connected."""
    n = len(centroids)
    shortcuts = (np.arange(n)[:, None] + 2 ** np.arange(n.bit_length())) % n
    return np.sort(
        np.hstack([nearest_centroids(centroids, centroids, degree + 1)[0], shortcuts]),
        axis=1,
    )


def search_graph(
    queries: np.ndarray, centroids: np.ndarray, graph: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's ``beam_width`` approximate nearest centroids and distances by best-first search."""
    n = len(queries)
    beam_width = min(beam_width, len(centroids))
    visited = np.zeros((n, len(centroids)), bool)
    query_indices = np.arange(n)[:, None]
    nearest, distances = np.zeros((n, beam_width), np.int64), np.full(
        (n, beam_width), np.inf
    )
    unexpanded = np.zeros((n, beam_width), bool)
    unexpanded[:, 0] = True
    queries = np.pad(queries, ((0, 0), (0, centroids.shape[1] - queries.shape[1])))
    while unexpanded.any():
        closest = unexpanded.argmax(axis=1)[:, None]
        unexpanded[query_indices, closest] = False
        neighbours = graph[nearest[query_indices, closest][:, 0]]
        is_new = ~visited[query_indices, neighbours] & (
            np.diff(neighbours, axis=1, prepend=-1) > 0
        )
        visited[query_indices, neighbours] = True
        new_distances = np.full(neighbours.shape, np.inf)
        new_distances[is_new] = np.linalg.norm(
            centroids[neighbours[is_new]] - queries[np.nonzero(is_new)[0]], axis=1
        )
        beam = [
            np.hstack(pair)
            for pair in (
                (nearest, neighbours),
                (distances, new_distances),
                (unexpanded, is_new),
            )
        ]
        order = np.argsort(beam[1], axis=1, kind="stable")[:, :beam_width]
        nearest, distances, unexpanded = (
            values[query_indices, order] for values in beam
        )
    return nearest, distances
