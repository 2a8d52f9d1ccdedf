"""Exact steps of Lloyd's algorithm (k-means) on integer points, with activity detection (Kaukoranta et al. 2000).

Points and codebook entries (centroids) are matrix rows. Distances are squared Euclidean; ties go to the lowest index.
"""

import numpy as np

_MAX_EXACT_FLOAT64_INT = 2**53


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the distance to it."""
    max_abs = max(int(abs(points).max(initial=0)), int(abs(entries).max(initial=0)))
    # Matrix multiplication is much faster in float64, and still exact as long as every sum stays below 2**53.
    dtype = (
        np.float64
        if 4 * points.shape[1] * max_abs**2 < _MAX_EXACT_FLOAT64_INT
        else np.int64
    )
    points = points.astype(dtype)
    entries = entries.astype(dtype)
    partial_distances = points @ (-2 * entries.T)
    partial_distances += np.square(entries).sum(axis=1)
    codes = partial_distances.argmin(axis=1)
    return codes, (
        partial_distances[np.arange(len(points)), codes] + np.square(points).sum(axis=1)
    ).astype(np.int64)


def reassign(
    points: np.ndarray,
    entries: np.ndarray,
    moved: np.ndarray,
    codes: np.ndarray,
    distances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally update the ``codes`` and ``distances`` from ``nearest`` after the centroids in ``moved`` changed.

    A point's unchanged centroid is still the nearest of all unchanged ones, so that point is compared only with the
    centroids that moved. A point whose own centroid moved is compared with all centroids.
    """
    codes, distances = codes.copy(), distances.copy()
    if not moved.any():
        return codes, distances
    stale_points = np.flatnonzero(moved[codes])
    stable_points = np.flatnonzero(~moved[codes])
    moved_codes = np.flatnonzero(moved)
    local_codes, new_distances = nearest(points[stable_points], entries[moved_codes])
    new_codes = moved_codes[local_codes]
    old_distances = distances[stable_points]
    is_better = (new_distances < old_distances) | (new_distances == old_distances) & (
        new_codes < codes[stable_points]
    )
    codes[stable_points[is_better]], distances[stable_points[is_better]] = (
        new_codes[is_better],
        new_distances[is_better],
    )
    codes[stale_points], distances[stale_points] = nearest(
        points[stale_points], entries
    )
    return codes, distances


def cluster_sums_and_counts(
    points: np.ndarray, codes: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return one row per cluster: the coordinate sums of its points, followed by the point count."""
    sums = np.zeros((points.shape[1], n_clusters), np.int64)
    for dimension_sums, coordinates in zip(sums, points.T.astype(np.int64)):
        np.add.at(dimension_sums, codes, coordinates)
    return np.column_stack([*sums, np.bincount(codes, minlength=n_clusters)])


def update_centroids(entries: np.ndarray, cluster_stats: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster, rounded down. An empty cluster keeps its previous centroid."""
    sums = cluster_stats[..., :-1]
    counts = cluster_stats[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), entries)
