"""Spherical k-means (Dhillon and Modha, 2001) on sparse vectors.

A vector is a list of ``entries`` (``slot, weight``). The centroids of one clustering are stored as a flat row-major
array. They need not be normalised, so the per-cluster sums can be used as the next iteration's centroids.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from broadsheet.functions.batches import group_indices_by_value
from broadsheet.functions.vectors import normalize_sparse_rows

_NUM_RESTARTS = 4
_DENSE_BATCH_ROWS = 1000


def fit_centroids(
    vectors: pa.Array, k: int, num_features: int, max_iter: int
) -> np.ndarray:
    """Return the best centroids from several k-means++ restarts on a bounded list of vectors.

    Each restart runs until the assignments converge or ``max_iter`` is reached.
    """
    points = _to_dense_unit_vectors(vectors, num_features)
    rng = np.random.default_rng(0)
    similarities = points @ points.T
    runs = []
    for _ in range(_NUM_RESTARTS):
        seeds = [rng.integers(len(points))]
        for _ in range(k - 1):
            distances = (1 - similarities[seeds].max(axis=0).astype(float)).clip(1e-12)
            seeds.append(rng.choice(len(points), p=distances / distances.sum()))
        labels = similarities[seeds].round(5).argmax(axis=0)
        for _ in range(max_iter):
            membership = (labels == np.arange(k)[:, None]).astype(np.float32)
            dot_products = membership @ similarities
            norms = np.sqrt((dot_products * membership).sum(axis=1).clip(1e-12))
            prev_labels = labels
            labels = (dot_products / norms[:, None]).round(5).argmax(axis=0)
            if (prev_labels == labels).all():
                break
        runs.append((norms.sum(), membership / norms[:, None]))
    return max(runs, key=lambda run: run[0])[1] @ points


def assign_clusters(vectors: pa.Array, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector in a bounded list."""
    return _find_nearest_centroids(
        _to_dense_unit_vectors(vectors, centres.shape[1]), centres
    )[0]


def group_sums(
    batches: Iterable[pa.RecordBatch], centres: dict[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Aggregate rows with ``entries`` and clustering ids (``numbers``) into ``number, fit, sums`` per clustering.

    ``fit`` is the total cosine similarity to the nearest centroids, and ``sums`` holds the vector sum of each cluster.
    Clusterings missing from ``centres`` are skipped.
    """
    objectives, sums = {}, {}
    for batch in _slice_batches(batches):
        for clustering_id, _, points in _group_by_clustering(batch, centres):
            labels, objective = _find_nearest_centroids(points, centres[clustering_id])
            objectives[clustering_id] = objectives.get(clustering_id, 0.0) + objective
            batch_sums = (
                np.eye(len(centres[clustering_id]), dtype=np.float32)[labels].T @ points
            )
            sums[clustering_id] = sums.get(
                clustering_id, 0.0
            ) + batch_sums.ravel().astype(float)
    for clustering_id, objective in objectives.items():
        yield pa.record_batch(
            {
                "number": [clustering_id],
                "fit": [objective],
                "sums": [sums[clustering_id].astype(np.float32)],
            }
        )


def group_members(
    batches: Iterable[pa.RecordBatch], centres: dict[int, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Assign rows to clusters, yielding ``number, docid, score, group``.

    Input rows have ``docid``, ``entries`` and the parallel arrays ``numbers`` and ``scores``.
    """
    for batch in _slice_batches(batches):
        clustering_ids = batch["numbers"].flatten()
        labels = np.zeros(len(clustering_ids), np.int32)
        for clustering_id, indices, points in _group_by_clustering(batch, centres):
            labels[indices] = _find_nearest_centroids(points, centres[clustering_id])[0]
        docids = batch["docid"].take(_parent_indices(batch["numbers"]))
        scores = batch["scores"].flatten()
        yield pa.record_batch(
            {
                "number": clustering_ids,
                "docid": docids,
                "score": scores,
                "group": labels,
            }
        )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _DENSE_BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _DENSE_BATCH_ROWS)
    )


def _group_by_clustering(
    batch: pa.RecordBatch, centres: dict[int, np.ndarray]
) -> Iterator[tuple]:
    """Yield each clustering's id, its indices in the flattened ``numbers`` column and its dense vectors."""
    points = _to_dense_unit_vectors(
        batch["entries"], next(iter(centres.values())).shape[1]
    )
    row_ids = _parent_indices(batch["numbers"])
    for clustering_id, indices in group_indices_by_value(
        batch["numbers"].flatten().to_numpy()
    ):
        if clustering_id in centres:
            yield clustering_id, indices, points[row_ids[indices]]


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths())


def _find_nearest_centroids(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    similarities = points @ centres.T / np.linalg.norm(centres, axis=1).clip(1e-12)
    return similarities.round(5).argmax(axis=1).astype(np.int32), float(
        similarities.max(axis=1).sum()
    )


def _to_dense_unit_vectors(vectors: pa.Array, num_features: int) -> np.ndarray:
    row_ids, feature_ids, weights = normalize_sparse_rows(vectors)
    points = np.zeros(len(vectors) * num_features, np.float32)
    np.add.at(points, row_ids * num_features + feature_ids, weights.astype(np.float32))
    points = points.reshape(-1, num_features)
    return points / np.linalg.norm(points, axis=1, keepdims=True).clip(1e-12)
