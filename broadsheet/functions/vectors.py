"""Expressions over dense vectors (``array<float>``), and the Arrow kernels that make them from sparse ones."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions.batches import pieces

_VECTORS_PER_BATCH = 1000


def dot_product(a: str, b: str, size: int) -> Column:
    """The inner product, spelled out so that it is compiled."""
    return F.expr(" + ".join(f"double({a}[{i}]) * {b}[{i}]" for i in range(size)))


def weighted_vector_sum(vector: str, weight: str, size: int) -> Column:
    """The aggregate sum of weighted vectors."""
    return F.expr(
        f"array({', '.join(f'sum({weight} * {vector}[{i}])' for i in range(size))})"
    )


def l2_normalize(vector: str) -> Column:
    """The vector scaled to length 1; a zero vector stays zero."""
    return F.expr(
        f"transform({vector}, x -> float(x / sqrt(aggregate({vector}, 1e-24D, (sum, y) -> sum + y * y))))"
    )


def nearest(vector: str, centres: np.ndarray) -> Column:
    """``struct<topic, angle>``: the number of the unit centre closest to a unit vector, and the angle between them.

    A null vector gets the number after the last centre.
    """

    def nearest_centre(vectors: pa.Array) -> pa.Array:
        cosines = _cosine_similarities(vectors, centres)
        known = vectors.is_valid().to_numpy(zero_copy_only=False)
        topic = np.full(len(vectors), len(centres), np.int32)
        angle = np.zeros(len(vectors))
        topic[known], angle[known] = cosines.argmax(axis=1), np.arccos(
            cosines.max(axis=1)
        )
        return pa.StructArray.from_arrays([topic, angle], names=["topic", "angle"])

    return F.arrow_udf(nearest_centre, "struct<topic: int, angle: double>")(vector)


def angles(vector: str, centres: np.ndarray) -> Column:
    """The angle between a unit vector, which must not be null, and each unit centre."""

    def angles_to_centres(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1) * len(centres)
        return pa.ListArray.from_arrays(
            offsets, np.arccos(_cosine_similarities(vectors, centres)).ravel()
        )

    return F.arrow_udf(angles_to_centres, "array<double>")(vector)


def project_sparse_vector(
    entries: str, basis: np.ndarray, origin: np.ndarray
) -> Column:
    """The direction from ``origin`` in ``basis`` of a sparse vector (``slot, weight``); null if it has no entries."""

    def project(sparse: pa.Array) -> pa.Array:
        return pa.concat_arrays([project_piece(piece) for piece in pieces(sparse)])

    def project_piece(sparse: pa.Array) -> pa.Array:
        rows, slots, weights = normalize_sparse_rows(sparse)
        vectors = _multiply(rows, slots, weights, basis, len(sparse)).T - origin
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)
        known = np.bincount(rows, minlength=len(sparse)) > 0
        values = pa.array((vectors / lengths)[known].astype(np.float32).ravel())
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(known * len(basis))), values, mask=pa.array(~known)
        )

    return F.arrow_udf(project, "array<float>")(entries)


def make_gram_product_mapper(basis: np.ndarray) -> Callable:
    """For ``mapInArrow`` over ``entries``: a partition's share of A'A times ``basis``, A being the article-slot matrix.

    Yields ``slot int, vector array<float>``. The vector has one more element at its end: the slot's sum in A.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(basis) + 1, basis.shape[1]))
        for batch in batches:
            for piece in pieces(batch["entries"]):
                rows, slots, weights = normalize_sparse_rows(piece)
                projected = np.vstack(
                    [
                        _multiply(rows, slots, weights, basis, len(piece)),
                        np.ones(len(piece)),
                    ]
                )
                for sums, vector in zip(total, projected):
                    sums += np.bincount(slots, weights * vector.take(rows), len(sums))
        seen = np.flatnonzero(total.any(axis=0))
        values = pa.array(total[:, seen].T.astype(np.float32).ravel())
        vectors = pa.ListArray.from_arrays(
            np.arange(len(seen) + 1) * len(total), values
        )
        yield pa.record_batch({"slot": pa.array(seen, pa.int32()), "vector": vectors})

    return multiply


def make_cluster_sum_mapper(centres: np.ndarray) -> Callable:
    """For ``mapInArrow`` over ``vector``: a partition's sums of the vectors that lie nearest to each centre.

    Yields ``topic bigint, vector array<double>``. The vector has one more element at its end: how many were added.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centres), centres.shape[1] + 1))
        halves = (centres**2).sum(axis=1) / 2
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, centres.shape[1])
            for start in range(0, len(vectors), _VECTORS_PER_BATCH):
                points = vectors[start : start + _VECTORS_PER_BATCH].astype(float)
                closest = (points @ centres.T - halves).argmax(axis=1)
                np.add.at(
                    total, closest, np.column_stack([points, np.ones(len(points))])
                )
        if len(seen := np.flatnonzero(total[:, -1])):
            yield pa.record_batch({"topic": seen, "vector": list(total[seen])})

    return add


def normalize_sparse_rows(
    sparse: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A batch of sparse vectors, each scaled to length 1: row numbers, slots and values."""
    rows = np.repeat(np.arange(len(sparse)), sparse.value_lengths())
    entries = sparse.flatten()
    weights = entries.field("weight").to_numpy().astype(float)
    lengths = np.sqrt(np.bincount(rows, weights**2))
    return (
        rows,
        entries.field("slot").to_numpy().astype(np.int64),
        weights / lengths[rows],
    )


def _cosine_similarities(vectors: pa.Array, centres: np.ndarray) -> np.ndarray:
    return (
        vectors.flatten().to_numpy().reshape(-1, centres.shape[1]) @ centres.T
    ).clip(-1, 1)


def _multiply(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    height: int,
) -> np.ndarray:
    """A sparse matrix times each vector of ``dense``."""
    return np.stack(
        [np.bincount(rows, values * vector.take(columns), height) for vector in dense]
    )
