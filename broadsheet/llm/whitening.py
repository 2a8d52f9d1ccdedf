"""PCA whitening: project embeddings onto their principal components and scale each to unit variance."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.matrices import (
    PackedArrays,
    as_list_array,
    as_matrix,
    most_common_length,
    iter_blocks,
    is_valid_vector,
    pack,
    restore_nulls,
)
from broadsheet.llm.storage import load_arrays, save_arrays
from broadsheet.llm.subspace import TOLERANCE, leading_eigenpairs

_EPSILON = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``n`` vectors.

    ``components`` holds the principal components as unit-norm columns, in descending order of ``variances``. All
    covariances are normalized by ``n``. ``identity_error`` is the largest absolute difference between the covariance
    measured on the whitened vectors and the identity matrix.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_components: int = 8,
        column: str = "embedding",
        tolerance: float = TOLERANCE,
    ) -> "Whitening":
        """Fit on all valid vectors: those with the most common length and no null, NaN or infinite entries.

        The vectors are packed into cached matrices once. Each pass centres every matrix X and sums ``X.T @ X @ Q`` for
        a narrow block Q, so the covariance matrix is never materialized and the data shuffled or collected does not
        grow with the table. ``subspace.leading_eigenpairs`` runs passes, typically a few dozen, until every component
        has converged.

        Zero-variance directions cannot be whitened and are dropped, so n vectors yield at most n - 1 components, and
        identical vectors or empty input yield none. Tied variances get an arbitrary orthogonal basis. Signs are chosen
        so that each component's largest-magnitude entry is positive. Rows are not deduplicated.
        """
        if n_components < 1:
            raise ValueError("n_components must be at least 1")
        if not (dimensions := most_common_length(df, column)):
            return cls(0, np.empty(0), np.empty((0, 0)), np.empty(0))

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_blocks(batches, dimensions):
                yield pa.record_batch(
                    {
                        "matrix": [
                            pack(
                                _downcast_if_lossless(
                                    as_matrix(batch.column(0), dimensions)
                                )
                            )
                        ]
                    }
                )

        packed_df = (
            df.where(is_valid_vector(column, dimensions))
            .select(column)
            .mapInArrow(pack_batches, "matrix binary")
            .persist()
        )
        try:
            return cls._of(PackedArrays(packed_df), n_components, tolerance)
        finally:
            packed_df.unpersist()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        return cls(
            **{
                name: array if array.ndim else array.item()
                for name, array in load_arrays(spark, path).items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, vars(self))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add the array column ``whitened``, which is null for invalid vectors. Does not shuffle.

        Duplicate rows are preserved and empty input returns no rows. Other columns pass through, except that an
        existing ``whitened`` is overwritten.
        """

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            return restore_nulls(
                vectors, as_list_array(self._whiten(as_matrix(vectors, len(self.mean))))
            )

        return df.withColumn(
            "whitened",
            whiten(F.when(is_valid_vector(column, len(self.mean)), F.col(column))),
        )

    @classmethod
    def _of(
        cls, matrices: PackedArrays, n_components: int, tolerance: float
    ) -> "Whitening":
        *sums, n = matrices.total(
            lambda x: np.append(x.sum(axis=0, dtype=np.float64), len(x))
        )
        mean = np.array(sums) / n
        total_variance = float(matrices.total(lambda x: np.square(x - mean).sum())) / n

        def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
            return (
                matrices.total(lambda x: (centred := x - mean).T @ (centred @ block))
                / n
            )

        # Rounding error in the matrix products and in the mean leaves this much variance in any direction.
        noise_floor = _EPSILON * total_variance + np.square(64 * _EPSILON * mean).sum()
        variances, components = leading_eigenpairs(
            multiply_by_covariance, len(mean), n_components, noise_floor, tolerance
        )
        signs = np.sign(
            components[abs(components).argmax(axis=0), np.arange(len(variances))]
        )
        model = cls(int(n), mean, components * signs, variances, total_variance)
        whitened_covariance = (
            matrices.total(lambda x: (whitened := model._whiten(x)).T @ whitened) / n
        )
        return replace(
            model,
            identity_error=float(
                abs(whitened_covariance - np.eye(len(variances))).max(initial=0)
            ),
        )

    def _whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.components / np.sqrt(self.variances))


def scaled_squared_distance(column: str, n: int, sums: Sequence[int]) -> Column:
    """Return each integer vector's exact squared distance from the mean ``sums / n``, multiplied by ``n**2``.

    Results over 38 digits are null. Vectors are first shifted by the integer part of the mean, so only three values
    per row need arbitrary precision.
    """
    quotients, remainders = (
        np.array([divmod(total, n) for total in sums], np.int64).reshape(-1, 2).T
    )
    remainder_squared_norm = sum(
        remainder * remainder for remainder in remainders.tolist()
    )

    @F.arrow_udf("decimal(38, 0)")
    def deviation(vectors: pa.Array) -> pa.Array:
        points = np.asarray(vectors.flatten()).reshape(len(vectors), len(sums))
        max_offset = abs(points - quotients.astype(np.float64)).max(initial=0)
        shifted = (
            points.astype(
                np.int64
                if len(sums) * max_offset * max(max_offset, n) < 2**62
                else object
            )
            - quotients
        )
        squared_norms, dot_products = (
            (shifted * factor).sum(axis=1).tolist() for factor in (shifted, remainders)
        )
        distances = (
            n * n * squared_norm - 2 * n * dot_product + remainder_squared_norm
            for squared_norm, dot_product in zip(squared_norms, dot_products)
        )
        return pa.array(
            [value if value < 10**38 else None for value in distances],
            pa.decimal128(38),
        )

    return deviation(column)


def _downcast_if_lossless(matrix: np.ndarray) -> np.ndarray:
    """Cast the matrix to float32 if no precision is lost, otherwise return it unchanged."""
    with np.errstate(over="ignore"):
        downcast = matrix.astype(np.float32)
    return downcast if np.array_equal(downcast, matrix) else matrix
