"""Shared helpers for vector operators: validating vectors, packing them into matrices, and aggregating over those."""

import io
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_IN = 64

_BLOCK_ENTRIES = 1 << 19
_BLOCK_ROWS = 1 << 13
_PARTIAL_SUM_SCHEMA = "node long, total binary"


def is_finite(column: str) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite elements."""
    vector = F.col(column).cast("array<double>")
    # array_contains returns null if there is no match and the array holds a null, which covers the null check.
    # Higher-order functions are avoided because Spark interprets their lambdas instead of generating code.
    return (
        ~F.array_contains(vector, math.nan)
        & (F.array_min(vector) > -math.inf)
        & (F.array_max(vector) < math.inf)
    )


def is_valid_vector(column: str, dimensions: int) -> Column:
    return (F.size(column) == dimensions) & is_finite(column)


def most_common_length(df: DataFrame, column: str) -> int:
    """Return the most common length among finite vectors, or 0 if there are none. Ties go to the greater length."""
    length_counts = (
        df.where(is_finite(column)).groupBy(F.size(column).alias("length")).count()
    )
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    return most_common.length if most_common else 0


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one vector per row."""
    return np.asarray(vectors.flatten(), np.float64).reshape(
        len(vectors) - vectors.null_count, dimensions
    )


def as_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def restore_nulls(inputs: pa.Array, results: pa.Array) -> pa.Array:
    """Align ``results``, computed for the non-null inputs only, with ``inputs`` by reinserting the nulls."""
    null_mask = inputs.is_null().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))


def iter_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Slice record batches into blocks that take at most a few megabytes as a matrix."""
    n_rows = min(_BLOCK_ROWS, _BLOCK_ENTRIES // max(dimensions, 1) + 1)
    return (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def pack(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def unpack(packed: pa.Scalar) -> np.ndarray:
    return np.load(io.BytesIO(packed.as_py()))


class PackedArrays:
    """A single-column DataFrame of NumPy arrays serialized with ``pack``."""

    def __init__(self, table: DataFrame, fan_in: int = FAN_IN):
        self._table = table
        self._fan_in = fan_in
        self._n_partitions = table.rdd.getNumPartitions()

    def total(
        self, map_func: Callable[[np.ndarray], np.ndarray] = np.asarray
    ) -> np.ndarray:
        """Apply ``map_func`` to every array and sum the results in a single pass.

        Partial sums are merged by tree aggregation, so neither a task nor the driver receives more than ``fan_in`` of
        them. They are added in partition order, so floating-point rounding does not depend on task completion order.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                map_func(unpack(array))
                for batch in batches
                for array in batch.column(0)
            )
            yield pa.record_batch({"total": [pack(total)]})

        def sum_partials(partials: pa.Table) -> np.ndarray:
            return sum(map(unpack, partials.sort_by("node")["total"]))

        def sum_children(parent_key: tuple[pa.Scalar], children: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "node": [parent_key[0].as_py()],
                    "total": [pack(sum_partials(children))],
                }
            )

        sums = self._table.mapInArrow(sum_partition, "total binary")
        sums = sums.select(F.spark_partition_id().alias("node"), "total")
        n_sums = self._n_partitions
        while n_sums > self._fan_in:
            by_parent = sums.withColumn(
                "parent", F.expr(f"node div {self._fan_in:d}")
            ).groupBy("parent")
            sums = by_parent.applyInArrow(sum_children, _PARTIAL_SUM_SCHEMA)
            n_sums = -(-n_sums // self._fan_in)
        return sum_partials(sums.toArrow())
