"""Compress embeddings to a few bytes each with product quantization (Jégou, Douze and Schmid 2011).

All arithmetic is on integers, so codes and codebooks do not depend on partitioning, row order or hardware.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from broadsheet.llm.frames import unnest_rows
from broadsheet.llm.lloyd import (
    nearest,
    reassign,
    update_centroids,
    cluster_sums_and_counts,
)
from broadsheet.llm.matrices import (
    PackedArrays,
    as_list_array,
    as_matrix,
    most_common_length,
    iter_blocks,
    is_valid_vector,
    pack,
    unpack,
    restore_nulls,
)
from broadsheet.llm.storage import load_arrays, save_arrays
from broadsheet.staging import IterationStager

MAX_CODEBOOK_SIZE = 256

_STATE_COLUMNS = ("points", "codes", "distances", "tallies")
_ENCODED_SCHEMA = "code binary, error long"


@dataclass(frozen=True)
class ProductQuantizer:
    """A product quantizer with fixed-point codebooks.

    ``codebooks`` is an integer array indexed by (subspace, centroid, dimension), in units of ``1 / scale``. Vectors
    have length ``dimensions`` and are zero-padded if that is not a multiple of the number of subspaces.
    """

    codebooks: np.ndarray
    dimensions: int
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProductQuantizer":
        arrays = load_arrays(spark, path)
        return cls(
            arrays["codebooks"], arrays["dimensions"].item(), arrays["scale"].item()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, vars(self))

    def encode(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add ``code`` (one byte per subspace) and the squared ``error``. Both are null for invalid vectors."""

        @F.arrow_udf(_ENCODED_SCHEMA)
        def encode_udf(vectors: pa.Array) -> pa.Array:
            if vectors.null_count == len(vectors):
                return pa.nulls(
                    len(vectors), pa.struct({"code": pa.binary(), "error": pa.int64()})
                )
            return restore_nulls(
                vectors, _to_encoded_struct(*self._assign(self._points(vectors)))
            )

        valid_vector = F.when(is_valid_vector(column, self.dimensions), F.col(column))
        return _with_codes(
            df.select(
                F.struct("*").alias("row"), encode_udf(valid_vector).alias("encoded")
            )
        )

    def decode(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Set ``column`` to the vector reconstructed from ``code``, or to null if the code is null."""

        @F.arrow_udf("array<double>")
        def decode_udf(codes: pa.Array) -> pa.Array:
            centroid_ids = np.frombuffer(
                b"".join(codes.drop_null().to_pylist()), np.uint8
            ).reshape(-1, len(self.codebooks))
            reconstructed = np.hstack(
                [codebook[ids] for codebook, ids in zip(self.codebooks, centroid_ids.T)]
            )
            return restore_nulls(
                codes, as_list_array(reconstructed[:, : self.dimensions] / self.scale)
            )

        return df.withColumn(column, decode_udf("code"))

    def _points(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to a fixed-point (subspace, vector, dimension) array of the smallest dtype that fits."""
        n_subspaces, _, subspace_dim = self.codebooks.shape
        fixed_point = np.floor(as_matrix(vectors, self.dimensions) * self.scale)
        max_abs = abs(fixed_point).max(initial=0)
        if 2 * max_abs * math.sqrt(self.dimensions) >= math.sqrt(2**63):
            raise OverflowError(
                f"at a scale of {self.scale}, squared distances would not fit in 64 bits"
            )
        padded = np.pad(
            fixed_point, ((0, 0), (0, n_subspaces * subspace_dim - self.dimensions))
        )
        subvectors = padded.reshape(
            len(fixed_point), n_subspaces, subspace_dim
        ).swapaxes(0, 1)
        return np.ascontiguousarray(subvectors, np.min_scalar_type(-int(max_abs) - 1))

    def _assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _stack_assignments(map(nearest, points, self.codebooks))


@dataclass(frozen=True)
class QuantizationResult:
    """The trained ``quantizer`` and the valid input ``rows``, with ``code`` and ``error`` replacing the vector."""

    quantizer: ProductQuantizer
    rows: DataFrame


def compress_vectors(
    df: DataFrame,
    n_subspaces: int = 4,
    codebook_size: int = MAX_CODEBOOK_SIZE,
    max_iterations: int = 4,
    scale: int = 1024,
    column: str = "embedding",
    key: str = "vec_id",
) -> QuantizationResult:
    """Train a codebook for each of ``n_subspaces`` contiguous subspaces on all vectors, and encode every vector.

    Each element x is converted to floor(``scale`` * x). The codebooks are initialized from the ``codebook_size``
    vectors with the smallest keys. Each k-means iteration assigns every subvector to its nearest centroid, breaking
    ties by lowest index, and updates each non-empty cluster's centroid to its mean, rounded down. A final assignment
    produces the codes. Training stops early on convergence.

    Vectors are stored in blocks that cache each subvector's assignment and exact distance, so ``lloyd.reassign`` only
    needs to check the centroids that moved. Each iteration's blocks are written to shared storage, and only their
    per-cluster sums and counts are transferred for aggregation.

    Vectors are dropped if they are null, contain a null, NaN or infinite element, or differ from the most common
    length. With fewer than ``codebook_size`` vectors the codebooks shrink to match, and empty input returns no rows.
    Null keys sort last, equal keys are ordered by vector, and duplicate rows are all used in training and preserved.
    Other columns pass through unless named ``code`` or ``error``. The job fails if elements are large enough for an
    error to overflow 64 bits.
    """
    if n_subspaces < 1 or not 1 <= codebook_size <= MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"there must be at least one part, and from 1 to {MAX_CODEBOOK_SIZE} entries"
        )
    dimensions = most_common_length(df, column)
    valid_df = df.where(is_valid_vector(column, dimensions))
    quantizer = ProductQuantizer(
        np.empty((n_subspaces, 0, math.ceil(dimensions / n_subspaces)), np.int64),
        dimensions,
        scale,
    )
    if not dimensions:
        return QuantizationResult(
            quantizer, quantizer.encode(valid_df, column).drop(column)
        )
    initial_vectors = (
        valid_df.orderBy(F.asc_nulls_last(key), column)
        .limit(codebook_size)
        .select(column)
        .toArrow()
    )
    quantizer = replace(
        quantizer,
        codebooks=quantizer._points(initial_vectors.column(0).combine_chunks()).astype(
            np.int64
        ),
    )

    nested_df = valid_df.select(
        F.struct("*").alias("row"), F.col(column).alias("vector")
    )
    stager = IterationStager("vector-blocks")
    blocks_df = stager.stage(
        _initialize_assignments(
            nested_df.withColumn("row", F.col("row").dropFields(column)), quantizer
        )
    )
    for _ in range(max_iterations):
        codebooks = update_centroids(
            quantizer.codebooks, PackedArrays(blocks_df.select("tallies")).total()
        )
        moved = (codebooks != quantizer.codebooks).any(axis=2)
        if not moved.any():
            break
        quantizer = replace(quantizer, codebooks=codebooks)
        blocks_df = stager.stage(_update_assignments(blocks_df, codebooks, moved))
    return QuantizationResult(quantizer, _with_codes(_explode_blocks(blocks_df)))


def _initialize_assignments(
    nested_df: DataFrame, quantizer: ProductQuantizer
) -> DataFrame:
    """Assign vectors to the initial centroids, returning blocks of ``rows`` with the serialized ``_STATE_COLUMNS``."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches, quantizer.dimensions):
            rows = pa.ListArray.from_arrays([0, len(batch)], batch["row"])
            points = quantizer._points(batch["vector"])
            yield _block(
                rows, points, *quantizer._assign(points), quantizer.codebooks.shape[1]
            )

    rows_field = StructField("rows", ArrayType(nested_df.schema["row"].dataType))
    return nested_df.mapInArrow(
        assign_partition,
        StructType(
            [rows_field, *(StructField(name, BinaryType()) for name in _STATE_COLUMNS)]
        ),
    )


def _update_assignments(
    blocks_df: DataFrame, codebooks: np.ndarray, moved: np.ndarray
) -> DataFrame:
    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            points, codes, distances = (
                unpack(block[name][0]) for name in ("points", "codes", "distances")
            )
            assignments = _stack_assignments(
                map(reassign, points, codebooks, moved, codes, distances)
            )
            yield _block(block["rows"], points, *assignments, codebooks.shape[1])

    return blocks_df.drop("tallies").mapInArrow(reassign_partition, blocks_df.schema)


def _explode_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one ``row, encoded`` record per vector."""

    def flatten_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            encoded = _to_encoded_struct(
                unpack(block["codes"][0]), unpack(block["distances"][0])
            )
            yield pa.record_batch({"row": block["rows"].flatten(), "encoded": encoded})

    schema = StructType().add("row", blocks_df.schema["rows"].dataType.elementType)
    schema = schema.add("encoded", StructType.fromDDL(_ENCODED_SCHEMA))
    return blocks_df.select("rows", "codes", "distances").mapInArrow(
        flatten_partition, schema
    )


def _block(
    rows: pa.Array,
    points: np.ndarray,
    codes: np.ndarray,
    distances: np.ndarray,
    codebook_size: int,
) -> pa.RecordBatch:
    cluster_stats = np.stack(
        [
            cluster_sums_and_counts(*subspace, codebook_size)
            for subspace in zip(points, codes)
        ]
    )
    state = points, codes.astype(np.uint8), distances, cluster_stats
    return pa.record_batch(
        {"rows": rows}
        | {name: [pack(array)] for name, array in zip(_STATE_COLUMNS, state)}
    )


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _stack_assignments(
    assignments: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    codes, distances = zip(*assignments)
    return np.stack(codes), np.stack(distances)


def _to_encoded_struct(codes: np.ndarray, distances: np.ndarray) -> pa.Array:
    n_subspaces, n_vectors = codes.shape
    buffer = pa.py_buffer(codes.T.astype(np.uint8).tobytes())
    code = pa.Array.from_buffers(
        pa.binary(n_subspaces), n_vectors, [None, buffer]
    ).cast(pa.binary())
    return pa.StructArray.from_arrays([code, distances.sum(axis=0)], ["code", "error"])


def _with_codes(nested_df: DataFrame) -> DataFrame:
    return unnest_rows(
        nested_df, code=F.col("encoded.code"), error=F.col("encoded.error")
    )
