import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from broadsheet.functions import vectors

N_ROWS, N_SLOTS = 10_000, 200
WEIGHTS = np.random.default_rng(1).random((N_ROWS, N_SLOTS), np.float32)
UNIT_VECTORS = WEIGHTS / np.linalg.norm(WEIGHTS.astype(float), axis=1, keepdims=True)
BASIS = np.random.default_rng(2).random((4, N_SLOTS), np.float32)


def run_with_memory_limit(kernel):
    """Run ``kernel`` on ``WEIGHTS`` plus one empty row, asserting that peak memory stays below the input size."""
    slots = np.tile(np.arange(N_SLOTS, dtype=np.int32), N_ROWS)
    entries = pa.StructArray.from_arrays(
        [slots, WEIGHTS.ravel()], names=["slot", "weight"]
    )
    sparse_vectors = pa.ListArray.from_arrays(
        np.append(np.arange(N_ROWS + 1), N_ROWS) * N_SLOTS, entries
    )
    tracemalloc.start()
    try:
        result = kernel(sparse_vectors)
        assert tracemalloc.get_traced_memory()[1] < sparse_vectors.nbytes
    finally:
        tracemalloc.stop()
    return result


def test_gram_product_of_large_batch_uses_bounded_memory():
    (partial_sums,) = run_with_memory_limit(
        lambda rows: list(
            vectors.make_gram_product_mapper(BASIS)(
                [pa.record_batch({"entries": rows})]
            )
        )
    )
    expected = UNIT_VECTORS.T @ np.column_stack(
        [UNIT_VECTORS @ BASIS.T, np.ones(N_ROWS)]
    )
    assert partial_sums["slot"].to_pylist() == list(range(N_SLOTS)) and np.allclose(
        partial_sums["vector"].to_pylist(), expected
    )


def test_projection_of_large_batch_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr(
        F, "arrow_udf", lambda kernel, _: lambda _: run_with_memory_limit(kernel)
    )
    *actual, empty_row_result = vectors.project_sparse_vector(
        "entries", BASIS, np.ones(len(BASIS))
    ).to_pylist()
    expected = UNIT_VECTORS @ BASIS.T - 1
    assert empty_row_result is None and np.allclose(
        actual, expected / np.linalg.norm(expected, axis=1, keepdims=True)
    )
