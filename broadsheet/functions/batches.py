"""Helpers for chunking Arrow batches, so that a kernel's memory usage is independent of the input batch size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20


def pieces[Rows: (pa.Array, pa.RecordBatch)](
    batch: Rows, max_bytes: int = PIECE_BYTES
) -> Iterator[Rows]:
    """Split a batch into consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(batch) < 2 or batch.nbytes <= max_bytes:
        yield batch
    else:
        yield from pieces(batch[: len(batch) // 2], max_bytes)
        yield from pieces(batch[len(batch) // 2 :], max_bytes)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct integer paired with the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))
