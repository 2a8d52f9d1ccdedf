"""Pack tokenized documents into training sequences using sum-of-squares bin packing (Csirik et al. 2006)."""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.tokens import ID_BYTES, TokenEncoder, load_tokenizer
from broadsheet.staging import stage

_PIECE_COLUMNS = (
    "doc_id",
    "row_id",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
)
_PIECES_PER_BATCH = 1000
# As in ``monotonically_increasing_id``, a sequence id stores the partition id above this many low bits.
_PARTITION_ID_SHIFT = 33


class Piece(NamedTuple):
    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return self._replace(
            start=self.start + start, ids=self.ids[start * ID_BYTES : end * ID_BYTES]
        )


class OpenSequences:
    """Partially filled sequences, indexed by fill level. ``counts[0]`` and ``counts[capacity]`` are always 0."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level where adding a piece minimizes the sum of squared counts. Ties go to the highest."""
        levels = np.append(
            np.flatnonzero(self.counts[: self.capacity - length + 1])[::-1], 0
        )
        cost_increase = (2 * self.counts[levels + length] + 1) * (
            levels + length < self.capacity
        )
        cost_decrease = (2 * self.counts[levels] - 1) * (levels > 0)
        return int(levels[np.argmin(cost_increase - cost_decrease)])

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to the best sequence. Return that sequence if it is now full, otherwise ``None``."""
        level = self.best_level(piece.length)
        sequence = [*self._take(level), piece] if level else [piece]
        level += piece.length
        if level == self.capacity:
            return sequence
        self.windows[level].append(sequence)
        self.counts[level] += 1
        return None

    def close(self, max_padding: int) -> Iterator[list[Piece]]:
        """Flush all open sequences, filling gaps larger than ``max_padding`` by splitting the emptiest sequences."""
        pending = deque(
            self._take(level)
            for level in np.repeat(np.arange(self.capacity + 1), self.counts).tolist()
        )
        while pending:
            sequence = pending.pop()
            gap = self.capacity - sum(piece.length for piece in sequence)
            while gap > max_padding and pending:
                piece = pending[0].pop()
                sequence.append(piece.part(0, gap))
                if piece.length > gap:
                    pending[0].append(piece.part(gap, piece.length))
                elif not pending[0]:
                    pending.popleft()
                gap -= sequence[-1].length
            yield sequence

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        return self.windows[level].pop()


def pack_sequences_online(
    documents: Iterable[Piece], capacity: int, max_padding: int, max_open: int
) -> Iterator[list[Piece]]:
    """Pack a stream of documents online, splitting any longer than ``capacity`` into full sequences and a remainder."""
    open_sequences = OpenSequences(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if full_sequence := open_sequences.place(
                document.part(start, start + capacity)
            ):
                yield full_sequence
        if open_sequences.counts.sum() >= max_open:
            yield from open_sequences.close(max_padding)
    yield from open_sequences.close(max_padding)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: int = 16,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, row_id, doc_tokens, start, length, sequence_id, offset, ids``. Each document is
    encoded as its token ids followed by ``end_id``. ``start`` is a piece's position in its document and ``offset`` its
    position in its sequence; ``ids`` holds little-endian 32-bit integers. Only the driver needs the tokenizer file.

    Each partition is tokenized and packed as a stream, so there is no shuffle and a retried task affects no other task.
    A partition buffers at most ``max_open`` open sequences and flushes them at that limit and at the end of its input.
    All but one sequence per flush need at most ``max_padding`` padding tokens. With ``max_padding=capacity``, a
    document that fits in one sequence is never split. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are each packed and can be distinguished by
    ``row_id``; a null ``doc_id`` is passed through. Empty input gives no rows.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("capacity must be positive and max_padding not negative")
    # The vocabulary has a fixed size, so it is safe to broadcast. Including the cache lets it persist across tasks.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        (load_tokenizer(tokenizer_path), {})
    )
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = TokenEncoder(*broadcast_tokenizer.value).encode
        for batch in batches:
            row_keys = zip(batch["doc_id"].to_pylist(), batch["row_id"].to_pylist())
            for row_key, ids in zip(row_keys, encode(batch["text"])):
                yield Piece(*row_key, len(ids) // ID_BYTES + 1, 0, ids + end_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = pack_sequences_online(
            tokenize_documents(batches), capacity, max_padding, max_open
        )
        schema = pa.schema(
            dict.fromkeys(_PIECE_COLUMNS, pa.int64()) | {"ids": pa.binary()}
        )
        for rows in batched(_assign_sequence_offsets(sequences), _PIECES_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema)

    columns_ddl = ", ".join(f"{name} long" for name in _PIECE_COLUMNS)
    docs_with_row_id = docs.select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row_id")
    )
    return docs_with_row_id.mapInArrow(pack_partition, f"{columns_ddl}, ids binary")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into sequences padded to ``capacity``, returning ``sequence_id, offsets, n_tokens, ids``.

    ``offsets`` holds the start position of each piece. The pieces are materialized first, because recomputing the
    packing may group them differently if its input was shuffled.
    """
    grouped = stage(
        pieces.select("sequence_id", "offset", "length", "ids"), "pieces"
    ).groupBy("sequence_id")
    parts = F.expr("sort_array(collect_list(struct(offset, ids))) AS parts")
    sequences = grouped.agg(parts, F.sum("length").alias("n_tokens"))
    pad_hex = F.lit(pad_id.to_bytes(ID_BYTES, "little").hex())
    padding = F.unhex(F.repeat(pad_hex, (capacity - F.col("n_tokens")).cast("int")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    offsets = F.col("parts.offset").alias("offsets")
    return sequences.select(
        "sequence_id", offsets, "n_tokens", F.concat(ids, padding).alias("ids")
    )


def _assign_sequence_offsets(sequences: Iterable[list[Piece]]) -> Iterator[tuple]:
    for index, sequence in enumerate(sequences):
        sequence_id = (
            sequence[0].row_id >> _PARTITION_ID_SHIFT << _PARTITION_ID_SHIFT | index
        )
        offset = 0
        for piece in sequence:
            yield *piece[:-1], piece.length, sequence_id, offset, piece.ids
            offset += piece.length
