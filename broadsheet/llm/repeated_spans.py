"""Exact substring deduplication across documents (Lee et al. 2022), using a distributed suffix sort."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import bind_once, unnest_rows, iter_utf8_bytes
from broadsheet.llm.removals import SPAN_SCHEMA, with_removed_ranges, with_variants
from broadsheet.llm.suffixes import Runs, anchor_bytes
from broadsheet.operators.skew import get_parallelism
from broadsheet.staging import checkpoint_and_measure

MAX_SPLITTERS = 1 << 20
FAN_OUT = 2048

_SAMPLES_PER_BUCKET = 32
_BUCKETS_PER_TASK = 8
_BUCKETS_PER_WORKER = 16
_CHUNK_BYTES = 6 << 20
_OPENED_BYTES = 24 << 20
_SEGMENT_BYTES = 1 << 16
_WINDOWS_PER_SLICE = 150_000
_SHUFFLE_BLOCK_SCHEMA = "zone int, parcel binary"


def remove_repeated_spans(
    docs: DataFrame, length: int = 50, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Return ``docs`` with ``removed``, an array of ``start, end`` byte ranges, and the ``remaining`` bytes.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also occurs in a document with
    a smaller ``doc_id``. Substrings are matched against the original input and never cross document boundaries. Ranges
    are maximal and sorted, and may split a multi-byte character.

    Suffixes are range-partitioned by sampled splitters into buckets that each cover about ``bucket_bytes`` of text.
    Each bucket sorts its suffixes with multikey quicksort and compares them with the last suffix of the previous
    bucket, so a very frequent substring can span many buckets without having to fit in one. With many buckets, suffixes
    are shuffled in stages through zones (groups of adjacent buckets), which limits each stage to ``FAN_OUT``
    destinations and keeps shuffle blocks large.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Duplicate rows are preserved, and empty input returns no rows. Other columns pass
    through unless named ``removed`` or ``remaining``.
    """
    if not 2 <= length <= 10_000:
        raise ValueError("length must be from 2 to 10,000")
    keyed_df = with_variants(docs)
    texts_df = keyed_df.selectExpr("doc_id", "variant", "binary(row.text) AS text")
    texts_df = texts_df.where(f"doc_id IS NOT NULL AND length(text) >= {length}")

    n_windows = texts_df.agg(F.sum(F.length("text") - length + 1)).first()[0] or 0
    n_buckets = max(math.ceil(n_windows / bucket_bytes), 2 * get_parallelism(texts_df))
    # If there would be too many splitters to broadcast, hash-partition each range into several buckets.
    buckets_per_range = math.ceil(n_buckets / MAX_SPLITTERS)
    splitters = docs.sparkSession.sparkContext.broadcast(
        _compute_range_bounds(
            texts_df, length, n_windows * buckets_per_range // n_buckets
        )
    )
    zone_widths = _zone_widths(n_buckets)
    n_tasks = max(
        get_parallelism(docs), n_buckets // max(_BUCKETS_PER_TASK, zone_widths[-1])
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_segment_chunks(batches, length):
            yield from (
                _pack_shuffle_blocks(runs, zone_widths[0])
                for runs in _assign_buckets(
                    Runs.of(chunk, length), splitters.value, buckets_per_range
                )
            )

    def find_duplicate_spans(zone: pa.Table) -> pa.Table:
        spans = []
        for bucket, blocks in _group_blocks_by_bucket(
            zone.to_batches(), length, zone_widths[-1]
        ).items():
            runs = Runs.unpack(blocks, length)
            range_id = bucket // buckets_per_range
            duplicates = (
                [runs]
                if bucket < 0
                else _find_repeated_runs(
                    runs, splitters.value[max(range_id - 1, 0) : range_id]
                )
            )
            spans += [pa.table(duplicate_runs.spans()) for duplicate_runs in duplicates]
        return pa.concat_tables(spans)

    # Sort so that a retried task builds the same chunks regardless of input row order.
    blocks_df = texts_df.sortWithinPartitions("doc_id", "variant").mapInArrow(
        partition_suffixes, _SHUFFLE_BLOCK_SCHEMA
    )
    for zone_width, next_width in pairwise(zone_widths):
        blocks_df = _shuffle_to_narrower_zones(
            blocks_df,
            length,
            next_width,
            n_tasks,
            tasks_per_zone=math.ceil(n_tasks * zone_width / n_buckets),
        )
    blocks_by_zone = blocks_df.repartitionById(n_tasks, "zone").groupBy("zone")
    ranges_df = with_removed_ranges(
        keyed_df, blocks_by_zone.applyInArrow(find_duplicate_spans, SPAN_SCHEMA)
    )
    removed = F.col("removed")
    remaining = bind_once(
        F.expr("binary(coalesce(row.text, ''))"),
        lambda text: _remove_byte_ranges(text, removed),
    )
    return unnest_rows(ranges_df, removed=removed, remaining=remaining)


def _zone_widths(n_buckets: int) -> list[int]:
    """Return the number of buckets per zone for each shuffle stage. Workers split the last stage's zones locally."""
    final_width = min(math.ceil(n_buckets / FAN_OUT), _BUCKETS_PER_WORKER)
    n_shuffles = max(math.ceil(math.log(n_buckets / final_width, FAN_OUT)), 1)
    fan_out = math.ceil((n_buckets / final_width) ** (1 / n_shuffles))
    return [
        final_width * fan_out**remaining_shuffles
        for remaining_shuffles in reversed(range(n_shuffles))
    ]


def _compute_range_bounds(
    texts_df: DataFrame, length: int, windows_per_range: int
) -> np.ndarray:
    """Sample the splitters: the inclusive upper-bound sort key of every range except the last.

    A splitter keeps its sampled window's exact key only if its anchor fills an entire range. Other splitters are
    rounded up to the largest key for their anchor, so that its runs do not have to be expanded into windows.
    """
    stride = max(1, windows_per_range // _SAMPLES_PER_BUCKET)
    first_pos = f"1 + pmod(xxhash64(doc_id), {stride})"
    last_pos = f"length(text) - {length - 1}"
    windows_sql = f"explode(transform(sequence({first_pos}, {last_pos}, {stride}), i -> substring(text, int(i), {length}))) AS window"

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_keys = Runs.of(
                [(row["doc_id"], 0, 0, row["window"]) for row in batch.to_pylist()],
                length,
            ).sort_keys()
            yield pa.record_batch({"key": pa.array(sort_keys.tolist(), pa.binary())})

    sample_df = checkpoint_and_measure(
        texts_df.where(f"{first_pos} <= {last_pos}")
        .selectExpr("doc_id", windows_sql)
        .mapInArrow(compute_sort_keys, "key binary")
    ).table
    indexed_df = sample_df.orderBy("key").withColumn(
        "place", F.monotonically_increasing_id()
    )
    splitter_keys = (
        indexed_df.where(F.col("place") % _SAMPLES_PER_BUCKET == 0)
        .select("key")
        .toArrow()["key"]
    )
    anchor_size = anchor_bytes(length)
    splitters = np.sort(
        np.array(splitter_keys.to_pylist(), f"S{anchor_size + length + 8}")
    )
    _, anchor_ids, counts = np.unique(
        splitters.astype(f"S{anchor_size}"), return_inverse=True, return_counts=True
    )
    splitters.view(np.uint8).reshape(-1, splitters.itemsize)[
        counts[anchor_ids] == 1, anchor_size:
    ] = 0xFF
    return splitters


def _iter_segment_chunks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Yield size-bounded lists of text segments. Segments overlap so that each window falls in exactly one."""
    chunk, chunk_bytes = [], 0
    for batch in batches:
        doc_keys = zip(batch["doc_id"].to_pylist(), batch["variant"].to_pylist())
        for (doc_id, variant), text in zip(doc_keys, iter_utf8_bytes(batch["text"])):
            for start in range(0, len(text) - length + 1, _SEGMENT_BYTES):
                chunk.append(
                    (
                        doc_id,
                        variant,
                        start,
                        text[start : start + _SEGMENT_BYTES + length - 1],
                    )
                )
                chunk_bytes += len(chunk[-1][-1])
                if chunk_bytes >= _CHUNK_BYTES:
                    yield chunk
                    chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _assign_buckets(
    runs: Runs, splitters: np.ndarray, buckets_per_range: int
) -> Iterator[Runs]:
    """Yield runs with bucket ids assigned. Known duplicates get negative ids and are reported without comparison."""
    anchors = runs.anchors()
    bounds = splitters.astype(anchors.dtype)
    range_ids = np.searchsorted(bounds, anchors)
    is_skewed = np.append(bounds[1:] == bounds[:-1], [False, False])[range_ids]
    is_skewed[is_skewed] = anchors[is_skewed] == bounds[range_ids[is_skewed]]
    yield runs.bound_for(
        range_ids * buckets_per_range
        + runs.hashes(runs.records["lead"], anchors.itemsize) % buckets_per_range
    )[~is_skewed]

    # Skewed anchors span several ranges, so deduplicate their runs within this chunk and then partition by window.
    runs = runs[is_skewed]
    is_duplicate = runs.repeated()
    duplicates = runs[is_duplicate]
    yield duplicates.bound_for(
        np.resize(
            -1 - duplicates.records["doc_id"][:1] % MAX_SPLITTERS, len(duplicates)
        )
    )
    for run_slice in _slice_runs(runs[~is_duplicate]):
        windows = run_slice.windows()
        range_ids = np.searchsorted(splitters, windows.sort_keys())
        yield windows.bound_for(
            range_ids * buckets_per_range
            + windows.hashes(0, runs.length) % buckets_per_range
        )


def _pack_shuffle_blocks(runs: Runs, zone_width: int) -> pa.RecordBatch:
    """Serialize runs into one shuffle block per zone of ``zone_width`` buckets."""
    zone_ids = runs.records["bucket"].astype(np.int64) // zone_width
    groups = _group_indices_by_label(zone_ids)
    blocks = pa.array([runs[indices].pack() for indices in groups], pa.binary())
    return pa.record_batch(
        {
            "zone": pa.array([zone_ids[indices[0]] for indices in groups], pa.int32()),
            "parcel": blocks,
        }
    )


def _shuffle_to_narrower_zones(
    blocks_df: DataFrame,
    length: int,
    zone_width: int,
    n_tasks: int,
    tasks_per_zone: int,
) -> DataFrame:
    """Salt each zone's blocks across ``tasks_per_zone`` tasks, then repack them into zones of ``zone_width`` buckets."""
    salted_df = blocks_df.withColumn("draw", F.xxhash64("parcel"))
    shuffled_df = salted_df.repartitionById(
        n_tasks, F.expr(f"int(zone * {tasks_per_zone} + pmod(draw, {tasks_per_zone}))")
    )
    return shuffled_df.sortWithinPartitions("zone", "draw").mapInArrow(
        lambda batches: _repack_shuffle_blocks(batches, length, zone_width),
        _SHUFFLE_BLOCK_SCHEMA,
    )


def _repack_shuffle_blocks(
    batches: Iterable[pa.RecordBatch], length: int, zone_width: int
) -> Iterator[pa.RecordBatch]:
    """Repack zone-ordered blocks into zones of ``zone_width`` buckets, deserializing a bounded amount at a time."""
    for _, zone_blocks in groupby(_iter_shuffle_blocks(batches), itemgetter(0)):
        buffered_blocks, buffered_bytes = [], 0
        for _, block in zone_blocks:
            if buffered_bytes >= _OPENED_BYTES:
                yield _pack_shuffle_blocks(
                    Runs.unpack(buffered_blocks, length), zone_width
                )
                buffered_blocks, buffered_bytes = [], 0
            buffered_blocks.append(block)
            buffered_bytes += Runs.unpacked_size(block)
        yield _pack_shuffle_blocks(Runs.unpack(buffered_blocks, length), zone_width)


def _group_blocks_by_bucket(
    zone: Iterable[pa.RecordBatch], length: int, zone_width: int
) -> dict[int, list[bytes]]:
    blocks_by_bucket = defaultdict(list)
    for bucket, block in _iter_shuffle_blocks(
        _repack_shuffle_blocks(zone, length, 1) if zone_width > 1 else zone
    ):
        blocks_by_bucket[bucket].append(block)
    return blocks_by_bucket


def _iter_shuffle_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bytes]]:
    return (
        (zone.as_py(), block.as_py())
        for batch in batches
        for zone, block in zip(batch["zone"], batch["parcel"])
    )


def _find_repeated_runs(runs: Runs, lower_bound: np.ndarray) -> Iterator[Runs]:
    """Yield a bucket's runs and windows that occur in an earlier document, given the preceding splitter, if any."""
    if len(lower_bound):
        # A key that sorts after the splitter but has the same text bytes must come from a later document.
        prefix_dtype = f"S{lower_bound.itemsize - 8}"
        matches_bound = runs.sort_keys().astype(prefix_dtype) == lower_bound.astype(
            prefix_dtype
        )
        yield runs[matches_bound]
        runs = runs[~matches_bound]
    runs = runs.shared()
    is_duplicate = runs.repeated()
    yield runs[is_duplicate]
    for run_slice in _slice_runs(runs[~is_duplicate].shared()):
        windows = run_slice.windows().shared()
        yield windows[windows.repeated()]


def _slice_runs(runs: Runs) -> Iterator[Runs]:
    """Split runs into slices with a bounded number of windows, keeping runs with the same anchor together."""
    _, anchor_ids = np.unique(runs.anchors(), return_inverse=True)
    n_windows = np.bincount(anchor_ids, runs.records["size"] - runs.length + 1)
    return (
        runs[indices]
        for indices in _group_indices_by_label(
            (np.cumsum(n_windows) // _WINDOWS_PER_SLICE)[anchor_ids]
        )
    )


def _group_indices_by_label(labels: np.ndarray) -> list[np.ndarray]:
    """Return an array of indices for each distinct label."""
    order = np.argsort(labels, kind="stable")
    return (
        np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
        if len(order)
        else []
    )


def _remove_byte_ranges(text: Column, removed: Column) -> Column:
    """Concatenate the bytes outside the ``removed`` ranges.

    ``array_join`` only accepts strings, so the parts are cast to string and back, which preserves their bytes.
    """
    starts, ends = (removed[field].cast("array<int>") for field in ("start", "end"))
    gaps = F.array_prepend(ends, 0), F.array_append(starts, F.length(text))
    parts = F.zip_with(
        *gaps, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.array_join(parts.cast("array<string>"), "").cast("binary")
