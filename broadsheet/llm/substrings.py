"""Exact substring deduplication with a partitioned suffix tree (Mansour et al. 2011), keeping the first occurrence.

The suffix tree of a corpus does not fit on one machine, but the subtree under a prefix needs only the suffixes that start
with it. Frequent prefixes are therefore extended one word at a time until each one's suffixes fit in a worker's memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from broadsheet.llm.frames import bind_once, release_memory, unnest_rows
from broadsheet.llm.removals import SPAN_SCHEMA, with_removed_ranges, with_variants
from broadsheet.llm.suffix_trees import ORIGIN_DTYPE, Repeats, Suffixes, concat_ranges
from broadsheet.llm.word_codes import (
    NO_WORD_CODE,
    WHITESPACE_CHARS,
    WordCode,
    build_binary_array,
    flatten_binary_array,
    split_codes,
    split_words,
    hash_words,
)
from broadsheet.operators.skew import get_parallelism
from broadsheet.staging import checkpoint_and_measure

ANCHOR_WORDS = 3
MAX_FREQUENT_PREFIXES = 1 << 21

_CHUNK_WORDS = 1 << 19
_POSITION_BITS = 20
_SAMPLES_PER_GROUP = 512
_MIN_SAMPLES = 8
_GROUPS_PER_TASK = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each shuffled value adds padding, so a suffix is packed into one ``words`` value: its encoded words, ``NO_WORD_CODE``,
# and the preceding words. The first ``prefix_bytes`` bytes identify its subtree and are the partition key.
# A row with a non-null ``end`` is a span that is already known to be a duplicate.
_SHUFFLE_SCHEMA = pa.schema(
    {"words": pa.binary()}
    | dict.fromkeys(["prefix_bytes", *ORIGIN_DTYPE.names, "end"], pa.int64())
)


def remove_repeated_substrings(
    docs_df: DataFrame, window: int = 20, group_words: int = 2_500_000
) -> DataFrame:
    """Return ``docs_df`` with ``removed``, an array of ``start, end`` word ranges, and the ``remaining`` text.

    A word is a run of characters other than ASCII whitespace. It is removed, along with its trailing whitespace, if it is
    in a ``window`` of consecutive words that also occurs earlier: in a document with a smaller ``doc_id``, or earlier in
    the same document. Windows are taken from the original input and compared exactly. Ranges are maximal and sorted.

    A worker builds trees for one group of suffixes at a time, with at most ``group_words`` words; this setting does not
    affect the result. Each input chunk is first deduplicated locally, so a passage that appears in a third of all
    documents is shuffled only once per chunk, and is spread across many tasks as individual windows.

    A null text has no words and yields an empty ``remaining``. Different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document: all are kept and get the same result. A row with a null id is
    excluded from matching, and empty input gives empty output. Other columns pass through, unless named ``removed`` or
    ``remaining``.
    """
    if not 1 <= window <= 1000:
        raise ValueError("window must be from 1 to 1,000")
    suffixes_per_group = max(group_words // (2 * window), 1)
    sc = docs_df.sparkSession.sparkContext
    variants_df = with_variants(docs_df)
    texts_df = variants_df.selectExpr("doc_id", "variant", "row.text").where(
        "doc_id IS NOT NULL"
    )
    code_broadcast = sc.broadcast(vars(WordCode.fit(docs_df)))
    frequent_prefixes, n_suffixes = _estimate_frequent_prefixes(
        texts_df, code_broadcast, window, suffixes_per_group
    )
    prefixes_broadcast = sc.broadcast(frequent_prefixes)

    def emit_shuffle_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, WordCode(**code_broadcast.value), window):
            yield from chunk.dealt(prefixes_broadcast.value, suffixes_per_group)

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _search_subtrees(batches, window, suffixes_per_group)

    # Sort so that a retried task builds the same chunks regardless of input row order.
    suffixes_df = texts_df.sortWithinPartitions("doc_id", "variant").mapInArrow(
        emit_shuffle_rows, from_arrow_schema(_SHUFFLE_SCHEMA)
    )
    n_partitions = max(
        get_parallelism(docs_df),
        math.ceil(n_suffixes / suffixes_per_group / _GROUPS_PER_TASK),
    )
    subtrees_df = suffixes_df.repartition(
        n_partitions, F.expr("substr(words, 1, int(prefix_bytes))")
    ).sortWithinPartitions("words")
    ranges_df = with_removed_ranges(
        variants_df, subtrees_df.mapInArrow(find_duplicate_spans, SPAN_SCHEMA)
    )
    return unnest_rows(
        ranges_df,
        removed=F.col("removed"),
        remaining=_remove_word_ranges(
            F.expr("coalesce(row.text, '')"), F.col("removed")
        ),
    )


@dataclass(frozen=True)
class _Chunk:
    """The ``suffixes`` of a contiguous run of words, with word ``codes`` and ``hashes`` indexed by symbol."""

    suffixes: Suffixes
    codes: pa.Array
    hashes: np.ndarray

    def prefix_hashes(self, suffixes: Suffixes) -> list[np.ndarray]:
        """Return each suffix's prefix hashes, for every length from one word up to the full anchor."""
        word_hashes = (
            self.hashes[suffixes.symbols[suffixes.places + i]]
            for i in range(_anchor_words(suffixes.window))
        )
        return _prefix_hashes(word_hashes)

    def dealt(
        self, frequent_prefixes: np.ndarray, batch_size: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``_SHUFFLE_SCHEMA`` rows, keying each suffix by its shortest prefix not in the sorted ``frequent_prefixes``.

        The windows of a suffix share only the anchor. If the whole anchor is frequent, each window is emitted separately
        and keyed by all of its words.
        """
        is_frequent = [
            _isin_sorted(hashes, frequent_prefixes)
            for hashes in self.prefix_hashes(self.suffixes)
        ]
        prefix_words = 1 + np.cumprod(is_frequent, axis=0).sum(axis=0)
        is_hot_key = prefix_words > len(is_frequent)
        windows = self.suffixes[is_hot_key].windows()
        for suffixes, key_lengths in (
            self.suffixes[~is_hot_key],
            prefix_words[~is_hot_key],
        ), (windows, windows.lengths):
            repeats = suffixes.repeats()
            yield _spans_to_shuffle_rows(repeats)
            remaining = np.flatnonzero(~repeats.spent)
            for indices in np.split(
                remaining, range(batch_size, len(remaining), batch_size)
            ):
                yield self._coded(suffixes[indices], key_lengths[indices])

    @cached_property
    def _text(self) -> tuple[np.ndarray, np.ndarray]:
        return flatten_binary_array(self.codes.take(self.suffixes.symbols))

    def _coded(self, suffixes: Suffixes, prefix_words: np.ndarray) -> pa.RecordBatch:
        data, offsets = self._text

        def slice_words(start: np.ndarray | int, end: np.ndarray | int) -> pa.Array:
            byte_starts = offsets[suffixes.places + start]
            sizes = offsets[suffixes.places + end] - byte_starts
            return build_binary_array(
                data[concat_ranges(byte_starts, sizes)], np.append(0, np.cumsum(sizes))
            )

        packed = pc.binary_join_element_wise(
            slice_words(0, suffixes.lengths),
            slice_words(-suffixes.leads, 0),
            NO_WORD_CODE,
        )
        prefix_bytes = (
            offsets[suffixes.places + prefix_words] - offsets[suffixes.places]
        )
        origins = (suffixes.origins[name] for name in ORIGIN_DTYPE.names)
        return pa.record_batch(
            [packed, prefix_bytes, *origins, pa.nulls(len(suffixes), pa.int64())],
            _SHUFFLE_SCHEMA,
        )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], code: WordCode, window: int
) -> Iterator[_Chunk]:
    """Yield chunks of bounded size regardless of text length. Chunks overlap so that each window is in exactly one."""
    for batch in batches:
        words, doc_offsets = split_words(batch["text"])
        for chunk_start in range(0, len(words) - window + 1, _CHUNK_WORDS):
            dict_encoded = words[
                chunk_start : chunk_start + _CHUNK_WORDS + window - 1
            ].dictionary_encode()
            symbols = np.asarray(dict_encoded.indices)
            hashes = hash_words(dict_encoded.dictionary)
            codes = code.encode(dict_encoded.dictionary, hashes)
            doc_indices = np.repeat(
                np.arange(len(batch)),
                np.diff(np.clip(doc_offsets - chunk_start, 0, len(symbols))),
            )
            window_starts = np.flatnonzero(
                doc_indices[: len(doc_indices) - window + 1]
                == doc_indices[window - 1 :]
            )
            anchors = _find_anchors(
                hashes[symbols], np.asarray(pc.binary_length(codes))[symbols], window
            )[window_starts]

            run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
            positions, left_lengths = (
                anchors[run_starts],
                anchors[run_starts] - window_starts[run_starts],
            )
            lengths = (
                np.diff(run_starts, append=len(anchors)) + window - 1 - left_lengths
            )
            origins = np.empty(len(positions), ORIGIN_DTYPE)
            origins["doc_id"], origins["variant"] = (
                batch[name].take(doc_indices[positions])
                for name in ("doc_id", "variant")
            )
            origins["start"] = (
                chunk_start + positions - doc_offsets[doc_indices[positions]]
            )
            yield _Chunk(
                Suffixes(window, symbols, positions, left_lengths, lengths, origins),
                codes,
                hashes,
            )
        release_memory()


def _find_anchors(
    hashes: np.ndarray, code_sizes: np.ndarray, window: int
) -> np.ndarray:
    """Return the start of each window's anchor (minimizer), preferring words with long codes and then the lowest hash.

    Rare words have long codes, and an anchor that starts with a rare word seldom occurs in an unrelated passage.
    """
    width = _anchor_words(window)
    n_positions = len(hashes) - width + 1
    frequency_tier = (3 - np.minimum(code_sizes[:n_positions], 3)).astype(np.uint64)
    anchor_hashes = _prefix_hashes(hashes[i : i + n_positions] for i in range(width))[
        -1
    ]
    min_keys = (
        frequency_tier << 62 | anchor_hashes >> 2
    ) >> _POSITION_BITS << _POSITION_BITS | np.arange(n_positions, dtype=np.uint64)
    n_covered, n_candidates = 1, window - width + 1
    while step := min(n_covered, n_candidates - n_covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        n_covered = n_covered + step
    return (min_keys & (1 << _POSITION_BITS) - 1).astype(np.int64)


def _estimate_frequent_prefixes(
    texts_df: DataFrame, code: Broadcast, window: int, suffixes_per_group: int
) -> tuple[np.ndarray, int]:
    """Return the sorted hashes of prefixes with too many suffixes for one group or task, and the total suffix count.

    Both are estimated from a uniform sample of the suffixes of all texts. They only affect partitioning, not the result.
    """
    sample_interval = max(1, suffixes_per_group // _SAMPLES_PER_GROUP)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, WordCode(**code.value), window):
            origin_hashes = _prefix_hashes(
                chunk.suffixes.origins[name].astype(np.uint64)
                for name in ORIGIN_DTYPE.names
            )[-1]
            hashes = chunk.prefix_hashes(
                chunk.suffixes[origin_hashes % sample_interval == 0]
            )
            yield pa.record_batch({"prefix": np.concatenate(hashes).view(np.int64)})

    sample = checkpoint_and_measure(texts_df.mapInArrow(sample_prefixes, "prefix long"))
    n_suffixes = sample.rows // _anchor_words(window) * sample_interval
    max_per_prefix = min(
        suffixes_per_group, n_suffixes // (get_parallelism(texts_df) * _GROUPS_PER_TASK)
    )
    counts_df = (
        sample.table.groupBy("prefix")
        .count()
        .where(F.col("count") > max(max_per_prefix // sample_interval, _MIN_SAMPLES))
    )
    frequent_prefixes = (
        counts_df.orderBy(F.desc("count"), "prefix")
        .limit(MAX_FREQUENT_PREFIXES)
        .select("prefix")
        .toArrow()
    )
    return np.sort(frequent_prefixes["prefix"].to_numpy().view(np.uint64)), n_suffixes


def _spans_to_shuffle_rows(repeats: Repeats) -> pa.RecordBatch:
    """Convert spans to ``_SHUFFLE_SCHEMA`` rows. Their prefix is only a salt that spreads them across partitions."""
    spans = repeats.spans()
    prefixes = (
        pa.array(spans["doc_id"] ^ spans["start"]).cast(pa.string()).cast(pa.binary())
    )
    return pa.record_batch(
        [prefixes, pc.binary_length(prefixes).cast(pa.int64()), *spans.values()],
        _SHUFFLE_SCHEMA,
    )


def _search_subtrees(
    batches: Iterator[pa.RecordBatch], window: int, suffixes_per_group: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in sorted ``_SHUFFLE_SCHEMA`` rows, processing one group at a time.

    A group holds many small subtrees and may end partway through one. Suffixes that share its last prefix and anchor are
    carried over to the next group, unless all their windows are duplicates. This keeps memory bounded even if a prefix
    turns out to be too short.
    """
    carryover = _SHUFFLE_SCHEMA.empty_table()
    for group in _iter_groups(batches, suffixes_per_group):
        yield from group.select([*ORIGIN_DTYPE.names, "end"]).drop_null().to_batches()
        rows = pa.concat_tables(
            [carryover, group.filter(group["end"].is_null())]
        ).combine_chunks()
        if not len(rows):
            continue
        suffixes = _decode_suffixes(rows.to_batches()[0], window)
        repeats = suffixes.repeats()
        yield pa.record_batch(repeats.spans())
        anchors = suffixes.symbols[
            suffixes.places[:, None] + np.arange(_anchor_words(window))
        ]
        last_prefix = rows["words"][-1].as_py()[: rows["prefix_bytes"][-1].as_py()]
        in_last_subtree = pc.starts_with(rows["words"], last_prefix).to_numpy() & (
            anchors == anchors[-1]
        ).all(axis=1)
        carryover = rows.filter(in_last_subtree & ~repeats.spent)
        release_memory()


def _iter_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = _SHUFFLE_SCHEMA.empty_table()
    for batch in batches:
        buffer = pa.concat_tables([buffer, pa.table(batch).cast(_SHUFFLE_SCHEMA)])
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    yield buffer


def _decode_suffixes(rows: pa.RecordBatch, window: int) -> Suffixes:
    words, offsets = split_codes(rows["words"])
    separators = np.flatnonzero(pc.equal(words, NO_WORD_CODE))
    left_lengths = offsets[1:] - separators - 1
    lengths = separators - offsets[:-1]
    origins = np.empty(len(rows), ORIGIN_DTYPE)
    for name in ORIGIN_DTYPE.names:
        origins[name] = rows[name]
    text_order = concat_ranges(
        np.column_stack([separators + 1, offsets[:-1]]).ravel(),
        np.column_stack([left_lengths, lengths]).ravel(),
    )
    symbols = np.asarray(words.dictionary_encode().indices)[text_order]
    return Suffixes(
        window,
        symbols,
        np.cumsum(left_lengths + lengths) - lengths,
        left_lengths,
        lengths,
        origins,
    )


def _remove_word_ranges(text: Column, removed: Column) -> Column:
    """Return ``text`` without the word ranges in ``removed``."""

    def join_remaining_words(words: Column) -> Column:
        slice_bounds = F.array_prepend(removed["end"], 0), F.array_append(
            removed["start"], F.size(words)
        )
        slices = F.zip_with(
            *slice_bounds,
            lambda start, end: F.slice(
                words, (start + 1).cast("int"), (end - start).cast("int")
            ),
        )
        return F.concat(
            F.regexp_extract(text, f"^[{WHITESPACE_CHARS}]*", 0),
            F.array_join(F.flatten(slices), ""),
        )

    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
    )
    return F.when(
        F.size(removed) > 0, bind_once(words_with_whitespace, join_remaining_words)
    ).otherwise(text)


def _anchor_words(window: int) -> int:
    return min(ANCHOR_WORDS, window)


def _prefix_hashes(columns: Iterator[np.ndarray]) -> list[np.ndarray]:
    """Return cumulative hashes for each row: of the first column, of the first two columns, and so on."""
    hashes = [_HASH_MULTIPLIER]
    for column in columns:
        mixed = (column + hashes[-1]) * _HASH_MULTIPLIER
        hashes.append(mixed ^ mixed >> 29)
    return hashes[1:]


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values) < np.searchsorted(
        sorted_values, values, side="right"
    )
