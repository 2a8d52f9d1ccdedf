"""Archive-wide near-duplicate title search using MinHash LSH, with bounded work per title.

Each title gets many LSH keys, each built from three MinHashes of the character trigrams in one fifth of the title. At a
distance of 0.2 with worst-case edit placement, about 95% of pairs share a key. Keys shared by many titles are extended
until their buckets are small (Bawa et al., 2005). Distances are computed only for the candidates with the highest
trigram overlap. A near-duplicate may be missed, but every reported one is verified, and results do not depend on
partitioning.

Each title is shuffled once per key, to the cell (shuffle group) that holds the key and all its extensions. Titles are
shuffled as compressed text, which is several times smaller than the hashes that the cell derives from it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.batches import pieces, group_indices_by_value
from broadsheet.functions.titles import (
    DEFAULT_DISTANCE_THRESHOLD,
    find_candidate_matches,
    title_distance,
)
from broadsheet.functions.trigrams import LshKeyFamily, Trigrams, xxhash64_rows
from broadsheet.operators.skew import lookup_join, spread, get_parallelism
from broadsheet.staging import Pinned, checkpoint_and_measure

NUM_LSH_KEYS = 210
CANDIDATES_PER_TITLE = 3

_BUCKET_SIZE = 12
_MAX_KEY_EXTENSIONS = 3
# Candidates from this many keys set a title's overlap threshold (``bar``). Later ones are shuffled only if they meet it.
_FIRST_KEYS = 15
_THRESHOLD_STEPS = 64
_CELL_BYTES = 16 << 20
_CELLS_PER_TASK = 8
_HASH_CHUNK_BYTES = 1 << 17
# Sample one in this many titles to detect hot keys that would overload a cell.
_SAMPLE_STEP = 1000
_MAX_HOT_KEYS = 100_000


def find_near_duplicate_titles(
    articles: DataFrame,
    threshold: float = DEFAULT_DISTANCE_THRESHOLD,
    keys: int = NUM_LSH_KEYS,
    top_k: int = CANDIDATES_PER_TITLE,
) -> DataFrame:
    """Return ``title, twin_title, distance`` for each distinct title whose nearest candidate is below ``threshold``.

    Candidates come from ``find_candidate_pairs``. Recall decreases as the distance between two titles grows.
    """
    titles = distinct_titles(articles)
    other_titles = titles.select(
        F.col("id").alias("other"), F.col("title").alias("twin_title")
    )
    title_pairs = lookup_join(
        lookup_join(
            checkpoint_and_measure(find_candidate_pairs(titles, keys, top_k)).table,
            titles,
            ["id"],
        ),
        other_titles,
        ["other"],
    )
    prefiltered = spread(title_pairs, "id").where(
        F.size(
            find_candidate_matches("array(title)", "array(twin_title)", threshold)[0]
        )
        > 0
    )
    distances = prefiltered.select(
        "title", "twin_title", title_distance("title", "twin_title").alias("distance")
    )
    near_duplicates = distances.where(F.col("distance") < threshold)
    nearest = near_duplicates.groupBy("title").agg(
        F.expr("min(struct(distance, twin_title)) AS best")
    )
    return nearest.select("title", "best.twin_title", "best.distance")


def distinct_titles(articles: DataFrame) -> Pinned:
    return checkpoint_and_measure(
        articles.select("title")
        .where("title != ''")
        .distinct()
        .withColumn("id", F.xxhash64("title"))
    )


def find_candidate_pairs(
    titles: Pinned, keys: int = NUM_LSH_KEYS, top_k: int = CANDIDATES_PER_TITLE
) -> DataFrame:
    """Return ``id, other``, pairing each title with the ``top_k`` titles in its LSH buckets by trigram overlap."""
    buckets = _Buckets.of(titles, keys)
    n_initial_keys = min(keys, _FIRST_KEYS)
    initial_titles = titles.select("id", "title", F.lit(0).cast("tinyint").alias("bar"))
    top_candidates = checkpoint_and_measure(
        _keep_top_candidates(
            _find_pairs_in_cells(initial_titles, buckets, range(n_initial_keys), top_k),
            top_k,
        )
    ).table
    if keys > n_initial_keys:
        thresholds = top_candidates.where(F.col("place") == top_k).selectExpr(
            "id", f"tinyint(overlap * {_THRESHOLD_STEPS}) AS bar"
        )
        titles_with_thresholds = checkpoint_and_measure(
            titles.table.join(thresholds, "id", "left").fillna(0, ["bar"])
        )
        top_candidates = _keep_top_candidates(
            top_candidates.drop("place").union(
                _find_pairs_in_cells(
                    titles_with_thresholds, buckets, range(n_initial_keys, keys), top_k
                )
            ),
            top_k,
        )
    return top_candidates.select("id", "other")


@dataclass(frozen=True)
class _Buckets:
    """Assigns titles to LSH buckets. ``hot`` holds the keys that overflow a bucket even in a sample, with their counts."""

    family: LshKeyFamily
    hot: pa.Table

    @classmethod
    def of(cls, titles: Pinned, n_keys: int) -> "_Buckets":
        family = LshKeyFamily(n_keys)

        def generate_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                chunk
                for batch in batches
                for chunk in pieces(batch["title"], _HASH_CHUNK_BYTES // n_keys)
            ):
                trigrams = Trigrams(
                    chunk.take(np.repeat(np.arange(len(chunk)), n_keys))
                )
                keys = [family.keys(trigrams, np.tile(np.arange(n_keys), len(chunk)))]
                for _ in range(_MAX_KEY_EXTENSIONS):
                    keys.append(family.lengthened(trigrams, keys[-1]))
                yield pa.record_batch({"key": np.concatenate(keys)})

        sampled_keys = titles.table.where(f"id % {_SAMPLE_STEP:d} = 0").mapInArrow(
            generate_keys, "key bigint"
        )
        hot_keys = (
            sampled_keys.groupBy("key").count().where(F.col("count") > _BUCKET_SIZE)
        )
        return cls(
            family,
            hot_keys.orderBy(F.desc("count"), "key").limit(_MAX_HOT_KEYS).toArrow(),
        )

    def cell_keys(
        self, members: pa.RecordBatch, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys that route members to cells and their extension counts. Hot keys are extended, then salted."""
        lengths = np.zeros(len(keys), np.int8)
        hot_keys = self.hot["key"].to_numpy()
        hot_indices = np.flatnonzero(np.isin(keys, hot_keys))
        for _ in range(_MAX_KEY_EXTENSIONS):
            self._lengthen(members, keys, lengths, hot_indices)
            hot_indices = hot_indices[np.isin(keys[hot_indices], hot_keys)]
        n_salts = (
            self.hot["count"]
            .take(pc.index_in(keys[hot_indices], self.hot["key"]))
            .to_numpy()
            // _BUCKET_SIZE
        )
        keys[hot_indices] += members["id"].to_numpy()[hot_indices] % n_salts
        return keys, lengths

    def small(self, members: pa.RecordBatch) -> np.ndarray:
        """Assign each of a cell's ``id, title, number`` rows to a bucket of at most about ``_BUCKET_SIZE`` rows.

        Keys of oversized buckets are extended by one MinHash at a time, up to ``_MAX_KEY_EXTENSIONS`` times. Titles
        still in an oversized bucket are similar enough to be interchangeable as candidates, so they are split by hash.
        """
        keys = _hash_titles_in_chunks(
            members,
            lambda trigrams, chunk: self.family.keys(
                trigrams, chunk["number"].to_numpy()
            ),
        )
        keys, lengths = self.cell_keys(members, keys)
        oversized = np.flatnonzero(_count_key_occurrences(keys) > _BUCKET_SIZE)
        for _ in range(_MAX_KEY_EXTENSIONS):
            self._lengthen(
                members,
                keys,
                lengths,
                oversized[lengths[oversized] < _MAX_KEY_EXTENSIONS],
            )
            oversized = oversized[
                _count_key_occurrences(keys[oversized]) > _BUCKET_SIZE
            ]
        oversized_keys = keys[oversized]
        ids = members["id"].to_numpy()[oversized]
        keys[oversized] = xxhash64_rows(
            oversized_keys,
            xxhash64_rows(ids, oversized_keys)
            % -(-_count_key_occurrences(oversized_keys) // _BUCKET_SIZE),
        )
        return keys

    def _lengthen(
        self,
        members: pa.RecordBatch,
        keys: np.ndarray,
        lengths: np.ndarray,
        indices: np.ndarray,
    ) -> None:
        if len(indices):
            keyed_titles = pa.record_batch(
                {"title": members["title"].take(indices), "key": keys[indices]}
            )
            keys[indices] = _hash_titles_in_chunks(
                keyed_titles,
                lambda trigrams, chunk: self.family.lengthened(
                    trigrams, chunk["key"].to_numpy()
                ),
            )
            lengths[indices] += 1


def _find_pairs_in_cells(
    titles: Pinned, buckets: _Buckets, key_numbers: range, top_k: int
) -> DataFrame:
    """Return ``id, other, overlap`` for each title's top candidates per cell, using the LSH keys in ``key_numbers``."""
    parallelism = get_parallelism(titles.table)
    n_cells = max(parallelism, titles.bytes * len(key_numbers) // _CELL_BYTES)

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in pieces(batch)):
            trigrams = Trigrams(chunk["title"])
            cell_ids = np.empty(
                (len(chunk), len(key_numbers)), np.min_scalar_type(n_cells)
            )
            for column, key_number in enumerate(key_numbers):
                keys = buckets.family.keys(trigrams, np.full(len(chunk), key_number))
                cell_ids[:, column] = (
                    xxhash64_rows(buckets.cell_keys(chunk, keys)[0]) % n_cells
                )
            for cell, indices in group_indices_by_value(cell_ids.ravel()):
                member_key_numbers = pa.array(
                    (key_numbers.start + indices % len(key_numbers)).astype(
                        np.min_scalar_type(key_numbers.stop)
                    )
                )
                members = chunk.take(indices // len(key_numbers)).append_column(
                    "number", member_key_numbers
                )
                yield pa.record_batch(
                    {"cell": [cell], "parcel": [_serialize_batch(members)]}
                )

    def find_cell_candidates(cell_payloads: pa.Table) -> pa.Table:
        members = pa.concat_batches(
            [
                _deserialize_batch(payload.as_buffer())
                for payload in cell_payloads["parcel"]
            ]
        )
        return _top_candidates_in_buckets(members, buckets.small(members), top_k)

    payloads = spread(titles.table, "id").mapInArrow(
        route_to_cells, "cell bigint, parcel binary"
    )
    partitioned = payloads.repartition(
        max(parallelism, n_cells // _CELLS_PER_TASK), "cell"
    )
    return partitioned.groupBy("cell").applyInArrow(
        find_cell_candidates, "id bigint, other bigint, overlap double"
    )


def _keep_top_candidates(pairs: DataFrame, top_k: int) -> DataFrame:
    # A pair appears once per shared key. Using dense_rank lets Spark apply the top-k limit before deduplicating.
    rank = F.dense_rank().over(
        Window.partitionBy("id").orderBy(F.desc("overlap"), "other")
    )
    return pairs.withColumn("place", rank).where(F.col("place") <= top_k).distinct()


def _top_candidates_in_buckets(
    members: pa.RecordBatch, keys: np.ndarray, top_k: int
) -> pa.Table:
    """Return each title's ``top_k`` same-bucket candidates by trigram overlap, excluding those below its ``bar``."""
    order = np.flatnonzero(_count_key_occurrences(keys) > 1)
    order = order[np.argsort(keys[order])]
    members, keys = members.take(order), keys[order]
    ids = members["id"].to_numpy()
    thresholds = members["bar"].to_numpy() / _THRESHOLD_STEPS
    sketches = _hash_titles_in_chunks(members, lambda trigrams, _: trigrams.sketches())
    bit_counts = np.bitwise_count(sketches).sum(axis=1)
    pairs = [(ids[:0], ids[:0], thresholds[:0])]
    left = np.arange(len(keys))
    offset = 0
    while len(left):
        offset += 1
        left = left[left + offset < len(keys)]
        left = left[keys[left] == keys[left + offset]]
        intersection = np.bitwise_count(sketches[left] & sketches[left + offset]).sum(
            axis=1
        )
        overlap = intersection / (
            bit_counts[left] + bit_counts[left + offset] - intersection
        )
        for src, dst in (left, left + offset), (left + offset, left):
            mask = (overlap >= thresholds[src]) & (ids[src] != ids[dst])
            pairs.append((ids[src[mask]], ids[dst[mask]], overlap[mask]))
    src, dst, overlap = map(np.concatenate, zip(*pairs))
    order = np.lexsort((dst, -overlap, src))
    order = np.delete(
        order,
        1 + np.flatnonzero((np.diff(src[order]) == 0) & (np.diff(dst[order]) == 0)),
    )
    order = order[
        np.arange(len(order)) - np.searchsorted(src[order], src[order]) < top_k
    ]
    return pa.table({"id": src[order], "other": dst[order], "overlap": overlap[order]})


def _hash_titles_in_chunks(
    rows: pa.RecordBatch, hash_fn: Callable[[Trigrams, pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    return np.concatenate(
        [
            hash_fn(Trigrams(chunk["title"]), chunk)
            for chunk in pieces(rows, _HASH_CHUNK_BYTES)
        ]
    )


def _count_key_occurrences(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(parcel: pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        parcel, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
