"""Split MinHash buckets of any size into small groups of candidate nodes for exact comparison.

Bucket members are rows of ``bucket, node, n_shingles, signature``. A group is an array of ``node, component``.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.llm.minhash import MinHashConfig
from broadsheet.operators.skew import top_n_per_group, lookup_join, spread
from broadsheet.staging import checkpoint_and_measure

GROUP_SHINGLES = 500_000

_INITIAL_CANDIDATES = 2
_HUB_GROUP_SIZE = 48
_GROUP_SQL = "transform(sort_array(nodes), node -> struct(node AS node, node AS component)) AS group"


def find_initial_candidates(
    members: DataFrame, minhash: MinHashConfig, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return small groups of nodes with their most likely matches, and every ``node`` that may have a match.

    ``members`` must include each bucket's ``n_members``. Buckets are searched in partitions. Each band partitions a
    large cluster differently, so the partitions end up connected. Members of a large bucket are also compared with its
    smallest shingle set (the hub), which is the most similar to all others when texts share a template. Each hub is
    grouped with a few dozen members at a time, so its text is shuffled only once per group.
    """

    def find_nearest_neighbors(tile: list[dict]) -> Iterator[tuple]:
        sizes, signatures = _sizes_and_signatures(tile)
        estimates = minhash.screen(sizes, signatures, sizes, signatures)
        np.fill_diagonal(estimates, 0)
        for row, neighbor_idx, estimate in zip(
            tile, estimates.argmax(axis=1), estimates.max(axis=1).tolist()
        ):
            if estimate:
                yield row["node"], tile[neighbor_idx]["node"], estimate

    partitioned_df = members.withColumn(
        "part", F.expr(f"pmod(xxhash64(node, bucket), ceil(n_members / {tile_rows}))")
    )
    pairs_df = map_groups(
        partitioned_df,
        ["bucket", "part"],
        find_nearest_neighbors,
        "a long, b long, estimate double",
    ).distinct()
    top_pairs_df = checkpoint_and_measure(
        top_n_per_group(
            pairs_df,
            ["a"],
            [F.desc("estimate"), F.xxhash64("a", "b")],
            _INITIAL_CANDIDATES,
            "choice",
        )
    ).table

    large_buckets_df = members.where(F.col("n_members") > tile_rows)
    bucket_hubs = checkpoint_and_measure(
        large_buckets_df.groupBy("bucket").agg(
            F.min(F.struct("n_shingles", "node")).alias("smallest")
        )
    )
    eligible_df = lookup_join(large_buckets_df, bucket_hubs, ["bucket"]).where(
        f"100 * smallest.n_shingles >= {minhash.min_percent} * n_shingles AND smallest.node != node"
    )
    group_size_sql = f"greatest(least({GROUP_SHINGLES} div smallest.n_shingles, {_HUB_GROUP_SIZE}), 1)"
    partition_sql = f"pmod(xxhash64(node), ceil(n_members / {group_size_sql}))"
    assignments_df = eligible_df.groupBy("node").agg(
        F.expr(f"min(struct(smallest, -n_members, bucket, {partition_sql})) AS meeting")
    )
    hub_groups_df = assignments_df.groupBy("meeting").agg(
        F.expr("array_append(collect_list(node), meeting.smallest.node) AS nodes")
    )
    groups_df = top_pairs_df.select(F.array("a", "b").alias("nodes")).union(
        hub_groups_df.select("nodes")
    )
    return groups_df.selectExpr(_GROUP_SQL), large_buckets_df.select("node").union(
        top_pairs_df.select("a")
    )


def filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span more than one ``component``, with each bucket's ``n_members``.

    Each bucket is rekeyed by its minimum node hash, so buckets with mostly the same members usually merge.
    """
    bucket_stats_df = members.groupBy("bucket").agg(
        F.count("*").alias("n_members"),
        F.min(F.xxhash64("node")).alias("leader"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    columns = "node", "n_shingles", "signature", "component"
    unresolved_df = lookup_join(
        members.select("bucket", *columns),
        checkpoint_and_measure(bucket_stats_df.where("mixed")),
        ["bucket"],
    )
    return unresolved_df.select(F.col("leader").alias("bucket"), *columns, "n_members")


def build_prefix_filter_buckets(
    shingles_df: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Map ``node, n_shingles, shingle`` rows to ``bucket, node`` rows so that any two matching nodes share a bucket.

    Implements prefix and positional filtering (Xiao et al. 2008). The overlap of two sets contains nothing rarer than
    their rarest shared shingle, so a node joins a shingle's bucket only if it has enough shingles that are more
    frequent. Texts that share a template but differ too much elsewhere are therefore never compared.
    """
    shingle_counts = checkpoint_and_measure(
        shingles_df.groupBy("shingle").count().where("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    ranked_df = lookup_join(shingles_df, shingle_counts, ["shingle"]).withColumn(
        "most_common", F.row_number().over(frequency_window)
    )
    prefixes_df = checkpoint_and_measure(
        ranked_df.where(f"100L * most_common >= {minhash.min_percent} * n_shingles")
    ).table
    min_sizes = checkpoint_and_measure(
        prefixes_df.groupBy("shingle").agg(F.min("n_shingles").alias("smallest"))
    )
    positional_filter_sql = f"100L * most_common >= {minhash.min_percent} * (n_shingles + smallest - most_common)"
    return (
        lookup_join(prefixes_df, min_sizes, ["shingle"])
        .where(positional_filter_sql)
        .selectExpr("shingle AS bucket", "node")
    )


def build_candidate_groups(
    members: DataFrame, minhash: MinHashConfig, tile_rows: int
) -> DataFrame:
    """Build groups of bounded size that cover every cross-component candidate pair within each bucket."""
    members = checkpoint_and_measure(members.drop("n_members").distinct()).table
    counts_by_bucket = members.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_sizes_df = counts_by_bucket.agg(
        F.sum("count").alias("n_members"),
        F.max(F.struct("count", "component")).alias("largest"),
    )
    # Partition a bucket's largest component separately, since its members need no comparison with each other.
    # Small buckets are not split.
    layout_df = bucket_sizes_df.selectExpr(
        "*", f"n_members > {tile_rows} AS cut"
    ).selectExpr(
        "bucket",
        "if(cut, largest.component, NULL) AS major",
        f"ceil((n_members - if(cut, largest.count, 0)) / {tile_rows}) AS minor_parts",
        f"ceil(if(cut, largest.count, 0) / {tile_rows}) AS major_parts",
    )
    node_hash_sql = "xxhash64(node, 0)"
    replicated_df = lookup_join(
        members, checkpoint_and_measure(layout_df), ["bucket"]
    ).selectExpr(
        *members.columns,
        f"if(component = major, minor_parts + pmod({node_hash_sql}, major_parts), pmod({node_hash_sql}, minor_parts)) AS part",
        "explode(sequence(0, minor_parts - 1 + if(component = major, 0, major_parts))) AS other",
    )

    def group_candidate_pairs(tile: list[dict]) -> Iterator[tuple]:
        sizes, signatures = _sizes_and_signatures(tile)
        part, other_part, component = (
            np.array([row[name] for row in tile])
            for name in ("part", "other", "component")
        )
        left = np.flatnonzero(part <= other_part)
        right = np.flatnonzero(part >= other_part)
        estimates = minhash.screen(
            sizes[left], signatures[left], sizes[right], signatures[right]
        )
        i, j = np.nonzero((estimates > 0) & (component[left, None] != component[right]))
        pairs = np.sort([left[i], right[j]], axis=0)
        block_ids = np.cumsum(sizes) // GROUP_SHINGLES
        group_ids = block_ids[pairs[0]] * (block_ids[-1] + 1) + block_ids[pairs[1]]
        for group_id in np.unique(group_ids):
            yield (
                [
                    (tile[k]["node"], tile[k]["component"])
                    for k in np.unique(pairs[:, group_ids == group_id])
                ],
            )

    tiles_df = replicated_df.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    )
    return map_groups(
        tiles_df,
        ["bucket", "low", "high"],
        group_candidate_pairs,
        "group array<struct<node: long, component: long>>",
    )


def map_groups(
    rows: DataFrame,
    keys: list[str],
    func: Callable[[list[dict]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group's rows, deduplicated and sorted by node.

    Groups share Arrow batches because most are too small to justify a batch each.
    """
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        for _, group in groupby(
            (row for batch_slice in slices for row in batch_slice.to_pylist()),
            itemgetter(*keys),
        ):
            yield from func(list({row["node"]: row for row in group}.values()))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_results(batches), 1000):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema)

    return (
        spread(rows, *keys)
        .sortWithinPartitions(*keys, "node")
        .mapInArrow(process_partition, schema_ddl)
    )


def _sizes_and_signatures(tile: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    signatures = np.frombuffer(b"".join(row["signature"] for row in tile), np.uint64)
    return np.array([row["n_shingles"] for row in tile]), signatures.reshape(
        len(tile), -1
    )
