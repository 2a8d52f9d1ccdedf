"""Near-duplicate detection with b-bit MinHash (Li and König 2010), verified against full shingle sets."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.buckets import (
    build_candidate_groups,
    find_initial_candidates,
    map_groups,
    build_prefix_filter_buckets,
    filter_unresolved_buckets,
)
from broadsheet.llm.frames import (
    join_nested_rows,
    document_key,
    unnest_rows,
    iter_utf8_bytes,
)
from broadsheet.llm.minhash import MinHashConfig
from broadsheet.operators.graphs import connected_components
from broadsheet.operators.skew import lookup_join
from broadsheet.staging import Pinned, checkpoint_and_measure, stage

TILE_ROWS = 256


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate clusters. Rows with the same id and text form one unit, whose row count is ``repeats``."""

    units: Pinned

    def per_document(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, kept`` for each distinct (id, text) pair."""
        return self.units.table.select(
            "key.doc_id", "n_shingles", "component_id", "kept"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping exactly one row per cluster even if that row has exact duplicates."""
        duplicate_keys = self.units.where("NOT kept OR repeats > 1").select("key")
        deduplicated = join_nested_rows(
            docs,
            document_key(),
            checkpoint_and_measure(duplicate_keys.table),
            "left_anti",
        ).select("row")
        if self.units.counts["repeated"]:
            exact_duplicates = join_nested_rows(
                docs,
                document_key(),
                self.units.where("kept AND repeats > 1").select("key"),
                "left_semi",
            )
            deduplicated = deduplicated.union(
                exact_duplicates.groupBy("key")
                .agg(F.first("row").alias("row"))
                .select("row")
            )
        return unnest_rows(deduplicated)


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    tile_rows: int = TILE_ROWS,
) -> NearDuplicates:
    """Cluster documents into connected components, with an edge wherever Jaccard similarity reaches the threshold.

    Each component is identified by its smallest ``doc_id``, and that document is kept.

    Identical shingle sets are collapsed into one node before any comparison. Nodes that share an LSH bucket are
    candidates; their similarity is estimated from their signatures and verified on the full sets. The first pass checks
    only each node's most likely matches, which connects even a very large cluster in linear time. The second pass
    checks all candidates still in different components, so no edge is missed because of bucket size. A bucket with more
    than ``tile_rows`` nodes is pruned by an exact prefix filter and then split into tiles, which emit their members
    rather than all pairs.

    A text that is null or has no words matches nothing and is kept. Rows that share an id are evaluated by their own
    texts. Null ids sort last. Empty input gives no rows.
    """
    sketches = stage(
        docs.select(document_key().alias("key"), _minhash_sketch(minhash)).select(
            "key", "sketch.*"
        ),
        "sketches",
    )
    units = sketches.groupBy("key", "digest", "n_shingles").agg(
        F.count("*").alias("repeats")
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    by_shingle_set = sketches.where("n_shingles > 0").groupBy(
        "digest", "n_shingles", "buckets", "signature"
    )
    distinct_sets = by_shingle_set.agg(F.min(sort_key).alias("first")).withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes = stage(distinct_sets, "nodes")

    node_buckets = nodes.select(
        "node", "n_shingles", "signature", F.explode("buckets").alias("bucket")
    )
    shared_buckets = checkpoint_and_measure(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("n_members"))
        .where("n_members > 1")
    )
    members = stage(lookup_join(node_buckets, shared_buckets, ["bucket"]), "members")

    groups, candidate_nodes = find_initial_candidates(members, minhash, tile_rows)
    candidate_keys = checkpoint_and_measure(
        nodes.select("node", "n_shingles", "first.key").join(
            candidate_nodes.distinct(), "node"
        )
    )
    candidate_docs = join_nested_rows(
        docs.select("doc_id", "text"), document_key(), candidate_keys, "inner"
    )
    texts = stage(
        candidate_docs.selectExpr(
            "node", "n_shingles", "binary(row.text) AS text"
        ).distinct(),
        "texts",
    )
    components = _verify_candidates(groups, texts, minhash)

    members = lookup_join(members, candidate_keys.select("node"), ["node"], "left_semi")
    unresolved = checkpoint_and_measure(
        filter_unresolved_buckets(_with_components(members, components)),
        crowded=f"n_members > {tile_rows}",
    )
    remaining = unresolved.table.where(F.col("n_members") <= tile_rows)
    if unresolved.counts["crowded"]:
        remaining = remaining.union(
            _rebucket_by_rare_shingles(
                unresolved.table.where(F.col("n_members") > tile_rows), texts, minhash
            )
        )
    merged_components = _verify_candidates(
        build_candidate_groups(remaining, minhash, tile_rows), texts, minhash
    )

    clustered = _with_components(nodes.select("node", "digest", "first"), components)
    clustered = checkpoint_and_measure(
        _with_components(
            clustered.selectExpr("component AS node", "digest", "first"),
            merged_components,
        )
    ).table
    canonical_keys = checkpoint_and_measure(
        clustered.groupBy("component").agg(F.min("first")["key"].alias("keeper"))
    )
    canonical_by_digest = checkpoint_and_measure(
        lookup_join(clustered, canonical_keys, ["component"]).select("digest", "keeper")
    )
    units_with_canonical = lookup_join(
        units, canonical_by_digest, ["digest"], "left"
    ).withColumn("keeper", F.coalesce("keeper", "key"))
    result = units_with_canonical.selectExpr(
        "key",
        "repeats",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "keeper = key AS kept",
    )
    return NearDuplicates(
        checkpoint_and_measure(result, repeated="kept AND repeats > 1")
    )


def _minhash_sketch(minhash: MinHashConfig) -> Column:
    """Build a struct of the shingle set's ``digest``, ``n_shingles``, LSH ``buckets`` and packed ``signature``."""
    fields = dict(
        digest=pa.binary(),
        n_shingles=pa.int64(),
        buckets=pa.list_(pa.int64()),
        signature=pa.binary(),
    )

    @F.arrow_udf(
        "digest binary, n_shingles long, buckets array<long>, signature binary"
    )
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = map(minhash.shingles, iter_utf8_bytes(texts))
        return pa.array(
            [
                (xxhash.xxh3_128_digest(s), len(s), *minhash.sketch(s))
                for s in shingle_sets
            ],
            pa.struct(fields),
        )

    return compute_sketches("text").alias("sketch")


def _with_components(nodes: DataFrame, components: Pinned) -> DataFrame:
    return lookup_join(nodes, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _rebucket_by_rare_shingles(
    members: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Reassign the unresolved members of oversized buckets to new buckets keyed by their rarest shingles."""

    @F.arrow_udf("array<long>")
    def compute_shingles(values: pa.Array) -> pa.Array:
        return pa.array(
            [minhash.shingles(text).view(np.int64) for text in iter_utf8_bytes(values)],
            pa.list_(pa.int64()),
        )

    distinct_members = checkpoint_and_measure(
        members.drop("bucket", "n_members").distinct()
    )
    member_texts = lookup_join(
        texts, distinct_members.select("node"), ["node"], "left_semi"
    )
    shingles = stage(
        member_texts.select(
            "node",
            "n_shingles",
            F.explode_outer(compute_shingles("text")).alias("shingle"),
        ),
        "sets",
    )
    return filter_unresolved_buckets(
        lookup_join(
            build_prefix_filter_buckets(shingles, minhash), distinct_members, ["node"]
        )
    )


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> Pinned:
    """Verify candidate groups on full shingle sets and map existing components (``node``) to a merged ``component``."""
    group_members = checkpoint_and_measure(
        groups.distinct().select(
            F.unhex(F.md5(F.to_json("group"))).alias("group"), F.inline("group")
        )
    )

    def find_edges(group: list[dict]) -> Iterator[tuple]:
        shingle_sets = [minhash.shingles(row["text"]) for row in group]
        for i, j in minhash.spanning_links(
            shingle_sets, np.array([row["component"] for row in group])
        ):
            yield group[i]["component"], group[j]["component"]

    edges = map_groups(
        lookup_join(texts, group_members, ["node"]),
        ["group"],
        find_edges,
        "a long, b long",
    )
    return connected_components(checkpoint_and_measure(edges).table)
