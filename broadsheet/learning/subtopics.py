"""Cluster each query's hits into a few labelled subtopics, using k-means on the hits' term vectors.

A query's hits are hash-partitioned into blocks of bounded size. The first block provides the initial centroids, which
are final for single-block queries. Larger queries refine their centroids over all blocks until their fit stops
improving. Centroids are broadcast for a bounded batch of queries at a time, so article vectors are not copied per hit.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.clusters import (
    assign_clusters,
    fit_centroids,
    group_members,
    group_sums,
)
from broadsheet.functions.relevance import EXACT
from broadsheet.learning.topics import (
    as_matrix,
    build_sparse_vectors,
    assign_term_slots,
)
from broadsheet.operators.search import Search
from broadsheet.operators.skew import (
    top_n_per_group,
    lookup_join,
    with_row_number,
    spread,
    get_parallelism,
)
from broadsheet.staging import Pinned, checkpoint_and_measure, stage

BLOCK_HITS = 500
NUM_SLOTS = 2048
# Maximum number of centroid entries refined in one batch and broadcast to every task.
PANEL_ENTRIES = 1 << 22

_INITIAL_CLUSTERS_SCHEMA = "query string, centres array<float>, members array<struct<docid string, score double, group int>>"
_HITS_PER_TASK = 100_000


def cluster_search_results(
    search: Search,
    groups: int = 5,
    num_label_terms: int = 4,
    tolerance: float = 0.01,
    max_passes: int = 30,
) -> DataFrame:
    """Assign every exact hit to a subtopic, returning ``query, docid, score, subtopic, subtopic_size, label``.

    The corpus must have been analysed with its full vocabulary. Subtopics are numbered from 1 by descending size. A
    label lists terms that are frequent in the subtopic and rare elsewhere, excluding the query terms.
    """
    terms = assign_term_slots(search.corpus, NUM_SLOTS)
    hits = checkpoint_and_measure(search.scores(EXACT))
    block_counts = checkpoint_and_measure(
        hits.table.groupBy("query").agg(
            F.ceil(F.count("*") / BLOCK_HITS).alias("n_blocks")
        )
    )
    term_ids = F.collect_list(
        F.col("place").cast("int" if terms.rows < 1 << 31 else "long")
    ).alias("places")
    article_features = stage(
        build_sparse_vectors(search.corpus.documents, terms, term_ids), "sparse"
    )
    vectors = article_features.drop("places")
    first_blocks = lookup_join(hits.table, block_counts, ["query"]).where(
        "pmod(xxhash64(docid), n_blocks) = 0"
    )
    initial_clusters = checkpoint_and_measure(
        _starts(
            lookup_join(vectors, checkpoint_and_measure(first_blocks), ["docid"]),
            groups,
            max_passes,
        )
    ).table

    members = initial_clusters.select("query", F.inline("members"))
    large_queries = (
        block_counts.table.where("n_blocks > 1")
        .join(initial_clusters.select("query"), "query")
        .selectExpr("query", "0 AS batch")
    )
    large_queries = checkpoint_and_measure(
        with_row_number(large_queries, ["batch"], [F.col("query")], "number").drop(
            "batch"
        )
    )
    batch_size = max(PANEL_ENTRIES // (groups * NUM_SLOTS), 1)
    for offset in range(0, large_queries.rows, batch_size):
        query_batch = checkpoint_and_measure(
            large_queries.table.where(
                F.col("number").between(offset + 1, offset + batch_size)
            )
        )
        members = members.union(
            _refine_assignments(
                query_batch,
                initial_clusters,
                hits.table,
                vectors,
                tolerance,
                max_passes,
            )
        )
    members = checkpoint_and_measure(
        lookup_join(checkpoint_and_measure(members).table, block_counts, ["query"])
    )
    labels = _label_subtopics(
        members, article_features, search, terms, groups, num_label_terms
    )
    members = members.table
    subtopics = members.groupBy("query", "group").agg(
        F.count("*").alias("subtopic_size"), F.min("docid").alias("first")
    )
    subtopics = subtopics.selectExpr(
        "*",
        "rank() OVER (PARTITION BY query ORDER BY subtopic_size DESC, first) subtopic",
    )
    labelled = subtopics.join(labels, ["query", "group"], "left")
    return lookup_join(
        members, checkpoint_and_measure(labelled), ["query", "group"]
    ).selectExpr(
        "query",
        "docid",
        "score",
        "subtopic",
        "subtopic_size",
        "coalesce(label, array()) AS label",
    )


def _starts(first_blocks: DataFrame, groups: int, max_passes: int) -> DataFrame:
    """Return one row per query, with its clustered ``members`` if it has one block, or else its initial ``centres``."""
    num_slots = NUM_SLOTS

    def cluster_block(block: pa.Table) -> pa.Table:
        hits = block.sort_by("docid").combine_chunks().to_batches()[0]
        centres = fit_centroids(hits["entries"], groups, num_slots, max_passes)
        assignments = pa.array(assign_clusters(hits["entries"], centres))
        members = hits.select(["docid", "score"]).append_column("group", assignments)
        is_final = hits["n_blocks"][0].as_py() == 1
        return pa.table(
            {
                "query": hits["query"][:1],
                "centres": [centres.ravel()[: 0 if is_final else None]],
                "members": pa.ListArray.from_arrays(
                    [0, len(hits) * is_final], members.to_struct_array()
                ),
            }
        )

    return (
        spread(first_blocks, "query")
        .groupBy("query")
        .applyInArrow(cluster_block, _INITIAL_CLUSTERS_SCHEMA)
    )


def _refine_assignments(
    query_batch: Pinned,
    initial_clusters: DataFrame,
    hits: DataFrame,
    vectors: DataFrame,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    """Run k-means over all hits of the numbered queries in ``query_batch``; return ``query, docid, score, group``."""
    hits_by_doc = (
        lookup_join(hits, query_batch, ["query"])
        .groupBy("docid")
        .agg(F.expr("collect_list(struct(number, score)) own"))
    )
    hits_by_doc = hits_by_doc.selectExpr(
        "docid", "own.number AS numbers", "own.score AS scores"
    )
    articles = stage(
        spread(vectors, "docid").join(hits_by_doc.hint("merge"), "docid"), "articles"
    )

    def apply_kernel(
        kernel: Callable, centres: dict, columns: list[str], schema: str
    ) -> DataFrame:
        broadcast_centres = articles.sparkSession.sparkContext.broadcast(centres)
        return articles.select(columns).mapInArrow(
            lambda batches: kernel(batches, broadcast_centres.value), schema
        )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        sums = as_matrix(partials["sums"]).sum(axis=0, dtype=float).astype(np.float32)
        return pa.table(
            {
                "number": partials["number"][:1],
                "fit": [partials["fit"].to_numpy().sum()],
                "sums": [sums],
            }
        )

    centres = _centroids_by_query_number(
        lookup_join(initial_clusters, query_batch, ["query"])
        .select("number", "centres")
        .toArrow(),
        "centres",
    )
    active_fits, schema = (
        dict.fromkeys(centres, 0.0),
        "number bigint, fit double, sums array<float>",
    )
    for _ in range(max_passes):
        partial_sums = apply_kernel(
            group_sums,
            {number: centres[number] for number in active_fits},
            ["entries", "numbers"],
            schema,
        )
        totals = (
            partial_sums.groupBy("number")
            .applyInArrow(merge_partial_sums, schema)
            .toArrow()
        )
        centres = centres | _centroids_by_query_number(totals, "sums")
        new_fits = zip(totals["number"].to_pylist(), totals["fit"].to_pylist())
        if not (
            active_fits := {
                number: fit
                for number, fit in new_fits
                if fit > active_fits[number] * (1 + tolerance)
            }
        ):
            break
    members = apply_kernel(
        group_members,
        centres,
        articles.columns,
        "number bigint, docid string, score double, group int",
    )
    return lookup_join(members, query_batch, ["number"]).select(
        "query", "docid", "score", "group"
    )


def _centroids_by_query_number(rows: pa.Table, centres: str) -> dict[int, np.ndarray]:
    return dict(
        zip(
            rows["number"].to_pylist(),
            as_matrix(rows[centres]).reshape(len(rows), -1, NUM_SLOTS),
        )
    )


def _label_subtopics(
    members: Pinned,
    articles: DataFrame,
    search: Search,
    terms: Pinned,
    groups: int,
    num_label_terms: int,
) -> DataFrame:
    """Label each cluster with its top-scoring terms.

    A term's score is its weight, times its count in the cluster, times the cluster's share of its count in all hits.
    """
    num_partitions = max(get_parallelism(members.table), members.rows // _HITS_PER_TASK)
    # An article's terms are shuffled once per hit, so use integer IDs to reduce the shuffle size.
    hit_terms = members.table.join(
        articles.select("docid", "places")
        .repartition(num_partitions, "docid")
        .hint("merge"),
        "docid",
    )
    # Salt each query so that up to 100 blocks are aggregated together and few partial counts are shuffled.
    salted = hit_terms.selectExpr(
        "query",
        "group",
        "places",
        "pmod(xxhash64(docid), n_blocks div 100 + 1) AS part",
    )
    occurrences = salted.repartition(num_partitions, "query", "part").selectExpr(
        "query", "group", "explode(places) AS place"
    )
    group_counts_sql = ", ".join(
        f"count_if(group = {group_id})" for group_id in range(groups)
    )
    counts = occurrences.groupBy("query", "place").agg(
        F.expr(f"array({group_counts_sql}) AS uses"), F.expr("count(*) AS total")
    )
    term_counts = lookup_join(
        stage(counts, "mentions"),
        checkpoint_and_measure(terms.table.select("place", "term", "weight")),
        ["place"],
    )
    non_query_terms = lookup_join(
        term_counts,
        search.batch.terms.select("query", "term"),
        ["query", "term"],
        "left_anti",
    )
    term_scores = non_query_terms.selectExpr(
        "*", "posexplode(uses) AS (group, count)"
    ).where("count > 0")
    term_scores = term_scores.selectExpr(
        "query", "group", "term", "abs(double(weight)) * count * count / total AS merit"
    )
    top_terms = top_n_per_group(
        term_scores,
        ["query", "group"],
        [F.desc("merit"), F.col("term")],
        num_label_terms,
        "place",
    )
    return top_terms.groupBy("query", "group").agg(
        F.expr("sort_array(collect_list(struct(place, term))).term AS label")
    )
