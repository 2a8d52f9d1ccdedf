"""Graph jobs: connected components, and PageRank over the links between articles."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.text import link_targets
from broadsheet.operators.skew import lookup_join
from broadsheet.staging import (
    SLICE_ROWS_CONF,
    Pinned,
    checkpoint_and_measure,
    get_int_conf,
    stage,
)

DAMPING = 0.85
_HOPS_PER_CHECKPOINT = 5
# Once the graph fits in one Arrow batch, process it as a single batch regardless of its partition count.
_LAST_PASS_EDGES = 10_000


def connected_components(edges: DataFrame) -> Pinned:
    """Return ``node, component`` for every endpoint of the edges ``a, b``, using a member node as the component ID.

    Each pass contracts the components within an Arrow batch to single nodes. A node that appears in several batches
    links their roots, and those links form the much smaller graph for the next pass. No task needs a whole component
    or all neighbours of a node. ``edges`` should be materialized, as it is read twice.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}"
    levels = []
    n_edges = edges.count()
    while n_edges > min(
        _LAST_PASS_EDGES, get_int_conf(edges.sparkSession, SLICE_ROWS_CONF)
    ):
        # Rebalancing co-locates each node's edges, coalesces small partitions and splits those skewed by hub nodes.
        rebalanced = edges.hint("rebalance", "a").sortWithinPartitions("a", "b")
        local_roots = rebalanced.mapInArrow(
            _make_local_components_fn(seed=len(levels)), schema
        ).distinct()
        # A node has at most one row per batch here, regardless of its degree.
        labelled = local_roots.selectExpr(
            "*", "min(root) OVER (PARTITION BY node) AS component"
        )
        level = checkpoint_and_measure(labelled, ties="root != component")
        levels.append(level.where("root = component").select("node", "component"))
        edges = (
            level.table.where("root != component")
            .selectExpr("component AS a", "root AS b")
            .distinct()
        )
        n_edges = level.counts["ties"]

    final_roots = edges.coalesce(1).mapInArrow(
        _make_local_components_fn(seed=len(levels), at_once=True), schema
    )
    resolved = (
        levels.pop()
        if levels and not n_edges
        else checkpoint_and_measure(final_roots.toDF("node", "component"))
    )
    for level in reversed(levels):
        component_map = resolved.select(
            F.col("node").alias("component"), F.col("component").alias("merged")
        )
        joined = lookup_join(level.table, component_map, ["component"], "left")
        resolved = checkpoint_and_measure(
            joined.selectExpr("node", "coalesce(merged, component) AS component")
        )
    return resolved


def _make_local_components_fn(seed: int, at_once: bool = False) -> Callable:
    """Return a ``mapInArrow`` function that labels each node with the root of its component within an edge batch."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if at_once and (batches := list(batches)):
            batches = [pa.concat_batches(batches)]
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            # A seeded hash gives all batches the same root priority and avoids worst-case orderings of node IDs.
            priority_order = np.argsort(
                hash_array(
                    hash_array(endpoints.dictionary.to_numpy(zero_copy_only=False))
                    + seed
                )
            )
            src, dst = np.argsort(priority_order)[endpoints.indices.to_numpy()].reshape(
                2, -1
            )
            root = np.arange(len(priority_order))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(priority_order)
            yield pa.record_batch({"node": nodes, "root": nodes.take(root)})

    return find_local_components


def link_authority(articles: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank with a fixed number of iterations and return ``docid, in_links, out_links, authority``.

    A link in a paragraph points to every other article with the target URL. Authority is aggregated per URL, so M links
    to a URL shared by N articles cost M + N rows rather than M * N.

    The iteration is linear, so the result is a weighted sum of a uniform distribution propagated over 0, 1, 2, ...
    hops. Each hop processes only the URLs still reachable, and the weights are derived at the end from per-hop totals.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    pages = stage(
        articles.select(
            F.col("id").alias("docid"), "article_url", link_targets().alias("targets")
        ),
        "links",
    )
    links = _resolve_links(pages)

    # Each article receives authority from its URL's pool. An article that links to its own URL must not receive its
    # own contribution, so a per-article pool cancels it with the negated amount.
    url_pool_expr = "concat('url:', url) AS pool"
    self_pool_expr = "concat('own:', docid) AS pool"
    self_links = links.where("own")
    out_edges = links.selectExpr(
        "docid", url_pool_expr, "1L AS sign", "out_links"
    ).union(self_links.selectExpr("docid", self_pool_expr, "-1L", "out_links"))
    out_edges = out_edges.withColumn(
        "share", DAMPING * F.col("sign") / F.col("out_links")
    )
    page_urls = pages.selectExpr("docid", "article_url AS url").where("url IS NOT NULL")
    in_edges = page_urls.selectExpr("docid", url_pool_expr).union(
        self_links.selectExpr("docid", self_pool_expr)
    )

    transitions = out_edges.join(
        in_edges.withColumnRenamed("pool", "origin"), "docid"
    ).groupBy("origin", "pool")
    first_hop = out_edges.groupBy("pool").agg(F.sum("share").alias("amount"))
    amounts = _propagate_hops(
        first_hop, transitions.agg(F.sum("share").alias("share")), iterations
    )
    hop_totals = (
        amounts.join(in_edges.groupBy("pool").count(), "pool")
        .groupBy("hop")
        .agg(F.expr("sum(amount * count)"))
    )
    weights = _compute_hop_weights(
        dict(hop_totals.collect()), max(pages.count(), 1), iterations
    )

    weighted = amounts.select(
        "pool", F.col("amount") * F.lit(weights)[F.col("hop")], F.lit(0)
    )
    pools = (
        out_edges.selectExpr("pool", "0D AS received", "sign")
        .union(weighted)
        .groupBy("pool")
    )
    pools = checkpoint_and_measure(
        pools.agg(F.sum("received").alias("received"), F.sum("sign").alias("in_links"))
    )
    parts = [
        pages.select("docid", F.lit(weights[0]).alias("received")),
        lookup_join(in_edges, pools, ["pool"]).drop("pool"),
        links.select("docid", "reached"),
    ]
    contributions = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    ).fillna(0)
    return contributions.groupBy("docid").agg(
        F.sum("in_links").alias("in_links"),
        F.sum("reached").alias("out_links"),
        F.sum("received").alias("authority"),
    )


def _resolve_links(pages: DataFrame) -> DataFrame:
    """Return ``docid, url, own, reached, out_links`` for links that resolve to at least one other article."""
    url_counts = checkpoint_and_measure(
        pages.where("article_url IS NOT NULL")
        .groupBy(F.col("article_url").alias("url"))
        .count()
    )
    links = lookup_join(
        pages.selectExpr("docid", "article_url", "explode(targets) AS url"),
        url_counts,
        ["url"],
    )
    resolved = (
        links.selectExpr("*", "url <=> article_url AS own")
        .selectExpr("docid", "url", "own", "count - int(own) AS reached")
        .where("reached > 0")
    )
    return checkpoint_and_measure(
        resolved.selectExpr("*", "sum(reached) OVER (PARTITION BY docid) AS out_links")
    ).table


def _propagate_hops(
    first_hop: DataFrame, transitions: DataFrame, max_hops: int
) -> DataFrame:
    """Return ``pool, amount, hop`` for hops 1 to ``max_hops``, stopping early if the frontier is empty."""
    transitions = checkpoint_and_measure(
        transitions.where("origin IS NOT NULL AND pool IS NOT NULL")
    )
    checkpointed = []
    pending = [first_hop.withColumn("hop", F.lit(1))]
    frontier = pending[0]
    for hop in range(2, max_hops + 1):
        origins = frontier.selectExpr("pool AS origin", "amount")
        # One URL may account for most transitions, so either broadcast them or use a skew-aware join.
        joined = (
            origins.join(transitions.hinted, "origin")
            if transitions.is_small
            else lookup_join(
                transitions.table, checkpoint_and_measure(origins), ["origin"]
            )
        )
        frontier = joined.groupBy("pool").agg(
            F.expr("sum(amount * share) AS amount"), F.expr(f"{hop} AS hop")
        )
        pending.append(frontier)
        if len(pending) == _HOPS_PER_CHECKPOINT or hop == max_hops:
            checkpoint = checkpoint_and_measure(
                reduce(DataFrame.union, pending), reached=f"hop = {hop}"
            )
            checkpointed.append(checkpoint.table)
            frontier = checkpoint.table.where(f"hop = {hop}")
            pending = []
            if not checkpoint.counts["reached"]:
                break
    return reduce(DataFrame.union, checkpointed + pending)


def _compute_hop_weights(
    hop_totals: dict[int, float], n_docs: int, iterations: int
) -> list[float]:
    """Return the weight of each hop, starting at hop 0.

    Each iteration adds a uniform teleport weight to all articles, chosen so that authority sums to 1 together with the
    mass propagated from earlier iterations. The last iteration's weight applies to hop 0, the previous one's to hop 1,
    and so on.
    """
    weights = [1 / n_docs]
    for _ in range(iterations):
        propagated_mass = sum(
            weight * hop_totals.get(hop, 0.0)
            for hop, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / n_docs)
    return weights
