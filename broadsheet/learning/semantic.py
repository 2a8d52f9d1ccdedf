"""Semantic search: find articles about a query's subject, whether or not they contain its terms.

Articles are bucketed by topic and by ring, a band of angular distance from the topic's centroid. By the triangle
inequality, articles within a given angle of a query can only fall in certain rings, so an equi-join on topic and ring
finds all of them without a cross join. The radius needed to fill a page is estimated from the query's nearest topic.
"""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.vectors import (
    angles,
    dot_product,
    nearest,
    l2_normalize,
    weighted_vector_sum,
)
from broadsheet.learning.topics import Topics
from broadsheet.operators.diversity import PAGE_SIZE, diverse_top_k
from broadsheet.operators.search import Search
from broadsheet.operators.skew import (
    top_n_per_group,
    lookup_join,
    filter_lookup_by_keys,
)
from broadsheet.staging import Pinned, checkpoint_and_measure

_RING_WIDTH_RADIANS = math.radians(5)
_ANGLE_TOLERANCE = 1e-3
_WEIGHT_EXPONENT = 4
# The initial search radius covers this many pages of articles, since some will be dropped as near-duplicates.
_PAGES_IN_RADIUS = 2


def default_topic_count(n_docs: int) -> int:
    """Return roughly ``sqrt(n_docs)``, which balances the cost of selecting topics against that of scanning them."""
    return min(max(math.isqrt(n_docs), 2), 1024)


def embed_queries(search: Search, topics: Topics) -> DataFrame:
    """Return ``query, wanted``: a unit embedding for each query that has a term in an embedded article.

    The embedding is the weighted mean of the articles that contain the query's terms, which also works for names too
    rare to have influenced the latent space. Rarer terms get more weight. The mean is then recomputed with articles
    weighted by their similarity to it, which downweights incidental mentions in unrelated articles.
    """
    dimensions = topics.space.dimensions
    match_weights = search.matches.selectExpr(
        "query", "docid", "qtf * (1 + ln(tf)) * ln((n_docs + 1) / df) / df AS weight"
    )
    matched_articles = match_weights.join(
        topics.articles.where("vector IS NOT NULL"), "docid"
    )

    def mean_embedding(weighted_df: DataFrame) -> DataFrame:
        summed = weighted_df.groupBy("query").agg(
            weighted_vector_sum("vector", "weight", dimensions).alias("total")
        )
        return summed.select("query", l2_normalize("total").alias("wanted"))

    similarity_weight = F.pow(
        F.greatest(dot_product("wanted", "vector", dimensions), F.lit(0.0)),
        _WEIGHT_EXPONENT,
    )
    return mean_embedding(
        lookup_join(
            matched_articles,
            checkpoint_and_measure(mean_embedding(matched_articles)),
            ["query"],
        ).withColumn("weight", similarity_weight)
    )


def semantic_search(search: Search, topics: Topics, k: int = PAGE_SIZE) -> DataFrame:
    """Return the top ``k`` articles per query by cosine similarity, excluding near-duplicate titles.

    The columns are ``query, rank, docid, score, title, shared_terms``, where ``shared_terms`` counts the query terms in
    the article. Results match a brute-force search: a query whose page is not full is retried with double the radius.
    """
    search = Search(search.corpus.narrowed_to(search.batch), search.batch)
    pending = checkpoint_and_measure(
        _with_search_radius(
            checkpoint_and_measure(embed_queries(search, topics)),
            topics,
            _PAGES_IN_RADIUS * k,
        )
    )
    pages = []
    while pending.rows or not pages:
        get_scores = partial(_find_articles_in_radius, pending, topics)
        page = diverse_top_k(
            get_scores(), search.corpus.titles, k, scores_of=get_scores
        )
        incomplete = pending.table.where("reach < pi()").join(
            page.where(F.col("rank") == k), "query", "left_anti"
        )
        pending = checkpoint_and_measure(
            incomplete.withColumn("reach", 2 * F.col("reach") + _RING_WIDTH_RADIANS)
        )
        pages.append(page.join(pending.table, "query", "left_anti"))

    results = checkpoint_and_measure(reduce(DataFrame.union, pages))
    shared_terms = lookup_join(
        search.matches,
        results.select("query", "docid"),
        ["query", "docid"],
        "left_semi",
    )
    shared_terms = shared_terms.groupBy("query", "docid").agg(
        F.count("*").alias("shared_terms")
    )
    enriched = results.table.join(shared_terms, ["query", "docid"], "left").fillna(
        0, ["shared_terms"]
    )
    return enriched.select(*results.table.columns, "shared_terms")


def _with_search_radius(
    queries: Pinned, topics: Topics, num_articles: int
) -> DataFrame:
    """Add ``reach``, the angular radius covering ``num_articles`` of the query's nearest topic, or all if it has fewer."""
    query_topics = checkpoint_and_measure(
        queries.table.withColumn("topic", nearest("wanted", topics.centres)["topic"])
    )
    score = dot_product("wanted", "vector", topics.space.dimensions).alias("score")
    scored = lookup_join(topics.articles, query_topics, ["topic"]).select(
        "query", score
    )
    neighbours = top_n_per_group(
        scored, ["query"], [F.desc("score")], num_articles, "place"
    ).groupBy("query")
    radii = neighbours.agg(F.expr("acos(greatest(least(min(score), 1), -1)) AS reach"))
    return queries.table.join(radii, "query", "left").fillna(
        _RING_WIDTH_RADIANS, ["reach"]
    )


def _find_articles_in_radius(
    queries: Pinned, topics: Topics, only: Pinned | None = None
) -> DataFrame:
    """Return ``query, docid, score`` for articles within each query's ``reach``. ``only`` restricts the queries."""
    if only is not None:
        queries = filter_lookup_by_keys(queries, only, ["query"])
    radius = f"(reach + {_ANGLE_TOLERANCE}D)"
    articles = topics.articles.where("vector IS NOT NULL").withColumn(
        "ring", F.floor(F.col("angle") / _RING_WIDTH_RADIANS)
    )
    centroid_angles = queries.table.select(
        "query", "reach", angles("wanted", topics.centres).alias("angles")
    )
    centroid_angles = centroid_angles.selectExpr("*", "array_min(angles) AS nearest")
    # Upper bound: an article in the radius is no farther from its own centroid than from the query's nearest centroid.
    ring_ranges = centroid_angles.selectExpr(
        "*", "posexplode_outer(angles) AS (topic, angle)"
    ).selectExpr(
        "query",
        "topic",
        f"floor(greatest(angle - {radius}, 0) / {_RING_WIDTH_RADIANS}D) AS innermost",
        f"floor((nearest + {radius}) / {_RING_WIDTH_RADIANS}D) AS outermost",
    )
    rings = F.expr("explode(sequence(innermost, outermost)) AS ring")
    probe_keys = ring_ranges.where("innermost <= outermost").select(
        "query", "topic", rings
    )
    pairs = lookup_join(
        lookup_join(articles, checkpoint_and_measure(probe_keys), ["topic", "ring"]),
        queries,
        ["query"],
    )
    # Wrap the dot product in a generator so that it is computed once and not re-evaluated in the filter.
    score = F.explode_outer(
        F.array(dot_product("wanted", "vector", topics.space.dimensions))
    ).alias("score")
    return (
        pairs.select("query", "docid", "reach", score)
        .where("reach >= pi() OR score >= cos(reach)")
        .drop("reach")
    )
