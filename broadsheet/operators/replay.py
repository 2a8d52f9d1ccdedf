"""Point-in-time replay of search requests against the archive as of the start of each day.

Each article version is analysed once and has a validity interval in days. Daily statistics are running sums of the
deltas from versions becoming valid and expiring, so all days share one pass and the corpus is never copied. For a
large log, each query's candidates are selected once across all days, and only those are scored per day.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.relevance import EXACT
from broadsheet.functions.text import lead_text, period_index
from broadsheet.operators.blocks import with_block_id
from broadsheet.operators.corpus import QueryBatch, count_terms, build_postings
from broadsheet.operators.diversity import PAGE_SIZE, diverse_top_k
from broadsheet.operators.ranking import LeadingHits, rank_results
from broadsheet.operators.requests import SharedQueries, count_requests
from broadsheet.operators.scoring import query_matches_by_article, query_scores
from broadsheet.operators.skew import (
    top_n_per_group,
    lookup_join,
    filter_lookup_by_keys,
    bloom_filter_join,
)
from broadsheet.operators.skipping import BlockSkipper, should_skip_blocks
from broadsheet.sources.feed import Deliveries
from broadsheet.staging import Pinned, checkpoint_and_measure, stage

_RANKING_KEYS = ["day", "query"]
_MAX_DAY = 1 << 40
# Initial refill depth, low enough for Spark to apply the limit before the shuffle. It grows tenfold on each retry.
_REFILL_DEPTH = 1000


def replay_daily_search(
    articles: DataFrame, feed: DataFrame, requests: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Return exact-mode results for each UTC day's distinct queries, applying the deliveries sent before that day.

    Returns ``request_day, query, rank, docid, score, title, delivery_id, n_requests``. ``delivery_id`` identifies the
    article version that was ranked, and is null for a version from the archive.
    """
    valid_requests = requests.where("query_text IS NOT NULL")
    day = period_index("unix_millis(requested_at)").alias("day")
    shared_queries = SharedQueries.analyze(
        count_requests(valid_requests, day), analyzer
    )
    versions, postings = _build_version_history(
        articles, feed, analyzer, shared_queries.batch
    )
    interval_stats, extents = _summaries(postings)

    daily_queries = shared_queries.texts.selectExpr(
        "day", "signature AS query"
    ).distinct()
    terms = checkpoint_and_measure(
        daily_queries.join(shared_queries.batch.terms.table, "query")
    ).table
    term_stats = _sum_as_of(
        terms, interval_stats, ["term"], df="n_postings", occurrences="total_tf"
    ).where("occurrences > 0")
    corpus_stats = _sum_as_of(terms, versions, [], n_docs="1L", total_terms="dl")
    weights = lookup_join(
        lookup_join(terms, checkpoint_and_measure(term_stats), ["term", "day"]),
        checkpoint_and_measure(corpus_stats),
        ["day"],
    )
    hits = _compute_daily_hits(
        postings,
        extents,
        checkpoint_and_measure(
            weights.withColumn("batch_uses", F.col("qtf")), matches="df"
        ),
    )

    pages = diverse_top_k(
        hits,
        versions.select("docid", "since", "title"),
        keys=_RANKING_KEYS,
        window=4 * PAGE_SIZE,
    )
    results = lookup_join(
        shared_queries.texts,
        checkpoint_and_measure(pages.withColumnRenamed("query", "signature")),
        ["day", "signature"],
    )
    columns = "query", "rank", "docid", "score", "title", "delivery_id", "n_requests"
    return results.selectExpr("date_from_unix_date(day) AS request_day", *columns)


def _compute_daily_hits(
    postings: DataFrame, extents: DataFrame, weights: Pinned
) -> LeadingHits:
    def score(matches: DataFrame) -> DataFrame:
        version_aggs = [F.max(name).alias(name) for name in ("since", "delivery_id")]
        return query_scores(
            matches.where("since <= day AND day < until"),
            EXACT,
            _RANKING_KEYS,
            also=version_aggs,
        )

    def rescore(rankings: Pinned) -> DataFrame:
        return score(
            query_matches_by_article(
                postings, filter_lookup_by_keys(weights, rankings, _RANKING_KEYS)
            )
        )

    def refill(rankings: Pinned, depth: int = _REFILL_DEPTH) -> LeadingHits:
        """Fetch more hits for incomplete rankings, in one scan if they have too few matches for block skipping."""
        pending_weights = checkpoint_and_measure(
            lookup_join(weights.table, rankings, _RANKING_KEYS, "left_semi"),
            matches="df",
        )
        if should_skip_blocks(pending_weights):
            return leading_hits.deeper(rankings)
        top_hits = checkpoint_and_measure(
            rank_results(
                score(query_matches_by_article(postings, pending_weights)),
                None,
                depth,
                _RANKING_KEYS,
            )
        ).table
        truncated_keys = top_hits.where(F.col("rank") == depth).select(*_RANKING_KEYS)
        return LeadingHits(
            top_hits.drop("rank"), truncated_keys, partial(refill, depth=10 * depth)
        )

    if not should_skip_blocks(weights):
        return LeadingHits.whole(
            score(query_matches_by_article(postings, weights)), rescore
        )
    leading_hits = BlockSkipper(
        postings, weights, EXACT, score, _RANKING_KEYS, extents=extents
    ).leading(2 * PAGE_SIZE)
    return LeadingHits(leading_hits.scores, leading_hits.cut_short, refill)


def _build_version_history(
    articles: DataFrame, feed: DataFrame, analyzer: Analyzer, batch: QueryBatch
) -> tuple[DataFrame, ...]:
    """Return start-of-day article versions and their postings for ``batch``, each valid for ``[since, until)``."""
    deliveries = (
        Deliveries.for_search(feed)
        .valid()
        .withColumn("since", period_index("unix_millis(sent_at)") + 1)
    )
    latest_per_day = top_n_per_group(
        deliveries,
        ["id", "since"],
        [F.desc("sent_at"), F.desc("delivery_id")],
        1,
        "age",
    )
    archived = articles.select(
        "id", "title", lead_text().alias("text"), F.lit(-_MAX_DAY).alias("since")
    )
    texts = archived.unionByName(latest_per_day, allowMissingColumns=True)
    term_counts = count_terms(
        texts, analyzer, F.col("text"), batch.vocabulary, carry=["since", "delivery_id"]
    )
    versions = stage(
        term_counts.withColumn("version", F.monotonically_increasing_id()), "versions"
    )
    # Compute each version's end day from ids and days only, to avoid shuffling the term counts.
    until = (
        F.lead("since")
        .over(Window.partitionBy("docid").orderBy("since", "version"))
        .alias("until")
    )
    end_days = checkpoint_and_measure(
        versions.select("version", until).where("until IS NOT NULL")
    )

    def with_end_day(rows: DataFrame) -> DataFrame:
        return (
            bloom_filter_join(rows, end_days, ["version"], "left")
            .fillna(_MAX_DAY, ["until"])
            .drop("version")
        )

    postings = batch.needed(build_postings(versions, "version", "since", "delivery_id"))
    return with_end_day(versions.drop("counts")), stage(
        with_end_day(postings), "postings"
    )


def _summaries(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute each term's ``n_postings`` and ``total_tf`` per validity interval, and its block extents, in one scan."""
    interval_keys = ["term", "since", "until"]
    block_keys = ["term", "block"]
    total_aggs = F.count("*").alias("n_postings"), F.sum("tf").alias("total_tf")
    min_max_aggs = (
        F.expr(f"{func}({name}) AS {func}_{name}")
        for name in ("tf", "dl")
        for func in ("min", "max")
    )
    stats = checkpoint_and_measure(
        with_block_id(postings)
        .groupingSets([interval_keys, block_keys], *interval_keys, "block")
        .agg(*total_aggs, *min_max_aggs)
    ).table
    return stats.where("block IS NULL"), stats.where("block IS NOT NULL").drop(
        "since", "until"
    )


def _sum_as_of(
    requested: DataFrame, rows: DataFrame, keys: list[str], **sums: str
) -> DataFrame:
    """For each ``day`` and ``keys`` in ``requested``, sum over the rows valid on that day.

    Deltas are pre-aggregated, so each window partition has at most one row per day.
    """
    changes = rows.selectExpr("*", "stack(2, since, 1, until, -1) AS (day, sign)")
    delta_exprs = (f"sign * {expr} AS {name}" for name, expr in sums.items())
    deltas = changes.selectExpr(*keys, "day", "false AS asked", *delta_exprs)
    deltas = deltas.union(
        requested.selectExpr(*keys, "day", "true", *["0L"] * len(sums))
    )
    sum_aggs = (F.sum(name).alias(name) for name in sums)
    daily_deltas = deltas.groupBy(*keys, "day").agg(
        F.max("asked").alias("asked"), *sum_aggs
    )
    running_sums = {
        name: F.sum(name).over(Window.partitionBy(*keys).orderBy("day"))
        for name in sums
    }
    return daily_deltas.withColumns(running_sums).where("asked").drop("asked")
