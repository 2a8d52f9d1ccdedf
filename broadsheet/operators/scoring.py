"""Query-article matching and relevance scoring. All queries in a batch are processed in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.relevance import BM25, COMPAT, EXACT, term_score
from broadsheet.functions.text import LEAD_PARAGRAPHS, lead_text
from broadsheet.operators.corpus import (
    Corpus,
    QueryBatch,
    count_terms,
    term_frequencies,
)
from broadsheet.operators.skew import lookup_join, bloom_filter_join, spread
from broadsheet.staging import Pinned, checkpoint_and_measure


def matching_articles(
    articles: DataFrame,
    batch: QueryBatch,
    analyzer: Analyzer,
    paragraphs: int = LEAD_PARAGRAPHS,
) -> DataFrame:
    """Return the full row of each article whose searched text contains any query term, once per article.

    A typical batch is applied as a filter during the scan; a very large batch uses a semi join instead.
    """
    text = lead_text(paragraphs)
    if batch.vocabulary is not None:
        return articles.where(
            F.size(analyzer.counts(text, batch.vocabulary)["counts"]) > 0
        )
    matched_terms = term_frequencies(count_terms(articles, analyzer, text), batch)
    return articles.join(
        matched_terms.select(F.col("docid").alias("id")).distinct(), "id", "left_semi"
    )


def compute_query_weights(corpus: Corpus, batch: QueryBatch) -> Pinned:
    """Return the query terms that occur in the corpus, with the statistics needed for scoring.

    The result also records their total number of ``matches``.
    """
    if batch.terms.is_small:
        batch_uses_sql = f"sum(qtf * n_lines) OVER (PARTITION BY {', '.join([*corpus.scope, 'term'])}) AS batch_uses"
        weights = lookup_join(corpus.term_stats, batch.terms, ["term"]).selectExpr(
            "*", batch_uses_sql
        )
    else:
        weights = lookup_join(
            batch.terms.table,
            checkpoint_and_measure(corpus.term_stats.join(batch.uses, "term")),
            ["term"],
        )
    return checkpoint_and_measure(weights, matches="df")


def query_matches(
    postings: DataFrame, weights: Pinned, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per query, article and shared term, with all inputs needed to compute term scores."""
    return bloom_filter_join(postings, weights, [*scope, "term"])


def query_matches_by_article(
    postings: DataFrame, weights: Pinned, scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``query_matches``, partitioned by article when the query weights can be broadcast.

    Each posting is then shuffled once instead of once per query that uses its term, and aggregating by query and
    article needs no further shuffle.
    """
    if weights.is_small:
        postings = spread(
            lookup_join(
                postings, weights.select(*scope, "term"), [*scope, "term"], "left_semi"
            ),
            "docid",
        )
    return query_matches(postings, weights, scope)


def dph_term_scores(matches: DataFrame) -> DataFrame:
    """Return ``query, docid, term`` with DPH scores: ``term_score`` (compat mode) and ``exact_term_score``."""
    scores = term_score(COMPAT).alias("term_score"), term_score(EXACT).alias(
        "exact_term_score"
    )
    return matches.select("query", "docid", "term", *scores)


def query_scores(
    matches: DataFrame,
    mode: str = COMPAT,
    keys: Sequence[str] = ("query",),
    also: Sequence[Column] = (),
    all_terms: bool = False,
) -> DataFrame:
    """Return each query's hits with a positive score: ``<keys>, docid, score`` and the aggregates in ``also``.

    A DPH score is the mean over all query terms, including repeated and unmatched ones. A BM25 score is the sum.
    With ``all_terms``, articles missing any query term are excluded.
    """
    score = (
        F.when(F.sum("qtf") == F.max("n_terms"), _score(mode))
        if all_terms
        else _score(mode)
    )
    return (
        matches.groupBy(*keys, "docid")
        .agg(score.alias("score"), *also)
        .where("score > 0")
    )


def run_scores(
    matches: DataFrame, modes: Sequence[str], keys: Sequence[str] = ("query",)
) -> DataFrame:
    """Score matches under several modes in a single aggregation. Returns ``<keys>, docid, mode, score``."""
    scores = matches.groupBy(*keys, "docid").agg(
        *(_score(mode).alias(mode) for mode in modes)
    )
    return scores.unpivot([*keys, "docid"], list(modes), "mode", "score").where(
        "score > 0"
    )


def _score(mode: str) -> Column:
    total = F.sum(F.col("qtf") * term_score(mode))
    return total if mode == BM25 else total / F.max("n_terms")
