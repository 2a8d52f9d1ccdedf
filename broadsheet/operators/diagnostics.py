"""Diagnostic reports for troubleshooting search results."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.relevance import COMPAT, term_score
from broadsheet.functions.text import LEAD_PARAGRAPHS, paragraphs
from broadsheet.operators.corpus import count_terms, build_postings, compute_term_stats
from broadsheet.operators.search import Search


def explain_empty_queries(search: Search, queries: DataFrame) -> DataFrame:
    """Count each query's matches and hits under ``compat`` scoring, with a ``status`` that explains empty results.

    Returns ``query, n_terms, n_unknown, n_matching, n_vetoed, n_hits, status``. ``n_vetoed`` counts the articles
    excluded because one of the query's terms scores negative infinity in them.
    """
    term_counts = search.batch.terms.table.groupBy("query", "n_terms").agg(
        F.count("*").alias("n_distinct")
    )
    known_term_counts = search.weights.table.groupBy("query").agg(
        F.count("*").alias("n_known")
    )
    total_score = F.sum(F.col("qtf") * term_score(COMPAT)).alias("total")
    article_scores = search.matches_by_article.groupBy("query", "docid").agg(
        total_score
    )
    match_counts = article_scores.groupBy("query").agg(
        F.expr("count(*) AS n_matching"),
        F.expr("count_if(total = double('-inf')) AS n_vetoed"),
        F.expr("count_if(total > 0) AS n_hits"),
    )
    query_stats = queries.select("query").distinct()
    for counts_df in (term_counts, known_term_counts, match_counts):
        query_stats = query_stats.join(counts_df, "query", "left")
    return query_stats.fillna(0).selectExpr(
        "query",
        "n_terms",
        "n_distinct - n_known AS n_unknown",
        "n_matching",
        "n_vetoed",
        "n_hits",
        """CASE WHEN n_terms = 0 THEN 'no_terms' WHEN n_matching = 0 THEN 'no_match'
                WHEN n_vetoed = n_matching THEN 'all_vetoed' WHEN n_hits = 0 THEN 'no_positive_score'
                ELSE 'ok' END AS status""",
    )


def overfrequent_terms(
    articles: DataFrame, analyzer: Analyzer, min_uses: int = 10
) -> DataFrame:
    """Find terms too frequent for a batch to use ``min_uses`` times without a ``compat`` score of negative infinity.

    Returns ``term, occurrences, df, max_uses, tokens``, where ``tokens`` are the words to add to the stop list. The
    stemmer has a finite rule set, which bounds the number of tokens per term.
    """
    term_stats = compute_term_stats(build_postings(count_terms(articles, analyzer)))
    usage_limits = term_stats.selectExpr(
        "term", "occurrences", "df", f"{articles.count():d} div occurrences AS max_uses"
    )
    tokens = (
        build_postings(count_terms(articles, replace(analyzer, stemmed=False)))
        .selectExpr("term AS token")
        .distinct()
    )
    tokens_by_term = tokens.groupBy(analyzer.term("token").alias("term")).agg(
        F.expr("sort_array(collect_list(token)) AS tokens")
    )
    return usage_limits.where(F.col("max_uses") < min_uses).join(tokens_by_term, "term")


def archive_profile(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Profile the archive's search coverage by source and article type. Null grouping keys become empty strings."""
    profile_columns = [
        F.expr("coalesce(source, '') AS source"),
        F.expr("coalesce(type, '') AS type"),
        F.expr("coalesce(title, '') = '' AS untitled"),
        F.size(paragraphs()).alias("n_paragraphs"),
    ]
    return (
        count_terms(articles, analyzer, only=(), carry=profile_columns)
        .groupBy("source", "type")
        .agg(
            F.expr("count(*) AS n_articles"),
            F.expr("count_if(untitled) AS n_untitled"),
            F.expr("count_if(n_paragraphs = 0) AS n_without_paragraphs"),
            F.expr(f"count_if(n_paragraphs > {LEAD_PARAGRAPHS}) AS n_cut"),
            F.expr("count_if(dl = 0) AS n_unsearchable"),
            F.expr("avg(dl) AS mean_dl"),
            F.expr("max(dl) AS max_dl"),
        )
    )
