"""Facet counts, timelines and highlighted snippets for search results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.relevance import hit_sort_key
from broadsheet.functions.text import LEAD_PARAGRAPHS, lead
from broadsheet.operators.skew import lookup_join
from broadsheet.staging import checkpoint_and_measure


def search_facets(
    scores: DataFrame, documents: DataFrame, facets: Sequence[str]
) -> DataFrame:
    """Count all hits of each query by the given string columns of ``documents``, treating nulls as empty strings.

    Returns ``query, facet, facet_value, n_hits, best_docid, best_score``.
    """
    hits = scores.join(documents.select("docid", *facets).fillna(""), "docid")
    facet_values = hits.unpivot(
        ["query", "docid", "score"], list(facets), "facet", "facet_value"
    )
    return _summarize_hits(facet_values, "facet", "facet_value")


def query_timeline(
    scores: DataFrame, documents: DataFrame, period_col: str
) -> DataFrame:
    """Count each query's hits by ``period_col`` of ``documents`` and compute their share of the period's articles.

    Returns ``query, <period_col>, n_hits, share, best_docid``. Articles with a null period are excluded.
    """
    doc_periods = documents.select("docid", period_col).where(
        F.col(period_col).isNotNull()
    )
    period_counts = _summarize_hits(scores.join(doc_periods, "docid"), period_col).join(
        doc_periods.groupBy(period_col).count(), period_col
    )
    return period_counts.select(
        "query",
        period_col,
        "n_hits",
        (F.col("n_hits") / F.col("count")).alias("share"),
        "best_docid",
    )


def result_snippets(
    results: DataFrame,
    articles: DataFrame,
    analyzer: Analyzer,
    paragraphs: int = LEAD_PARAGRAPHS,
) -> DataFrame:
    """Return each result's best lead paragraph, with the words that match the query highlighted in brackets.

    Paragraphs are ranked by distinct query terms, then by total occurrences of them, then by earliest position. Returns
    ``query, rank, docid, paragraph_no, snippet``; the last two are null if only the title matches.
    """
    result_terms = checkpoint_and_measure(
        results.select(
            "query", "rank", "docid", analyzer.terms("query").alias("wanted")
        )
    )
    leads = lookup_join(
        articles.select(F.col("id").alias("docid"), lead(paragraphs).alias("lead")),
        result_terms,
        ["docid"],
    )
    # Tokenize losslessly: each piece is either a token or a single character between tokens.
    piece_pattern = F.lit(f"(?:{analyzer.pattern})|(?s:.)")
    tokenized = leads.withColumn(
        "pieces",
        F.transform("lead", lambda text: F.regexp_extract_all(text, piece_pattern, 0)),
    )
    analyzed = tokenized.withColumn("terms", analyzer.piece_terms("pieces"))

    def is_query_term(term: Column) -> Column:
        return F.array_contains("wanted", term)

    def score_paragraph(terms: Column, index: Column) -> Column:
        matches = F.filter(terms, is_query_term)
        return F.when(
            F.size(matches) > 0,
            F.array(F.size(F.array_distinct(matches)), F.size(matches), -index),
        )

    def highlight(piece: Column, term: Column) -> Column:
        return F.when(
            is_query_term(term), F.concat(F.lit("["), piece, F.lit("]"))
        ).otherwise(piece)

    best_paragraphs = analyzed.withColumn(
        "place", -F.array_max(F.transform("terms", score_paragraph))[2]
    )
    snippet = F.array_join(
        F.zip_with(F.get("pieces", "place"), F.get("terms", "place"), highlight), ""
    )
    return best_paragraphs.select(
        "query",
        "rank",
        "docid",
        (F.col("place") + 1).alias("paragraph_no"),
        snippet.alias("snippet"),
    )


def _summarize_hits(hits: DataFrame, *group_cols: str) -> DataFrame:
    best_hit = F.min(F.struct(hit_sort_key().alias("key"), "score")).alias("best")
    summary = hits.groupBy("query", *group_cols).agg(
        F.count("*").alias("n_hits"), best_hit
    )
    return summary.selectExpr(
        "query",
        *group_cols,
        "n_hits",
        "best.key.docid AS best_docid",
        "best.score AS best_score",
    )
