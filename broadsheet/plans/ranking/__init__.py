"""The main search job and its individual steps, from matching to reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.relevance import EXACT
from broadsheet.operators import diversity, ranking, scoring, search
from broadsheet.plans.common import (
    build_archive_search,
    resolve_output_folder,
    new_run_folder,
)
from broadsheet.sources import reports
from broadsheet.sources.files import as_json
from broadsheet.sources.tables import Tables

DEEP_PAGE_SIZE = 50


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 articles per query by DPH with integer arithmetic, excluding near-duplicate titles."""
    tables = Tables(spark, folder)
    return search.rank_documents(
        tables.articles, tables.queries, analyzer=tables.analyzer
    )


def rank_documents_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 articles per query by DPH with floating-point division, scoring each query independently."""
    tables = Tables(spark, folder)
    return search.rank_documents(
        tables.articles, tables.queries, mode=EXACT, analyzer=tables.analyzer
    )


def query_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per query, article and matching term, with the inputs to the default scoring."""
    return build_archive_search(Tables(spark, folder)).matches.selectExpr(
        "query",
        "docid",
        "term",
        "qtf",
        "n_terms",
        "tf",
        "dl",
        "occurrences * batch_uses AS cf",
        "n_docs",
        "total_terms div n_docs AS avgdl",
    )


def dph_term_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the DPH score per query, article and matching term, in both integer and exact arithmetic."""
    return scoring.dph_term_scores(build_archive_search(Tables(spark, folder)).matches)


def query_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return all hits for each query, where a hit is an article with a positive mean term score."""
    return build_archive_search(Tables(spark, folder)).scores()


def rank_results(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all hits for each query by descending score, without title deduplication."""
    return build_archive_search(Tables(spark, folder)).ranked()


def similar_title_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of near-duplicate titles among each query's top 100 hits."""
    return diversity.similar_title_pairs(
        build_archive_search(Tables(spark, folder)).ranked(k=diversity.DEPTH)
    )


def suppress_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of each query's top 100 hits title deduplication keeps, and which hit suppressed each other one."""
    return diversity.suppress_near_duplicates(
        build_archive_search(Tables(spark, folder)).ranked(k=diversity.DEPTH)
    )


def diverse_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 hits per query after title deduplication, with each hit's original rank."""
    return build_archive_search(Tables(spark, folder)).top(
        k=DEEP_PAGE_SIZE, original_rank=True
    )


def rerank_for_variety(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 of each query's top 50 hits, trading off relevance score against title similarity."""
    candidates_df = build_archive_search(Tables(spark, folder)).ranked(k=DEEP_PAGE_SIZE)
    return diversity.rerank_for_variety(candidates_df, depth=DEEP_PAGE_SIZE)


def nest_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per query that has results, with arrays of its terms, hits and full articles."""
    tables = Tables(spark, folder)
    return ranking.nest_rankings(
        build_archive_search(tables).top(), tables.articles
    ).select(
        "query",
        tables.analyzer.terms("query").alias("query_terms"),
        F.col("hits.docid").alias("docids"),
        F.col("hits.score").alias("scores"),
        F.transform("hits", lambda hit: as_json(hit["article"])).alias("articles_json"),
    )


def render_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Render a text report for each query that has results."""
    return reports.render_rankings(rank_documents(spark, folder))


def write_rankings(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write one report file per query that has results to ``<out>/<run>/reports``, and read the hits back."""
    path = f"{new_run_folder(resolve_output_folder(spark, out, 'rankings'))}/reports"
    reports.write_rankings(rank_documents(spark, folder), path)
    return reports.read_reports(spark, path)
