"""Approximate jobs that trade a bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.relevance import EXACT
from broadsheet.operators import estimates
from broadsheet.operators.analysis import document_terms
from broadsheet.operators.pruning import PrunedIndex
from broadsheet.operators.twins import find_near_duplicate_titles
from broadsheet.plans.common import (
    build_archive_search,
    resolve_output_folder,
    build_full_vocabulary_search,
)
from broadsheet.sources.tables import Tables


def approx_top_hits(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write a pruned index to ``out`` and return each query's top 10 candidates from it by exact score."""
    search = build_full_vocabulary_search(Tables(spark, folder))
    return PrunedIndex.build(
        search.corpus, resolve_output_folder(spark, out, "pruned-index")
    ).top_hits(search)


def approx_match_counts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write one sketch per term to ``out`` and estimate the match count ("about N results") of each logged query."""
    tables = Tables(spark, folder)
    counter = estimates.MatchCounter.build(
        tables.articles, tables.analyzer, resolve_output_folder(spark, out, "sketches")
    )
    return counter.estimate(
        tables.requests.selectExpr("query_text AS query").where("query IS NOT NULL")
    )


def approx_title_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Find a near-duplicate for each title that has one, regardless of author and date."""
    return find_near_duplicate_titles(Tables(spark, folder).articles)


def approx_vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly distinct term counts and vocabulary growth, for index sizing."""
    tables = Tables(spark, folder)
    return estimates.vocabulary_growth(tables.articles, tables.analyzer)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of each query's exact scores, to choose thresholds without sorting all hits."""
    return estimates.score_quantiles(
        build_archive_search(Tables(spark, folder)).scores(EXACT)
    )


def approx_frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent bigrams, as candidates for query suggestions and a phrase index."""
    tables = Tables(spark, folder)
    return estimates.frequent_phrases(document_terms(tables.articles, tables.analyzer))
