"""Streaming jobs that process all available input and then stop.

Rerun a job with the same ``out`` to process newly added files or to resume after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators.index import InvertedIndex
from broadsheet.plans.common import resolve_output_folder
from broadsheet.sources.tables import Tables
from broadsheet.streaming.articles import FeedIngest, RepeatedTitleDetector
from broadsheet.streaming.requests import RequestAnswers, TrendingTerms
from broadsheet.streaming.standing import QueryAlerts, TermStatistics, TopHits


def stream_ingest_feed(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain a table with the latest analyzed version of each article in the feed."""
    tables = Tables(spark, folder)
    job = FeedIngest(
        spark, resolve_output_folder(spark, out, "ingest"), tables.analyzer
    )
    return job.catch_up(tables.stream("article_feed")).result()


def stream_term_statistics(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain scoring statistics for the standing queries' terms as articles are inserted and updated."""
    tables = Tables(spark, folder)
    job = TermStatistics(
        resolve_output_folder(spark, out, "statistics"),
        tables.articles,
        tables.queries,
        tables.analyzer,
    )
    return job.catch_up(tables.stream("article_feed")).result()


def stream_query_alerts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Emit an alert for each delivery that scores high enough to enter a standing query's top 10."""
    tables = Tables(spark, folder)
    job = QueryAlerts(
        resolve_output_folder(spark, out, "alerts"),
        tables.articles,
        tables.queries,
        tables.analyzer,
    )
    return job.catch_up(tables.stream("article_feed")).result()


def stream_top_hits(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain each standing query's top 10 feed articles, excluding near-duplicate titles."""
    tables = Tables(spark, folder)
    job = TopHits(
        resolve_output_folder(spark, out, "top-hits"),
        tables.articles,
        tables.queries,
        tables.analyzer,
    )
    return job.catch_up(tables.stream("article_feed")).result()


def stream_repeated_titles(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Flag deliveries whose title is a near-duplicate of another article's sent by the same author within a day."""
    job = RepeatedTitleDetector(
        spark, resolve_output_folder(spark, out, "repeated-titles")
    )
    return job.catch_up(Tables(spark, folder).stream("article_feed")).result()


def stream_answer_requests(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run each search request against the archive, which is indexed once before the stream starts."""
    tables = Tables(spark, folder)
    out = resolve_output_folder(spark, out, "replies")
    index = InvertedIndex.open_or_build(
        tables.articles, tables.analyzer, f"{out}/index", positions=False
    )
    return (
        RequestAnswers(spark, out, index)
        .catch_up(tables.stream("search_requests"))
        .result()
    )


def stream_trending_terms(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Return the five search terms with the largest increase in request volume in each six-hour window."""
    tables = Tables(spark, folder)
    job = TrendingTerms(
        spark, resolve_output_folder(spark, out, "trends"), tables.analyzer
    )
    return job.catch_up(tables.stream("search_requests")).result()
