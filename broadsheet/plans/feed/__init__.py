"""Batch jobs over the raw article feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators import replay, runs
from broadsheet.operators.corpus import Corpus, count_terms
from broadsheet.operators.search import Search
from broadsheet.operators.skew import lookup_join
from broadsheet.plans.common import (
    build_archive_search,
    resolve_output_folder,
    new_run_folder,
)
from broadsheet.sources.archive import Archive
from broadsheet.sources.feed import Deliveries
from broadsheet.sources.files import flatten_contents, parse_articles
from broadsheet.sources.reports import write_rankings
from broadsheet.sources.tables import Tables
from broadsheet.staging import checkpoint_and_measure


def read_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the article from each delivery with a well-formed JSON line."""
    lines_df = Tables(spark, folder).feed.select("delivery_id", "json_line").distinct()
    return flatten_contents(parse_articles(lines_df, "json_line")).withColumnRenamed(
        "id", "docid"
    )


def validate_feed(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Return the validation status of each delivery.

    Lines that are malformed or missing an id are written to ``<out>/<run>/quarantine``.
    """
    deliveries = Deliveries.parse(Tables(spark, folder).feed, fields=())
    deliveries.quarantine(
        f"{new_run_folder(resolve_output_folder(spark, out, 'validation'))}/quarantine"
    )
    return deliveries.verdicts()


def search_raw_feed(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run the default search over the latest version of each article in the feed.

    Invalid lines go to ``<out>/<run>/quarantine`` instead of failing the job. Reports go to ``<out>/<run>/reports``.
    """
    tables = Tables(spark, folder)
    out = new_run_folder(resolve_output_folder(spark, out, "feed-search"))
    deliveries = Deliveries.for_search(tables.feed)
    deliveries.quarantine(f"{out}/quarantine")
    search = Search.prepare(
        deliveries.current(),
        tables.queries,
        tables.analyzer,
        text=F.col("text"),
        carry=["delivery_id"],
    )
    results_df = search.top()
    write_rankings(results_df, f"{out}/reports")
    versions_df = search.corpus.documents.select("docid", "delivery_id")
    return results_df.join(versions_df, "docid").select(
        *results_df.columns, "delivery_id"
    )


def merge_feed_into_archive(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Upsert the feed into the archive at ``out``, initializing it from the articles table if needed."""
    tables = Tables(spark, folder)
    archive = Archive.open_or_create(
        tables.articles, resolve_output_folder(spark, out, "archive")
    )
    archive.merge(tables.feed)
    return flatten_contents(archive.articles()).withColumnRenamed("id", "docid")


def ranking_changes_after_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles that would enter, leave or change rank in each query's top 10 if the feed were merged.

    The archive is analyzed once and reused for both rankings.
    """
    tables = Tables(spark, folder)
    baseline = build_archive_search(tables)
    latest_df = Deliveries.for_search(tables.feed).current()
    updates = checkpoint_and_measure(
        count_terms(
            latest_df, tables.analyzer, F.col("text"), baseline.batch.vocabulary
        )
    )
    unchanged_df = lookup_join(
        baseline.corpus.documents, updates.select("docid"), ["docid"], "left_anti"
    )
    merged = Search(
        Corpus.of_counts(unchanged_df.unionByName(updates.table)), baseline.batch
    )
    return runs.diff_rankings(baseline.top(), merged.top())


def replay_daily_search(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each day's requests against the archive with the feed merged as of the start of that day."""
    tables = Tables(spark, folder)
    return replay.replay_daily_search(
        tables.articles, tables.feed, tables.requests, tables.analyzer
    )
