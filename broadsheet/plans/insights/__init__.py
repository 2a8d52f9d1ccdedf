"""Jobs for search diagnostics and result summaries."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.relevance import EXACT
from broadsheet.functions.text import published_month, section
from broadsheet.operators import diagnostics, presentation, runs
from broadsheet.plans.common import build_archive_search
from broadsheet.sources.tables import Tables


def explain_empty_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Report each query's match count, how many matches the default scoring drops, and why any query is empty."""
    tables = Tables(spark, folder)
    return diagnostics.explain_empty_queries(
        build_archive_search(tables), tables.queries
    )


def compare_scoring_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each query's top 10 under the default and exact scoring modes."""
    return runs.compare_scoring_modes(build_archive_search(Tables(spark, folder)))


def overfrequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find stop word candidates: terms so frequent that a few uses in a query batch cause hits to be dropped."""
    tables = Tables(spark, folder)
    return diagnostics.overfrequent_terms(tables.articles, tables.analyzer)


def archive_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count untitled, empty, truncated and unsearchable articles by source and article type."""
    tables = Tables(spark, folder)
    return diagnostics.archive_profile(tables.articles, tables.analyzer)


def search_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Count each query's exact-mode hits by source, type, author and section, with the top hit per facet value."""
    search = build_archive_search(
        Tables(spark, folder),
        carry=["source", "type", "author", section().alias("section")],
    )
    facet_cols = ["source", "type", "author", "section"]
    return presentation.search_facets(
        search.scores(EXACT), search.corpus.documents, facet_cols
    )


def query_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each query's hits by publication month, with the top article for each month."""
    search = build_archive_search(
        Tables(spark, folder), carry=[published_month().alias("month_start")]
    )
    return presentation.query_timeline(
        search.scores(EXACT), search.corpus.documents, "month_start"
    )


def result_snippets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best-matching lead paragraph of each default search result, with matching words in brackets."""
    tables = Tables(spark, folder)
    return presentation.result_snippets(
        build_archive_search(tables).top(), tables.articles, tables.analyzer
    )
