"""Jobs that evaluate search quality against relevance judgments."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.relevance import SCORING_MODES
from broadsheet.operators import evaluation
from broadsheet.plans.common import build_archive_search
from broadsheet.sources.tables import Tables


def evaluate_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, reciprocal rank and nDCG for each query's top 10 in the default search."""
    tables = Tables(spark, folder)
    return evaluation.evaluate_rankings(
        build_archive_search(tables).top(), _load_labels(tables)
    )


def compare_run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether exact DPH or BM25 significantly outperforms the default scoring on the judged queries."""
    tables = Tables(spark, folder)
    return evaluation.compare_run_quality(
        build_archive_search(tables), _load_labels(tables)
    )


def sweep_search_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean quality metrics over a grid of three paragraph counts and three title thresholds, for tuning."""
    tables = Tables(spark, folder)
    return evaluation.sweep_search_settings(
        tables.articles, tables.queries, _load_labels(tables), tables.analyzer
    )


def judging_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unjudged articles that rank in the top 10 under any scoring mode."""
    tables = Tables(spark, folder)
    return evaluation.judging_pool(
        build_archive_search(tables).top_by_mode(*SCORING_MODES), tables.judgments
    )


def _load_labels(tables: Tables) -> DataFrame:
    return evaluation.filter_applicable_labels(
        tables.judgments, tables.articles, tables.queries
    )
