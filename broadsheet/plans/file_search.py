"""End-to-end file-based search: read a query file and a JSON Lines corpus, and write one report per query."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.relevance import COMPAT, validate_mode
from broadsheet.functions.text import LEAD_PARAGRAPHS, lead_text
from broadsheet.functions.titles import DEFAULT_DISTANCE_THRESHOLD
from broadsheet.operators.corpus import corpus_stats
from broadsheet.operators.diversity import PAGE_SIZE
from broadsheet.operators.search import Search
from broadsheet.plans.common import new_run_folder
from broadsheet.sources.files import read_articles, read_queries
from broadsheet.sources.reports import read_reports, write_rankings


@dataclass(frozen=True)
class SearchRun:
    """The output folder of a search run. The run is complete once ``reports/_SUCCESS`` exists."""

    spark: SparkSession
    folder: str

    def hits(self) -> DataFrame:
        """Read the hits as they appear in the reports."""
        return read_reports(self.spark, f"{self.folder}/reports")

    def corpus_stats(self) -> DataFrame:
        """Read the article count and the total and mean article length."""
        schema = "n_docs bigint, total_terms bigint, avgdl bigint, avgdl_exact double"
        return self.spark.read.json(f"{self.folder}/corpus_stats", schema)

    def term_counts(self) -> DataFrame:
        """Read the collection frequency of each query term."""
        schema = "term string, occurrences bigint, batch_uses bigint, cf bigint"
        return self.spark.read.json(f"{self.folder}/term_counts", schema)


def search_files_to_reports(
    spark: SparkSession,
    query_path: str,
    corpus_path: str,
    output_folder: str,
    k: int = PAGE_SIZE,
    paragraphs: int = LEAD_PARAGRAPHS,
    threshold: float = DEFAULT_DISTANCE_THRESHOLD,
    mode: str = COMPAT,
    analyzer: Analyzer | None = None,
) -> SearchRun:
    """Rank as ``rank_documents`` does, and write reports and statistics to a new folder under ``output_folder``.

    The corpus is parsed once. A malformed line or a null or duplicate id fails the job before anything is written.
    Previous runs are never modified, so an interrupted job is safe to rerun.
    """
    validate_mode(mode)
    articles_df = read_articles(spark, corpus_path)
    queries_df = read_queries(spark, query_path)
    search = Search.prepare(
        articles_df,
        queries_df,
        analyzer or Analyzer.english(),
        text=lead_text(paragraphs),
    )
    results_df = search.top(mode, k, threshold)

    run_folder = new_run_folder(output_folder)
    corpus_stats(search.corpus.documents).write.json(f"{run_folder}/corpus_stats")
    terms_df = search.weights.table.selectExpr(
        "term", "occurrences", "batch_uses", "occurrences * batch_uses AS cf"
    )
    terms_df.distinct().write.json(f"{run_folder}/term_counts")
    write_rankings(results_df, f"{run_folder}/reports")
    return SearchRun(spark, run_folder)
