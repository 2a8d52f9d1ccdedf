"""Search variants: full-text, phrase and per-source search, alternative scoring, and query expansion."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.relevance import BM25, EXACT
from broadsheet.functions.text import full_text
from broadsheet.operators import feedback, phrases, runs
from broadsheet.operators.corpus import Corpus
from broadsheet.operators.search import Search
from broadsheet.plans.common import build_archive_search, build_full_vocabulary_search
from broadsheet.sources.tables import Tables


def search_full_text(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exact search over full articles, including all paragraphs and image captions, with HTML tags stripped."""
    return build_archive_search(Tables(spark, folder), text=full_text()).top(EXACT)


def search_all_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Run a conjunctive (AND) exact search: articles must contain every query term, in any order."""
    return build_archive_search(Tables(spark, folder)).top(EXACT, all_terms=True)


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run each query as a phrase query and return the top articles with their phrase frequencies."""
    tables = Tables(spark, folder)
    batch = phrases.analyze_phrases(tables.queries, tables.analyzer)
    corpus = Corpus.analyze(
        tables.articles, tables.analyzer, only=batch.vocabulary, positions=True
    )
    return phrases.phrase_search(corpus, batch)


def search_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Run the default search for all sources in one job, treating each source's articles as a separate corpus."""
    tables = Tables(spark, folder)
    articles_df = tables.articles.fillna("", ["source"])
    return Search.prepare(
        articles_df, tables.queries, tables.analyzer, scope=["source"]
    ).top()


def bm25_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 articles per query by BM25, excluding near-duplicate titles."""
    return build_archive_search(Tables(spark, folder)).top(BM25)


def fuse_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Combine each query's exact DPH and BM25 rankings into a single top 10 using reciprocal rank fusion."""
    return runs.fuse_rankings(build_archive_search(Tables(spark, folder)))


def feedback_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 expansion terms per query from its top 3 results (pseudo-relevance feedback)."""
    return feedback.feedback_terms(build_full_vocabulary_search(Tables(spark, folder)))


def expanded_search(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each query with its feedback terms and return the top 10 articles."""
    return feedback.expanded_search(build_full_vocabulary_search(Tables(spark, folder)))


def related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Find five related articles for each article based on shared rare terms, excluding near-duplicates of its title."""
    tables = Tables(spark, folder)
    return feedback.related_articles(Corpus.analyze(tables.articles, tables.analyzer))
