"""Jobs that analyze articles and queries into terms and compute term statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.text import lead_text
from broadsheet.operators import analysis, corpus, scoring
from broadsheet.operators.corpus import QueryBatch, count_terms, build_postings
from broadsheet.sources.files import flatten_contents
from broadsheet.sources.tables import Tables


def lead_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five paragraphs of each article, the only part of the body that is searched."""
    return analysis.lead_paragraphs(Tables(spark, folder).articles)


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Split each article's title and lead paragraphs into lowercase tokens with their positions."""
    return analysis.tokenize_corpus(
        Tables(spark, folder).articles, F.col("id").alias("docid"), lead_text()
    )


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out stop words, preserving the original token positions."""
    return analysis.remove_stopwords(
        tokenize_corpus(spark, folder), Tables(spark, folder).read("stop_words")
    )


def stem_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Add the Porter stem of each token that remains after stop word removal."""
    return analysis.stem_corpus(remove_stopwords(spark, folder))


def document_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's terms in document order, along with the term count."""
    tables = Tables(spark, folder)
    return analysis.document_terms(tables.articles, tables.analyzer)


def analyze_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terms of each distinct query, with their counts."""
    tables = Tables(spark, folder)
    return analysis.analyze_queries(tables.queries, tables.analyzer)


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the article count and the total and mean article length in terms."""
    tables = Tables(spark, folder)
    return corpus.corpus_stats(count_terms(tables.articles, tables.analyzer, only=()))


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency of each query term in each article that contains it."""
    return corpus.term_frequencies(*_load_term_counts(spark, folder))


def collection_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each query term's true collection frequency and the value used by the default scoring."""
    docs_df, batch = _load_term_counts(spark, folder)
    return corpus.collection_frequencies(build_postings(docs_df), batch)


def matching_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full articles that contain at least one term from any query."""
    tables = Tables(spark, folder)
    batch = QueryBatch.analyze(tables.queries, tables.analyzer)
    matched_df = scoring.matching_articles(tables.articles, batch, tables.analyzer)
    return flatten_contents(matched_df).withColumnRenamed("id", "docid")


def _load_term_counts(spark: SparkSession, folder: str) -> tuple[DataFrame, QueryBatch]:
    tables = Tables(spark, folder)
    batch = QueryBatch.analyze(tables.queries, tables.analyzer)
    return count_terms(tables.articles, tables.analyzer, only=batch.vocabulary), batch
