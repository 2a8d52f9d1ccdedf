"""Text analysis: convert articles and queries to index terms.

``tokenize_corpus``, ``remove_stopwords`` and ``stem_corpus`` expose the three stages as tables with one row per token.
``document_terms`` and ``analyze_queries`` produce the same terms in a single step. None of them shuffles the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import TOKEN_PATTERN, Analyzer
from broadsheet.functions.text import LEAD_PARAGRAPHS, lead, lead_text
from broadsheet.operators.skew import lookup_join
from broadsheet.staging import checkpoint_and_measure


def lead_paragraphs(articles: DataFrame, n: int = LEAD_PARAGRAPHS) -> DataFrame:
    """Return each article's first ``n`` paragraphs as ``docid, paragraphs``."""
    return articles.select(F.col("id").alias("docid"), lead(n).alias("paragraphs"))


def tokenize_corpus(
    texts: DataFrame,
    key: str | Column,
    text: str | Column,
    pattern: str = TOKEN_PATTERN,
) -> DataFrame:
    """Tokenize any keyed text table into one row per lowercased match of ``pattern``: ``<key>, pos, token``."""
    tokens = texts.select(
        key,
        F.posexplode_outer(F.regexp_extract_all(text, F.lit(pattern), 0)).alias(
            "pos", "token"
        ),
    )
    return tokens.where(F.col("token").isNotNull()).withColumn(
        "token", F.lower("token")
    )


def remove_stopwords(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``token`` appears in the ``word`` column of ``stop_words``, which can be any size."""
    stop_tokens = checkpoint_and_measure(
        stop_words.select(F.col("word").alias("token"))
    )
    return lookup_join(tokens, stop_tokens, ["token"], "left_anti").select(
        *tokens.columns
    )


def stem_corpus(tokens: DataFrame) -> DataFrame:
    """Add ``term``, the Porter stem of ``token``."""
    return tokens.withColumn("term", Analyzer().term("token"))


def document_terms(
    articles: DataFrame, analyzer: Analyzer, paragraphs: int = LEAD_PARAGRAPHS
) -> DataFrame:
    """Return the terms of each article's title and lead paragraphs, in order, as ``docid, terms, dl``."""
    terms = articles.select(
        F.col("id").alias("docid"), analyzer.terms(lead_text(paragraphs)).alias("terms")
    )
    return terms.withColumn("dl", F.size("terms").cast("long"))


def analyze_queries(queries: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row per query and distinct term: ``query, term, qtf, n_terms`` plus the other input columns.

    ``qtf`` is the term's frequency in the query and ``n_terms`` is the query's total term count. Queries with no terms
    are dropped.
    """
    passthrough_cols = [name for name in queries.columns if name != "query"]
    analyzed = queries.withColumn("analysed", analyzer.counts("query"))
    term_counts = F.inline_outer("analysed.counts").alias("term", "qtf")
    return analyzed.select(
        "query", term_counts, F.col("analysed.dl").alias("n_terms"), *passthrough_cols
    ).where("term IS NOT NULL")
