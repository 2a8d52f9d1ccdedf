"""Spelling suggestions for query words that appear in no article.

Similar words are found with equi-joins on blocking keys. Any two words within two edits share a key, so no match is
missed and no cross join is needed.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.operators.analysis import analyze_queries
from broadsheet.operators.corpus import count_terms, build_postings, compute_term_stats
from broadsheet.operators.requests import count_requests
from broadsheet.operators.skew import lookup_join, spread
from broadsheet.staging import checkpoint_and_measure

MAX_EDITS = 2
# The number of deletion variants is quadratic in word length, so longer words are matched on three segments instead.
_LONG_WORD_LENGTH = 22


def spelling_suggestions(
    articles: DataFrame, requests: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Return ``token, n_requests, suggestion, distance`` for each query word whose term occurs in no article.

    The suggestion is the closest word in the searched text within two edits. Ties go to the most frequent word, then
    to the first in sort order.
    """
    unstemmed_analyzer = replace(analyzer, stemmed=False)
    word_stats = compute_term_stats(
        build_postings(count_terms(articles, unstemmed_analyzer))
    ).withColumnRenamed("term", "word")
    vocabulary = checkpoint_and_measure(
        spread(word_stats, "word").select(
            "word", "occurrences", analyzer.term("word").alias("term")
        )
    ).table

    query_tokens = analyze_queries(count_requests(requests), unstemmed_analyzer)
    query_tokens = query_tokens.groupBy(F.col("term").alias("token")).agg(
        F.sum("n_requests").alias("n_requests")
    )
    unknown_tokens = checkpoint_and_measure(
        query_tokens.withColumn("term", analyzer.term("token")).join(
            vocabulary, "term", "left_anti"
        )
    ).table

    sort_key = F.struct("distance", -F.col("occurrences"), "word")
    best_matches = (
        find_similar_words(unknown_tokens, vocabulary.drop("term"))
        .groupBy("token")
        .agg(F.min(sort_key).alias("best"))
    )
    return unknown_tokens.join(best_matches, "token", "left").selectExpr(
        "token", "n_requests", "best.word AS suggestion", "best.distance"
    )


def find_similar_words(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Pair each ``token`` with the rows of ``words`` whose ``word`` is within two edits, adding ``distance``.

    Pairs are not deduplicated: each appears once per shared blocking key.
    """
    tokens = tokens.select("token")
    short_tokens = tokens.where(f"length(token) <= {_LONG_WORD_LENGTH}")
    long_tokens = tokens.where(f"length(token) > {_LONG_WORD_LENGTH}")
    segments = long_tokens.selectExpr(
        "token",
        "length(token) AS size",
        "explode(array(0, 1, 2)) AS part",
        "0 AS shift",
    )
    token_keys = checkpoint_and_measure(
        _with_deletion_keys(short_tokens, "token").union(
            segments.selectExpr("token", _segment_key_sql("token"))
        )
    )

    # Two edits leave one of a token's three segments intact: the first at the word's start, the last at its end, or
    # the middle one shifted by at most one position (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    probes = (
        words.where(f"length(word) > {_LONG_WORD_LENGTH - MAX_EDITS}")
        .selectExpr(
            "*",
            f"explode(sequence(length(word) - {MAX_EDITS}, length(word) + {MAX_EDITS})) AS size",
        )
        .selectExpr(
            "*",
            "stack(5, 0, 0, 1, -1, 1, 0, 1, 1, 2, length(word) - size) AS (part, shift)",
        )
        .selectExpr(*words.columns, _segment_key_sql("word"))
    )
    word_keys = _with_deletion_keys(
        words.where(f"length(word) <= {_LONG_WORD_LENGTH + MAX_EDITS}"), "word"
    ).union(probes)
    pairs = lookup_join(word_keys, token_keys, ["key"]).drop("key")
    return pairs.withColumn(
        "distance", F.levenshtein("token", "word", MAX_EDITS)
    ).where("distance >= 0")


def _with_deletion_keys(df: DataFrame, word_col: str) -> DataFrame:
    """Emit a hashed ``key`` for each way to delete up to two characters. A position past the end deletes nothing."""
    return (
        df.selectExpr("*", f"explode(sequence(1, length({word_col}) + 1)) AS i")
        .selectExpr("*", f"overlay({word_col} PLACING '' FROM i FOR 1) AS rest")
        .selectExpr("*", f"explode(sequence(i, greatest(i, length({word_col})))) AS j")
        .selectExpr(
            *df.columns, "xxhash64(overlay(rest PLACING '' FROM j FOR 1)) AS key"
        )
    )


def _segment_key_sql(word_col: str) -> str:
    """Build SQL for the key of segment ``part`` (of three) in a word of length ``size``, offset by ``shift``."""
    start = "int(part * size div 3)"
    end = "int((part + 1) * size div 3)"
    return f"xxhash64(size, part, substring({word_col}, 1 + {start} + shift, {end} - {start})) AS key"
