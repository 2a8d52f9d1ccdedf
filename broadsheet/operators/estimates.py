"""Sketch-based approximate aggregations, for cases where an exact result would need a much larger shuffle or sort."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.text import published_month
from broadsheet.operators.corpus import count_terms, build_postings
from broadsheet.operators.skew import lookup_join, spread
from broadsheet.sources.commits import CommitStore
from broadsheet.staging import checkpoint_and_measure

# HyperLogLog sketches of 2^13 registers: at most 8 KiB, with a standard error of about 1.2%.
SKETCH_BITS = 13
# A quantile's rank error is at most the number of hits divided by this value.
QUANTILE_ACCURACY = 1000


class MatchCounter:
    """Estimates how many articles contain any term of a query, using one stored sketch of article ids per term."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = CommitStore(spark, path)
        self._analyzer = Analyzer.from_settings(self._store.facts()["analyzer"])

    @classmethod
    def build(
        cls, articles: DataFrame, analyzer: Analyzer, path: str
    ) -> "MatchCounter":
        """Build and store a HyperLogLog sketch for every term in ``articles``, in one scan."""
        postings = build_postings(count_terms(articles, analyzer))
        sketches = postings.groupBy("term").agg(
            F.hll_sketch_agg(F.xxhash64("docid"), SKETCH_BITS).alias("sketch")
        )
        with CommitStore(articles.sparkSession, path).commit(0) as commit:
            commit.write("sketches", sketches)
            commit.facts = {"analyzer": analyzer.to_settings()}
        return cls(articles.sparkSession, path)

    def estimate(self, queries: DataFrame) -> DataFrame:
        """Return ``query, n_matching`` per distinct query. Queries with the same set of terms share one estimate."""
        terms = F.sort_array(F.array_distinct(self._analyzer.terms("query"))).alias(
            "terms"
        )
        distinct_queries = checkpoint_and_measure(
            queries.select("query").distinct().select("query", terms)
        ).table
        query_terms = checkpoint_and_measure(
            distinct_queries.select("terms")
            .distinct()
            .select("terms", F.explode("terms").alias("term"))
        )
        stored_sketches = self._store.read("sketches", "term string, sketch binary")
        sketches = checkpoint_and_measure(
            lookup_join(
                stored_sketches, query_terms.select("term"), ["term"], "left_semi"
            )
        )
        grouped_sketches = lookup_join(
            spread(query_terms.table, "terms"), sketches, ["term"]
        ).groupBy("terms")
        estimates = grouped_sketches.agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_matching")
        )
        return (
            lookup_join(
                distinct_queries, checkpoint_and_measure(estimates), ["terms"], "left"
            )
            .select("query", "n_matching")
            .fillna(0)
        )


def vocabulary_growth(articles: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return ``month_start, n_articles, total_terms, month_vocabulary, running_vocabulary``; the last two are estimates.

    Only one sketch per month and partition is shuffled, and the cumulative union processes one row per month.
    """
    dated_articles = articles.withColumn("month_start", published_month()).where(
        "month_start IS NOT NULL"
    )
    terms = count_terms(dated_articles, analyzer, carry=["month_start"]).selectExpr(
        "month_start", "posexplode_outer(counts) AS (place, entry)"
    )
    monthly_stats = terms.groupBy("month_start").agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS n_articles"),
        F.expr("coalesce(sum(entry.tf), 0) AS total_terms"),
        F.expr(f"hll_sketch_agg(entry.term, {SKETCH_BITS + 1}) AS sketch"),
    )
    return monthly_stats.selectExpr(
        "month_start",
        "n_articles",
        "total_terms",
        "hll_sketch_estimate(sketch) AS month_vocabulary",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY month_start)) AS running_vocabulary",
    )


def score_quantiles(scores: DataFrame) -> DataFrame:
    """Return ``query, n_hits, max_score, p50, p90, p99``, using mergeable quantile sketches of each query's scores."""
    summary = scores.groupBy("query").agg(
        F.count("*").alias("n_hits"),
        F.max("score").alias("max_score"),
        F.percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "found"
        ),
    )
    return summary.selectExpr(
        "query",
        "n_hits",
        "max_score",
        "found[0] AS p50",
        "found[1] AS p90",
        "found[2] AS p99",
    )


def frequent_phrases(documents: DataFrame, epsilon: float = 0.0001) -> DataFrame:
    """Find frequent bigrams in the ``terms`` column: ``first_term, second_term, occurrences``.

    With T bigrams in total, every bigram that occurs at least ``2 * epsilon * T`` times is reported, none that occurs
    fewer than ``epsilon * T`` times is, and counts are underestimated by at most ``epsilon * T``. This is lossy counting
    (Manku and Motwani, 2002) per Arrow batch: a batch emits only the bigrams whose count exceeds its share of the error
    bound, at most ``1 / epsilon`` rows.
    """

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch["terms"].flatten().dictionary_encode()
            term_ids = terms.indices.to_numpy().astype(np.int64)
            row_ids = batch["terms"].value_parent_indices().to_numpy()
            bigrams = (term_ids[:-1] << 32 | term_ids[1:])[row_ids[:-1] == row_ids[1:]]
            unique_bigrams, counts = np.unique(bigrams, return_counts=True)
            is_frequent = counts > epsilon * len(bigrams)
            first_terms, second_terms = (
                terms.dictionary.take(ids)
                for ids in np.divmod(unique_bigrams[is_frequent], 1 << 32)
            )
            yield pa.record_batch(
                {
                    "first_term": first_terms,
                    "second_term": second_terms,
                    "count": counts[is_frequent],
                }
            )
            # Emit a sentinel row with null terms that holds this batch's contribution to T.
            null_term = pa.nulls(1, pa.string())
            yield pa.record_batch(
                {
                    "first_term": null_term,
                    "second_term": null_term,
                    "count": [len(bigrams)],
                }
            )

    partial_counts = documents.select("terms").mapInArrow(
        count_bigrams, "first_term string, second_term string, count bigint"
    )
    counts = checkpoint_and_measure(
        partial_counts.groupBy("first_term", "second_term").agg(
            F.sum("count").alias("occurrences")
        )
    ).table
    total_bigrams = sum(
        row.occurrences for row in counts.where("first_term IS NULL").collect()
    )
    return counts.where(
        F.col("first_term").isNotNull()
        & (F.col("occurrences") >= epsilon * total_bigrams)
    )
