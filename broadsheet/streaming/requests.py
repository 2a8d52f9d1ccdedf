"""Streaming jobs over search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.operators.analysis import analyze_queries
from broadsheet.operators.index import InvertedIndex
from broadsheet.operators.requests import answer_from_index
from broadsheet.operators.skew import top_n_per_group, lookup_join
from broadsheet.sources.commits import Commit
from broadsheet.sources.keyed import KeyedTable
from broadsheet.staging import Pinned, checkpoint_and_measure
from broadsheet.streaming.job import StreamJob

_ANSWERS_SCHEMA = (
    "query string, docids array<string>, top_score double, edition string, commit int"
)
_REPLIES_SCHEMA = "request_id bigint, docids array<string>, top_score double"
_TERM_REQUESTS_SCHEMA = "window_start timestamp, term string, n_requests bigint"


class RequestAnswers(StreamJob):
    """Answers each request once from an index, caching the results for each query until the index changes.

    A micro-batch looks up only its own queries in ``answers``, so its cost does not grow with the size of the cache.
    """

    appended = ("replies",)

    def __init__(self, spark: SparkSession, path: str, index: InvertedIndex):
        super().__init__(spark, path)
        self._index = index
        self.answers = KeyedTable(self.store, "answers", "query", _ANSWERS_SCHEMA)

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        # Treat a null query as an empty string.
        requests_df = batch_df.selectExpr(
            "request_id", "requested_at", "coalesce(query_text, '') AS query"
        )
        requests_df = checkpoint_and_measure(
            self.store.unseen(
                requests_df, "replies", "request_id", "requested_at"
            ).distinct()
        ).table
        cache_misses = queries = checkpoint_and_measure(
            requests_df.select("query").distinct()
        )
        cached_df = (
            self.answers.shards_of(queries)
            .lookup(queries)
            .where(F.col("edition") == self._index.edition)
        )
        answers = Pinned(
            cached_df.select("query", "docids", "top_score"), rows=0, bytes=0
        )
        if not self.answers.is_empty:
            answers = checkpoint_and_measure(answers.table)
            cache_misses = checkpoint_and_measure(
                queries.table.join(answers.table, "query", "left_anti")
            )
        if cache_misses.rows:
            new_answers = answer_from_index(self._index, cache_misses.table)
            new_answers = checkpoint_and_measure(
                new_answers.selectExpr(
                    "query", "hits.docid AS docids", "get(hits.score, 0) AS top_score"
                )
            )
            self.answers.write(
                commit,
                new_answers.table.withColumn("edition", F.lit(self._index.edition)),
            )
            answers = answers.union(new_answers)
        commit.write(
            "replies", lookup_join(requests_df, answers, ["query"]).drop("query")
        )

    def result(self) -> DataFrame:
        return self.store.read("replies", _REPLIES_SCHEMA)


class TrendingTerms(StreamJob):
    """Counts requests per term in tumbling windows of ``hours`` and reports each window's top ``k`` terms by increase.

    Each micro-batch appends partial counts, with late rows assigned to their event-time window; ``result`` sums them.
    """

    appended = ("requests", "demand")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        analyzer: Analyzer,
        hours: int = 6,
        k: int = 5,
    ):
        super().__init__(spark, path)
        self._analyzer = analyzer
        self._hours = hours
        self._k = k

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        new_df = commit.write(
            "requests",
            self.store.unseen(
                batch_df, "requests", "request_id", "requested_at"
            ).distinct(),
        )
        query_counts_df = new_df.groupBy(
            F.window("requested_at", f"{self._hours} hours"),
            F.expr("query_text AS query"),
        ).count()
        grouped_terms = analyze_queries(query_counts_df, self._analyzer).groupBy(
            F.col("window.start").alias("window_start"), "term"
        )
        commit.write("demand", grouped_terms.agg(F.sum("count").alias("n_requests")))

    def result(self) -> DataFrame:
        term_counts_df = self.store.read("demand", _TERM_REQUESTS_SCHEMA)
        next_window = (
            f"timestamp_seconds(unix_seconds(window_start) + {self._hours * 3600:d})"
        )
        lagged_df = term_counts_df.selectExpr(next_window, "term", "0L", "n_requests")
        combined_df = term_counts_df.selectExpr("*", "0L AS n_before").union(lagged_df)
        totals_df = combined_df.groupBy("window_start", "term").agg(
            F.sum("n_requests").alias("n_requests"), F.sum("n_before").alias("n_before")
        )
        increase = F.col("n_requests") - F.col("n_before")
        trending_df = top_n_per_group(
            totals_df.where(increase > 0),
            ["window_start"],
            [increase.desc(), F.col("term")],
            self._k,
            "rank",
        )
        return trending_df.select(
            "window_start", "rank", "term", "n_requests", "n_before"
        )
