"""Batch search over a request log, which may contain far more queries than fit on one machine.

A log has ``request_id, requested_at, query_text``; rows with the same ``request_id`` are duplicates. Requests are
deduplicated by query text and then by bag of terms, so a popular query costs no more than a rare one.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.relevance import EXACT
from broadsheet.functions.text import utc_date
from broadsheet.operators.corpus import Corpus, QueryBatch
from broadsheet.operators.diversity import PAGE_SIZE
from broadsheet.operators.index import InvertedIndex
from broadsheet.operators.ranking import nest_rankings
from broadsheet.operators.search import Search
from broadsheet.operators.skew import lookup_join
from broadsheet.sources.commits import CommitStore
from broadsheet.staging import checkpoint_and_measure

ANSWERS_SCHEMA = "query string, hits array<struct<rank int, docid string, score double, title string>>, edition string"
QUERIES_PER_COMMIT = 1_000_000

# At this query volume a small candidate window is cheaper, even though a few more queries need a second pass.
_WINDOW_SIZE = 4 * PAGE_SIZE


@dataclass(frozen=True)
class SharedQueries:
    """Distinct query texts, grouped by signature so that texts with the same terms are searched once.

    ``texts`` has the input columns plus ``n_terms`` and ``signature``. In ``batch``, ``query`` holds the signature.
    """

    texts: DataFrame
    batch: QueryBatch

    @classmethod
    def analyze(cls, texts: DataFrame, analyzer: Analyzer) -> "SharedQueries":
        """Analyse the ``query`` column of ``texts`` and compute its signature, preserving any other columns."""
        analysed = texts.withColumn("analysed", analyzer.counts("query"))
        term_bags = analysed.selectExpr(
            *texts.columns,
            "analysed.dl AS n_terms",
            "sort_array(analysed.counts) AS bag",
        )
        with_signatures = checkpoint_and_measure(
            term_bags.selectExpr("*", "left(sha2(to_json(bag), 256), 32) AS signature")
        ).table
        terms = with_signatures.selectExpr(
            "signature AS query",
            "inline(bag) AS (term, qtf)",
            "n_terms",
            "1L AS n_lines",
        )
        return cls(
            with_signatures.drop("bag"),
            QueryBatch(checkpoint_and_measure(terms.distinct())),
        )

    def answers(self, corpus: Corpus) -> DataFrame:
        """Return ``texts`` with a ``hits`` column: each query's page of exact-mode results, which may be empty."""
        pages = nest_rankings(
            Search(corpus, self.batch).top(EXACT, window=_WINDOW_SIZE)
        )
        results = lookup_join(
            self.texts,
            checkpoint_and_measure(pages.withColumnRenamed("query", "signature")),
            ["signature"],
            "left",
        )
        return results.drop("signature").withColumn(
            "hits", F.coalesce("hits", F.array())
        )


def count_requests(requests: DataFrame, *group_cols: Column) -> DataFrame:
    """Count distinct requests per query text. Returns ``query``, the ``group_cols`` and ``n_requests``."""
    deduplicated = requests.select(
        "request_id", F.col("query_text").alias("query"), *group_cols
    ).distinct()
    return deduplicated.groupBy(*deduplicated.columns[1:]).agg(
        F.count("*").alias("n_requests")
    )


def answer_from_index(index: InvertedIndex, texts: DataFrame) -> DataFrame:
    """Search the index for each distinct ``query`` in ``texts``. The result follows ``ANSWERS_SCHEMA``."""
    shared_queries = SharedQueries.analyze(texts.select("query"), index.analyzer)
    answers = shared_queries.answers(index.ranking_corpus(shared_queries.batch))
    return answers.select("query", "hits", F.lit(index.edition).alias("edition"))


def read_cached_answers(store: CommitStore, index: InvertedIndex) -> DataFrame:
    """Read the rows of the store's ``answers`` table that match the current index edition."""
    return store.read("answers", ANSWERS_SCHEMA).where(
        F.col("edition") == index.edition
    )


def answer_request_log(
    index: InvertedIndex,
    requests: DataFrame,
    path: str,
    queries_per_commit: int = QUERIES_PER_COMMIT,
) -> DataFrame:
    """Answer the log's queries that are not yet cached at ``path``, and return the results for all its queries.

    Answers are committed in chunks of about ``queries_per_commit``, so a restart loses at most one chunk and never
    recomputes a committed one. Cached answers from another index, or from before an update, are ignored. Returns
    ``query, rank, docid, score, title, n_requests``.
    """
    store = CommitStore(requests.sparkSession, path)
    query_counts = pending = checkpoint_and_measure(
        count_requests(requests.where("query_text IS NOT NULL"))
    )
    if not store.is_empty:
        pending = checkpoint_and_measure(
            query_counts.table.join(
                read_cached_answers(store, index), "query", "left_anti"
            )
        )
    n_chunks = -(-pending.rows // queries_per_commit)
    for chunk_id in range(n_chunks):
        with store.commit() as commit:
            chunk = pending.table.where(
                F.pmod(F.xxhash64("query"), F.lit(n_chunks)) == chunk_id
            )
            commit.write("answers", answer_from_index(index, chunk))
    return (
        read_cached_answers(store, index)
        .join(query_counts.hinted, "query")
        .select("query", F.inline("hits"), "n_requests")
    )


def unanswered_requests(
    articles: DataFrame, requests: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Count the requests per UTC day that have no terms, no hits, a partial page of hits, or a full page."""
    daily_counts = checkpoint_and_measure(
        count_requests(
            requests, utc_date("unix_millis(requested_at)").alias("request_day")
        )
    ).table
    answers = _answer_from_articles(
        articles,
        daily_counts.select("query").where("query IS NOT NULL").distinct(),
        analyzer,
    )
    outcomes = daily_counts.join(
        answers.selectExpr("query", "n_terms", "size(hits) AS shown"), "query", "left"
    ).fillna(0)
    conditions = {
        "n_requests": "true",
        "n_no_terms": "n_terms = 0",
        "n_no_hits": "n_terms > 0 AND shown = 0",
        "n_short": f"shown > 0 AND shown < {PAGE_SIZE}",
        "n_full": f"shown = {PAGE_SIZE}",
    }
    return outcomes.groupBy("request_day").agg(
        *(
            F.expr(f"sum(if({condition}, n_requests, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )


def article_retrievability(
    articles: DataFrame, requests: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """For every article, count the requests and distinct queries that retrieve it, and report its best rank."""
    answers = _answer_from_articles(
        articles, count_requests(requests.where("query_text IS NOT NULL")), analyzer
    )
    retrieval_stats = (
        answers.select("n_requests", F.inline("hits"))
        .groupBy("docid")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.count("*").alias("n_queries"),
            F.min("rank").alias("best_rank"),
        )
    )
    return (
        articles.selectExpr("id AS docid")
        .join(retrieval_stats, "docid", "left")
        .fillna(0, ["n_requests", "n_queries"])
    )


def _answer_from_articles(
    articles: DataFrame, texts: DataFrame, analyzer: Analyzer
) -> DataFrame:
    shared_queries = SharedQueries.analyze(texts, analyzer)
    corpus = Corpus.analyze(articles, analyzer, only=shared_queries.batch.vocabulary)
    if shared_queries.batch.vocabulary is None:
        corpus = replace(corpus, postings=shared_queries.batch.needed(corpus.postings))
    return shared_queries.answers(corpus)
