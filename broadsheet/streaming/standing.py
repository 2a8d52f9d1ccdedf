"""Streaming jobs that evaluate a fixed set of standing queries against the incoming article feed.

Each job reads the archive and the queries once, on its first start, and persists the state it needs from them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.relevance import EXACT, hit_sort_key, level
from broadsheet.operators.corpus import (
    Corpus,
    QueryBatch,
    count_terms,
    build_postings,
    compute_term_stats,
    with_corpus_totals,
)
from broadsheet.operators.diversity import PAGE_SIZE, diverse_top_k
from broadsheet.operators.index import (
    TERM_COUNTS_SCHEMA,
    update_corpus_totals,
    sum_term_stats,
    compute_term_deltas,
)
from broadsheet.operators.scoring import query_matches, query_scores
from broadsheet.operators.search import Search
from broadsheet.operators.skew import lookup_join, filter_lookup_by_keys
from broadsheet.sources.commits import Commit
from broadsheet.sources.feed import Deliveries
from broadsheet.sources.versions import (
    VERSION_COLUMNS,
    VersionedTable,
    with_archive_version,
    replaced,
)
from broadsheet.staging import Pinned, checkpoint_and_measure
from broadsheet.streaming.job import StreamJob

_DOCUMENTS_SCHEMA = f"title string, {TERM_COUNTS_SCHEMA}"
_TERM_STATS_SCHEMA = "term string, df bigint, occurrences bigint"
_QUERY_SCHEMA = "query string, qtf bigint, n_terms bigint, n_lines bigint"
_WEIGHTS_SCHEMA = (
    f"{_QUERY_SCHEMA}, {_TERM_STATS_SCHEMA}, n_docs bigint, total_terms bigint"
)
_ALERTS_SCHEMA = (
    "query string, delivery_id bigint, docid string, score double, title string"
)
_CANDIDATES_SCHEMA = "query string, title string, docid string, score double"
_CUTOFFS_SCHEMA = "query string, floor struct<level double, docid string>"
_RANKINGS_SCHEMA = "query string, rank int, docid string, score double, title string"


class TermStatistics(StreamJob):
    """Incrementally maintains corpus totals and standing-query term statistics across the archive and the feed.

    Term counts are stored per article so that a revision can retract exactly what the previous version added.
    """

    def __init__(
        self, path: str, articles: DataFrame, queries: DataFrame, analyzer: Analyzer
    ):
        super().__init__(articles.sparkSession, path)
        self._analyzer = analyzer
        self._documents = VersionedTable(
            self.store, "documents", TERM_COUNTS_SCHEMA, remembered=TERM_COUNTS_SCHEMA
        )
        if self.store.is_empty:
            self._standing = QueryBatch.analyze(queries, analyzer)
            with self.store.commit(0) as commit:
                commit.write("queries", self._standing.terms.table)
                term_counts = count_terms(
                    articles, analyzer, only=self._standing.vocabulary
                )
                corpus = Corpus.of_counts(
                    self._documents.write(commit, with_archive_version(term_counts))
                )
                self._write_statistics(commit, compute_term_stats(corpus.postings))
                commit.facts = {
                    "n_docs": corpus.n_docs,
                    "total_terms": corpus.total_terms,
                }
        else:
            self._standing = QueryBatch(
                checkpoint_and_measure(
                    self.store.read("queries", f"{_QUERY_SCHEMA}, term string")
                )
            )

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        updates = self._documents.newer(Deliveries.for_search(batch).current())
        term_counts = count_terms(
            updates,
            self._analyzer,
            F.col("text"),
            self._standing.vocabulary,
            carry=VERSION_COLUMNS,
        )
        added = self._documents.write(commit, term_counts)
        removed = checkpoint_and_measure(replaced(updates)).table
        previous_stats = self.store.read_latest("statistics", _TERM_STATS_SCHEMA)
        self._write_statistics(
            commit,
            sum_term_stats(previous_stats.union(compute_term_deltas(added, removed))),
        )
        commit.facts = update_corpus_totals(self.store.facts(), added, removed)

    def result(self) -> DataFrame:
        return with_corpus_totals(
            self.store.read_latest("statistics", _TERM_STATS_SCHEMA),
            **self.store.facts(),
        )

    def _write_statistics(self, commit: Commit, term_stats: DataFrame) -> None:
        terms = self._standing.terms.table.select("term").distinct()
        commit.write("statistics", terms.join(term_stats, "term", "left").fillna(0))


class _FeedScoringJob(StreamJob):
    """Scores feed articles in exact arithmetic, using archive statistics that are frozen on the first start."""

    def __init__(
        self, path: str, articles: DataFrame, queries: DataFrame, analyzer: Analyzer
    ):
        super().__init__(articles.sparkSession, path)
        self._analyzer = analyzer
        if self.store.is_empty:
            with self.store.commit(0) as commit:
                self._prepare(Search.prepare(articles, queries, analyzer), commit)
        self._weights = QueryBatch(
            checkpoint_and_measure(self.store.read("weights", _WEIGHTS_SCHEMA))
        )

    def _prepare(self, archive_search: Search, commit: Commit) -> None:
        commit.write("weights", archive_search.weights.table)

    def _count(self, deliveries: DataFrame, *passthrough_cols: str) -> DataFrame:
        return count_terms(
            deliveries,
            self._analyzer,
            F.col("text"),
            self._weights.vocabulary,
            carry=passthrough_cols,
        )

    def _score(
        self,
        documents: DataFrame,
        *passthrough_cols: str,
        queries: Pinned | None = None,
    ) -> DataFrame:
        weights = (
            self._weights.terms
            if queries is None
            else filter_lookup_by_keys(self._weights.terms, queries, ["query"])
        )
        return query_scores(
            query_matches(build_postings(documents, *passthrough_cols), weights),
            EXACT,
            ["query", *passthrough_cols],
        )


class QueryAlerts(_FeedScoringJob):
    """Emits an alert for each delivery that scores higher than the last result on a standing query's first page."""

    appended = ("deliveries", "alerts")

    def _prepare(self, archive_search: Search, commit: Commit) -> None:
        super()._prepare(archive_search, commit)
        commit.write(
            "bars",
            archive_search.top(EXACT)
            .where(F.col("rank") == PAGE_SIZE)
            .selectExpr("query", "score AS bar"),
        )

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        unseen = self.store.unseen(
            Deliveries.for_search(batch).valid(), "deliveries", "delivery_id", "sent_at"
        )
        new_deliveries = commit.write(
            "deliveries", self._count(unseen.distinct(), "delivery_id", "sent_at")
        )
        thresholds = checkpoint_and_measure(
            self.store.read("bars", "query string, bar double")
        )
        hits = lookup_join(
            self._score(new_deliveries, "delivery_id", "title"),
            thresholds,
            ["query"],
            "left",
        ).fillna(0, ["bar"])
        alerts = hits.where(level("score") > level("bar"))
        commit.write(
            "alerts", alerts.select("query", "delivery_id", "docid", "score", "title")
        )

    def result(self) -> DataFrame:
        return self.store.read("alerts", _ALERTS_SCHEMA)


class TopHits(_FeedScoringJob):
    """Maintains the top page of feed articles for each standing query, suppressing near-duplicate titles.

    The state also holds each query's candidates: all live hits, including suppressed ones, down to a cutoff at rank
    ``depth``. A micro-batch ranks only those candidates and its own hits, so a suppressed hit reappears once the hit
    that suppressed it is gone. Older articles are rescored only when revisions leave a query with too few candidates
    to fill a page.
    """

    appended = ("documents",)

    def __init__(
        self,
        path: str,
        articles: DataFrame,
        queries: DataFrame,
        analyzer: Analyzer,
        depth: int = 3 * PAGE_SIZE,
    ):
        super().__init__(path, articles, queries, analyzer)
        self._documents = VersionedTable(self.store, "documents", _DOCUMENTS_SCHEMA)
        self._depth = max(depth, PAGE_SIZE)

    def apply(self, batch: DataFrame, commit: Commit) -> None:
        updates = self._documents.newer(Deliveries.for_search(batch).current())
        added = self._documents.write(commit, self._count(updates, *VERSION_COLUMNS))
        changed_ids = checkpoint_and_measure(added.select("docid"))
        cutoffs = checkpoint_and_measure(
            self.store.read_latest("floors", _CUTOFFS_SCHEMA)
        )
        unchanged_candidates = lookup_join(
            self.store.read_latest("contenders", _CANDIDATES_SCHEMA),
            changed_ids,
            ["docid"],
            "left_anti",
        )
        hits = checkpoint_and_measure(
            unchanged_candidates.unionByName(
                _filter_by_cutoff(cutoffs, self._score(added, "title"))
            )
        ).table
        ranked = self._rank(hits)

        full_page_queries = ranked.where(F.col("rank") == PAGE_SIZE)
        underfilled_queries = checkpoint_and_measure(
            cutoffs.table.join(full_page_queries, "query", "left_anti").select("query")
        )
        if underfilled_queries.rows:
            live_docs = lookup_join(
                self._documents.rows(), changed_ids, ["docid"], "left_anti"
            ).unionByName(added)
            retained_hits = lookup_join(
                hits, underfilled_queries, ["query"], "left_anti"
            )
            hits = checkpoint_and_measure(
                retained_hits.unionByName(
                    self._score(live_docs, "title", queries=underfilled_queries)
                )
            ).table
            ranked = self._rank(hits)

        new_cutoffs = ranked.where(F.col("rank") == self._depth).select(
            "query", hit_sort_key()
        )
        all_cutoffs = cutoffs.table.join(
            underfilled_queries.table, "query", "left_anti"
        ).union(new_cutoffs)
        cutoffs = checkpoint_and_measure(
            commit.write(
                "floors",
                all_cutoffs.groupBy("query").agg(F.min("floor").alias("floor")),
            )
        )
        commit.write("contenders", _filter_by_cutoff(cutoffs, hits))
        commit.write("rankings", ranked.where(F.col("rank") <= PAGE_SIZE))

    def result(self) -> DataFrame:
        return self.store.read_latest("rankings", _RANKINGS_SCHEMA)

    def _rank(self, hits: DataFrame) -> DataFrame:
        return diverse_top_k(
            hits.drop("title"), hits.select("docid", "title").distinct(), self._depth
        )


def _filter_by_cutoff(cutoffs: Pinned, hits: DataFrame) -> DataFrame:
    """Return the hits that sort at or before their query's cutoff. Queries without a cutoff keep all hits."""
    hits_with_cutoff = lookup_join(hits, cutoffs, ["query"], "left")
    return hits_with_cutoff.where(
        F.isnull("floor") | (hit_sort_key() <= F.col("floor"))
    ).drop("floor")
