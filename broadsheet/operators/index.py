"""A persistent inverted index: analyse the archive once, then rank queries without reading the articles."""

import math
import zlib
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.text import LEAD_PARAGRAPHS, lead_text
from broadsheet.operators.blocks import (
    BLOCK_STATS_SCHEMA,
    compute_block_stats,
    with_block_id,
)
from broadsheet.operators.corpus import (
    Corpus,
    QueryBatch,
    count_terms,
    build_postings,
    with_corpus_totals,
)
from broadsheet.operators.search import Search
from broadsheet.sources.commits import Commit, CommitStore
from broadsheet.sources.feed import Deliveries
from broadsheet.sources.versions import (
    VERSION_COLUMNS,
    VersionedTable,
    with_archive_version,
    replaced,
)
from broadsheet.staging import run_concurrently, checkpoint_and_measure, stage

TERM_COUNTS_SCHEMA = "dl bigint, counts array<struct<term string, tf bigint>>"

_POSTINGS_SCHEMA = "term string, docid string, tf bigint, positions array<int>, dl bigint, block int, commit int"
_TERM_STATS_SCHEMA = "term string, df bigint, occurrences bigint"

# Each file is sorted by a single task, and this many postings fit in its memory.
_POSTINGS_PER_FILE = 2_000_000
_MIN_BUCKETS = 8
# Up to this many terms are pushed down as an IN filter; longer lists only prune buckets.
_MAX_LOOKUP_TERMS = 64
# Approximate cost of checkpointing a posting and reading it back, relative to scanning it.
_COPY_COST = 4


class InvertedIndex:
    """The index at ``path``: postings, blocks, terms and documents tables, plus corpus totals and analyzer settings.

    Postings and term statistics are partitioned by term hash and sorted by term, so a lookup reads one bucket of each
    and skips most of its data. A posting holds every document field needed for scoring. Within a bucket, postings are
    distributed across files by ``docid``, which bounds file size even for a term that occurs in every article.

    A term's postings are sorted by block, and statistics are stored per block. A search uses them to compute an upper
    bound on a block's scores, and skips reading and scoring blocks that cannot reach the top k. The bounds remain valid
    after updates.

    An update appends postings for changed articles and deltas for term statistics. A revised article's previous
    contribution is derived from its stored term counts. Raises ``FileNotFoundError`` unless a build has completed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = CommitStore(spark, path)
        self._documents = _document_table(self._store)
        self._facts = self._store.facts()
        if not self._store.parts("blocks"):
            raise ValueError(
                f"the index at {path} has no blocks and must be built anew"
            )

    @classmethod
    def build(
        cls,
        articles: DataFrame,
        analyzer: Analyzer,
        path: str,
        paragraphs: int = LEAD_PARAGRAPHS,
        positions: bool = True,
    ) -> "InvertedIndex":
        """Index ``articles``. Without ``positions`` the index is smaller but cannot match phrases."""
        store = CommitStore(articles.sparkSession, path)
        with store.commit(0) as commit:
            term_counts = stage(
                count_terms(
                    articles, analyzer, lead_text(paragraphs), positions=positions
                ),
                "documents",
            )
            corpus = Corpus.of_counts(term_counts)
            buckets = _choose_bucket_count(corpus.total_terms)
            documents = with_archive_version(_drop_positions(term_counts))
            _write_initial_index(
                store,
                commit,
                documents,
                build_postings(term_counts),
                corpus.total_terms,
                buckets,
            )
            commit.facts = {
                "n_docs": corpus.n_docs,
                "total_terms": corpus.total_terms,
                "buckets": buckets,
                "paragraphs": paragraphs,
                "positions": positions,
                "analyzer": analyzer.to_settings(),
            }
        return cls(articles.sparkSession, path)

    @classmethod
    def open_or_build(
        cls, articles: DataFrame, analyzer: Analyzer, path: str, **options
    ) -> "InvertedIndex":
        """Open the index at ``path``, building it first if no earlier build completed.

        Raises ``ValueError`` if the existing index uses a different analyzer or is incompatible with ``options``.
        """
        if CommitStore(articles.sparkSession, path).is_empty:
            return cls.build(articles, analyzer, path, **options)
        index = cls(articles.sparkSession, path)
        existing = index._facts
        requested = index._facts | options
        if (
            index.analyzer != analyzer
            or existing["paragraphs"] != requested["paragraphs"]
        ):
            raise ValueError(f"the index at {path} was built with another analysis")
        if requested["positions"] and not existing["positions"]:
            raise ValueError(f"the index at {path} was built without positions")
        return index

    @property
    def analyzer(self) -> Analyzer:
        """The analyzer used to build the index, which queries and updates must also use."""
        return Analyzer.from_settings(self._facts["analyzer"])

    @property
    def edition(self) -> str:
        """A version ID that is unique across indexes and changes with every update."""
        return self._store.folders[max(self._store.folders)].rsplit("/", 1)[1]

    def terms(self) -> DataFrame:
        """Return ``term, df, occurrences`` for the whole vocabulary."""
        return self._summed(self._store.read("terms", _TERM_STATS_SCHEMA))

    def extents(self) -> DataFrame:
        """Return block statistics (``BLOCK_STATS_SCHEMA``) for the whole vocabulary. Updates only append rows."""
        return self._store.read("blocks", BLOCK_STATS_SCHEMA)

    def postings(self, terms: Collection[str] | None = None) -> DataFrame:
        """Return ``term, docid, tf, positions, dl`` for all postings, or for a superset of those of ``terms``."""
        return self._live(
            self._read(
                "postings",
                _POSTINGS_SCHEMA,
                terms,
                None if terms is None else self._buckets_of(terms),
            )
        )

    def corpus(self, batch: QueryBatch | None = None) -> Corpus:
        """Return the index as a ``Corpus`` for scoring, optionally restricted to the terms in ``batch``."""
        if batch is None:
            postings = self.postings()
            terms = self.terms()
            block_stats = self.extents()
        else:
            buckets = self._buckets_of(
                batch.terms.table if batch.vocabulary is None else batch.vocabulary
            )

            def read_for_batch(table_name: str, schema: str) -> DataFrame:
                return batch.needed(
                    self._read(table_name, schema, batch.vocabulary, buckets)
                )

            postings = self._live(read_for_batch("postings", _POSTINGS_SCHEMA))
            terms = self._summed(read_for_batch("terms", _TERM_STATS_SCHEMA))
            block_stats = self._read(
                "blocks", BLOCK_STATS_SCHEMA, batch.vocabulary, buckets
            )
        n_docs = self._facts["n_docs"]
        total_terms = self._facts["total_terms"]
        documents = self._documents.rows().select("docid", "title", "dl")
        term_stats = with_corpus_totals(terms, n_docs, total_terms)
        return Corpus(
            documents, postings, term_stats, n_docs, total_terms, extents=block_stats
        )

    def ranking_corpus(self, batch: QueryBatch) -> Corpus:
        """Return a ``corpus`` optimized for ranking ``batch``, which rereads postings on every page-refill pass.

        A long term list requires full bucket scans. If its terms match only a small fraction of the scanned postings,
        those postings are checkpointed without positions in a single scan and reused by all passes.
        """
        corpus = self.corpus(batch)
        if batch.stages_needed or (
            batch.vocabulary is not None and len(batch.vocabulary) <= _MAX_LOOKUP_TERMS
        ):
            return corpus
        term_stats = checkpoint_and_measure(corpus.term_stats, wanted="occurrences")
        estimated_scan_size = corpus.total_terms * min(
            term_stats.rows / self._facts["buckets"], 1
        )
        if term_stats.counts["wanted"] * _COPY_COST < estimated_scan_size:
            corpus = replace(
                corpus,
                postings=checkpoint_and_measure(
                    corpus.postings.drop("positions")
                ).table,
            )
        return replace(corpus, term_stats=term_stats.table)

    def search(self, queries: DataFrame) -> Search:
        """Create a ``Search`` for a batch of queries against the index."""
        batch = QueryBatch.analyze(queries, self.analyzer)
        return Search(self.corpus(batch), batch)

    def update(self, feed: DataFrame) -> None:
        """Upsert the feed's new and revised articles, skipping versions that are already indexed or superseded."""
        metadata = self._facts
        upserts = self._documents.newer(
            Deliveries.for_search(feed, metadata["paragraphs"]).current()
        )
        term_counts = count_terms(
            upserts,
            self.analyzer,
            F.col("text"),
            None,
            metadata["positions"],
            [*VERSION_COLUMNS, "previous"],
        )
        term_counts = stage(term_counts, "documents")
        if (added_terms := term_counts.agg(F.sum("dl")).first()[0]) is None:
            return
        with self._store.commit() as commit:
            term_deltas = sum_term_stats(
                compute_term_deltas(term_counts, replaced(term_counts))
            )
            run_concurrently(
                self._store.spark,
                lambda: self._documents.write(commit, _drop_positions(term_counts)),
                lambda: _write_postings(
                    commit,
                    build_postings(term_counts),
                    added_terms,
                    metadata["buckets"],
                ),
                lambda: _write_bucketed_by_term(
                    commit, "terms", term_deltas, metadata["buckets"]
                ),
            )
            commit.facts = metadata | update_corpus_totals(
                metadata, term_counts, replaced(term_counts)
            )
        self._facts = commit.facts

    def compact(self, path: str) -> "InvertedIndex":
        """Write a compacted copy of the index to a new ``path`` without reading or reanalysing any article.

        Each update adds files that lookups must read and leaves stale postings behind. Compaction merges the files,
        drops the stale postings and recomputes the bucket count for the current size. Document versions are preserved,
        so outdated feed records are still skipped.
        """
        store = CommitStore(self._store.spark, path)
        total_terms = self._facts["total_terms"]
        buckets = _choose_bucket_count(total_terms)
        with store.commit(0) as commit:
            documents = stage(self._documents.snapshot(), "documents")
            _write_initial_index(
                store, commit, documents, self.postings(), total_terms, buckets
            )
            commit.facts = self._facts | {"buckets": buckets}
        return InvertedIndex(store.spark, path)

    def term_changes(self) -> DataFrame:
        """Return ``term, df, cf, df_change, cf_change`` for every term in the current index or the initial build.

        ``cf`` is the collection frequency, the term's total number of occurrences.
        """
        initial_stats = self._store.read_folders(
            self._store.parts("terms")[:1], _TERM_STATS_SCHEMA
        )
        joined = (
            self.terms()
            .toDF("term", "df", "cf")
            .join(initial_stats.toDF("term", "old_df", "old_cf"), "term", "full")
        )
        return joined.fillna(0).selectExpr(
            "term", "df", "cf", "df - old_df AS df_change", "cf - old_cf AS cf_change"
        )

    def _buckets_of(self, terms: Collection[str] | DataFrame) -> set[int]:
        if isinstance(terms, DataFrame):
            return {
                bucket
                for (bucket,) in terms.select(_term_bucket(self._facts["buckets"]))
                .distinct()
                .collect()
            }
        return {zlib.crc32(term.encode()) % self._facts["buckets"] for term in terms}

    def _read(
        self,
        table_name: str,
        schema: str,
        terms: Collection[str] | None,
        buckets: set[int] | None,
    ) -> DataFrame:
        folders = self._store.parts(table_name)
        if buckets is not None:
            folders = [
                folder
                for bucket, folder in self._store.partitions(folders)
                if int(bucket) in buckets
            ]
        rows = self._store.read_folders(folders, schema)
        use_term_filter = terms is not None and len(terms) <= _MAX_LOOKUP_TERMS
        return (
            rows.where(F.col("term").isin(sorted(terms))) if use_term_filter else rows
        )

    def _live(self, postings: DataFrame) -> DataFrame:
        current = self._documents.live(postings).select(postings.drop("commit").columns)
        return current if self._facts["positions"] else current.drop("positions")

    def _summed(self, term_stats: DataFrame) -> DataFrame:
        return (
            sum_term_stats(term_stats).where("df > 0")
            if len(self._store.folders) > 1
            else term_stats
        )


def compute_term_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return ``term, df, occurrences`` deltas per posting of two ``count_terms`` tables, negated for ``removed``."""
    increments = build_postings(added).selectExpr(
        "term", "1L AS df", "tf AS occurrences"
    )
    return increments.union(build_postings(removed).selectExpr("term", "-1L", "-tf"))


def sum_term_stats(entries: DataFrame) -> DataFrame:
    return entries.groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("occurrences").alias("occurrences")
    )


def update_corpus_totals(
    totals: dict, added: DataFrame, removed: DataFrame
) -> dict[str, int]:
    """Return ``n_docs`` and ``total_terms`` after adding and removing documents."""
    deltas = added.selectExpr("1 AS docs", "dl").union(removed.selectExpr("-1", "-dl"))
    docs_delta, terms_delta = deltas.selectExpr(
        "coalesce(sum(docs), 0)", "coalesce(sum(dl), 0)"
    ).collect()[0]
    return {
        "n_docs": totals["n_docs"] + docs_delta,
        "total_terms": totals["total_terms"] + terms_delta,
    }


def _document_table(store: CommitStore) -> VersionedTable:
    return VersionedTable(
        store, "documents", "title string, dl bigint", remembered=TERM_COUNTS_SCHEMA
    )


def _drop_positions(term_counts: DataFrame) -> DataFrame:
    return term_counts.withColumn("counts", F.arrays_zip("counts.term", "counts.tf"))


def _term_bucket(buckets: int) -> Column:
    return F.expr(f"int(crc32(term) % {buckets:d}) AS bucket")


def _choose_bucket_count(total_terms: int) -> int:
    """Return a bucket count roughly equal to the number of files per bucket.

    An article's postings are then shuffled in contiguous runs, which compress well.
    """
    return max(math.isqrt(total_terms // _POSTINGS_PER_FILE), _MIN_BUCKETS)


def _write_initial_index(
    store: CommitStore,
    commit: Commit,
    documents: DataFrame,
    postings: DataFrame,
    total_terms: int,
    buckets: int,
) -> None:
    """Write all tables of a new index, aggregating term statistics from the block statistics."""

    def write_postings_and_terms() -> None:
        block_stats = _write_postings(commit, postings, total_terms, buckets)
        term_stats = sum_term_stats(
            block_stats.selectExpr(
                "term", "n_postings AS df", "total_tf AS occurrences"
            )
        )
        _write_bucketed_by_term(commit, "terms", term_stats, buckets)

    run_concurrently(
        store.spark,
        write_postings_and_terms,
        lambda: _document_table(store).write(commit, documents),
    )


def _write_postings(
    commit: Commit, postings: DataFrame, total_terms: int, buckets: int
) -> DataFrame:
    """Write the postings (at most ``total_terms`` rows) and their block statistics, and return the statistics."""
    files_per_bucket = total_terms // buckets // _POSTINGS_PER_FILE + 1
    partitioned = postings.repartitionById(
        buckets * files_per_bucket,
        _term_bucket(buckets) * files_per_bucket
        + F.pmod(F.hash("docid"), F.lit(files_per_bucket)),
    )
    partitioned = with_block_id(partitioned).select(
        "*", F.lit(commit.number).alias("commit"), _term_bucket(buckets)
    )
    sorted_postings = partitioned.sortWithinPartitions("bucket", "term", "block")
    stored_postings = commit.write(
        "postings", sorted_postings, ["bucket"], {"compression": "zstd"}
    )
    return _write_bucketed_by_term(
        commit, "blocks", compute_block_stats(stored_postings), buckets
    )


def _write_bucketed_by_term(
    commit: Commit, table_name: str, rows: DataFrame, buckets: int
) -> DataFrame:
    partitioned = rows.select("*", _term_bucket(buckets)).repartition("bucket")
    return commit.write(
        table_name, partitioned.sortWithinPartitions("bucket", "term"), ["bucket"]
    )
