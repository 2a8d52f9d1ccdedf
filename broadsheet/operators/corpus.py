"""The two sides of a search, analysed once: a batch of queries and a corpus with its statistics."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.text import lead_text
from broadsheet.operators.analysis import analyze_queries
from broadsheet.operators.skew import lookup_join, bloom_filter_join
from broadsheet.staging import Pinned, checkpoint_and_measure, stage

# A batch with at most this many rows has its terms pushed into the corpus scan.
MAX_PUSHDOWN_TERMS = 50_000


class InvalidCorpusError(ValueError):
    """The articles cannot be ranked because their ids do not tell them apart."""


@dataclass(frozen=True)
class QueryBatch:
    """Analysed queries. ``terms`` has ``query, term, qtf, n_terms, n_lines``."""

    terms: Pinned

    @classmethod
    def analyze(cls, queries: DataFrame, analyzer: Analyzer) -> "QueryBatch":
        """``queries`` is either ``query, n_lines`` with distinct texts, or one ``query`` row per line."""
        if "n_lines" not in queries.columns:
            queries = queries.groupBy("query").agg(F.count("*").alias("n_lines"))
        return cls(
            checkpoint_and_measure(
                analyze_queries(queries.select("query", "n_lines"), analyzer)
            )
        )

    @cached_property
    def vocabulary(self) -> frozenset[str] | None:
        """The distinct terms, or None if the batch is too large to send them to every task."""
        if self.terms.rows > MAX_PUSHDOWN_TERMS or not self.terms.is_small:
            return None
        return frozenset(row.term for row in self.terms.table.select("term").collect())

    @cached_property
    def _term_list(self) -> Pinned:
        """The column ``term``. Queries share terms, so it may be small enough to broadcast when the batch is not."""
        terms = self.terms.select("term")
        return (
            terms
            if self.vocabulary is not None
            else checkpoint_and_measure(terms.table.distinct())
        )

    def needed(self, rows: DataFrame) -> DataFrame:
        """The rows whose ``term`` the batch uses. They are staged if finding them takes a shuffle."""
        found = bloom_filter_join(rows, self._term_list, ["term"], "left_semi")
        return found if self._term_list.is_small else stage(found, "needed")

    @property
    def stages_needed(self) -> bool:
        """Whether ``needed`` stages its rows, so that using them again does not read their source again."""
        return not self._term_list.is_small

    @property
    def uses(self) -> DataFrame:
        """How often all lines together use each term: ``term, batch_uses``."""
        return self.terms.table.groupBy("term").agg(
            F.expr("sum(qtf * n_lines) AS batch_uses")
        )


@dataclass(frozen=True)
class Corpus:
    """What scoring needs to know about a set of articles, whether just analysed or read from a stored index.

    ``documents``
        ``docid, title, dl`` and any carried columns; one row per article, also for those without terms.
    ``postings``
        ``docid, dl, term, tf`` and perhaps ``positions``.
    ``term_stats``
        ``term, df, occurrences, n_docs, total_terms``.
    ``scope``
        Columns of all three tables that split the articles into corpora with statistics of their own.
    ``extents``
        The ``blocks.EXTENTS`` of the postings, if they are stored.
    """

    documents: DataFrame
    postings: DataFrame
    term_stats: DataFrame
    n_docs: int
    total_terms: int
    scope: tuple[str, ...] = ()
    extents: DataFrame | None = None

    @classmethod
    def analyze(
        cls,
        articles: DataFrame,
        analyzer: Analyzer,
        *,
        text: Column | None = None,
        only: Iterable[str] | None = None,
        positions: bool = False,
        carry: Sequence[str | Column] = (),
        scope: Sequence[str] = (),
    ) -> "Corpus":
        """Analyse ``articles`` in one scan and stage the result; article bodies are not read again.

        ``text`` is the searched text, by default the title and five paragraphs. ``only`` names the terms whose
        postings are needed. Raises ``InvalidCorpusError`` on a null or repeated id.
        """
        counted = count_terms(
            articles, analyzer, text, only, positions, carry=[*scope, *carry]
        )
        corpus = cls.of_counts(stage(counted, "documents"), scope)
        return (
            corpus
            if only is not None
            else replace(corpus, term_stats=stage(corpus.term_stats, "terms"))
        )

    @classmethod
    def of_counts(cls, documents: DataFrame, scope: Sequence[str] = ()) -> "Corpus":
        """The corpus of a ``count_terms`` table, which should be stored because it is read several times."""
        n_docs, total_terms = _validate_and_count_corpus(documents, scope)
        postings = build_postings(documents, *scope)
        term_stats = compute_term_stats(postings, *scope)
        if scope:
            totals = corpus_stats(documents, *scope).select(
                *scope, "n_docs", "total_terms"
            )
            term_stats = lookup_join(term_stats, checkpoint_and_measure(totals), scope)
        else:
            term_stats = with_corpus_totals(term_stats, n_docs, total_terms)
        return cls(documents, postings, term_stats, n_docs, total_terms, tuple(scope))

    def narrowed_to(self, batch: QueryBatch) -> "Corpus":
        """The corpus with only the postings that ``batch`` needs, staged for a job that reads them several times."""
        wanted = lookup_join(
            self.postings, batch.terms.select("term"), ["term"], "left_semi"
        )
        return replace(self, postings=stage(wanted, "postings"))

    @property
    def titles(self) -> DataFrame:
        return self.documents.select(*self.scope, "docid", "title")


def count_terms(
    articles: DataFrame,
    analyzer: Analyzer,
    text: Column | None = None,
    only: Iterable[str] | None = None,
    positions: bool = False,
    carry: Sequence[str | Column] = (),
) -> DataFrame:
    """One row per article: ``docid, title``, the carried columns, ``dl`` and ``counts``. See ``Analyzer.counts``."""
    analysed = analyzer.counts(lead_text() if text is None else text, only, positions)
    counted = articles.select(
        F.col("id").alias("docid"), "title", *carry, analysed.alias("analysed")
    )
    return counted.select(*counted.columns[:-1], "analysed.*")


def build_postings(documents: DataFrame, *carry: str) -> DataFrame:
    """One row per article and term of a ``count_terms`` table."""
    # An inner generator would get a size filter pushed beneath it, and that would repeat a lazy analysis.
    return documents.selectExpr(*carry, "docid", "dl", "inline_outer(counts)").where(
        "term IS NOT NULL"
    )


def compute_term_stats(postings: DataFrame, *scope: str) -> DataFrame:
    """Per term, the articles that hold it and its count in all of them: ``term, df, occurrences``."""
    return postings.groupBy(*scope, "term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("occurrences")
    )


def with_corpus_totals(
    term_stats: DataFrame, n_docs: int, total_terms: int
) -> DataFrame:
    """Add the two corpus totals to every row as constants."""
    return term_stats.selectExpr(
        "*", f"{n_docs:d}L AS n_docs", f"{total_terms:d}L AS total_terms"
    )


def corpus_stats(documents: DataFrame, *scope: str) -> DataFrame:
    """``n_docs, total_terms, avgdl, avgdl_exact`` of any table with one ``dl`` per article.

    ``avgdl`` is truncated, as ``compat`` scoring uses it. Both means are null for an empty corpus.
    """
    totals = documents.groupBy(*scope).agg(
        F.expr("count(*) AS n_docs"), F.expr("coalesce(sum(dl), 0) AS total_terms")
    )
    return totals.selectExpr(
        "*",
        "total_terms div nullif(n_docs, 0) AS avgdl",
        "try_divide(total_terms, n_docs) AS avgdl_exact",
    )


def term_frequencies(documents: DataFrame, batch: QueryBatch) -> DataFrame:
    """The count of each query term in each article of a ``count_terms`` table: ``docid, term, tf, dl``."""
    wanted = lookup_join(
        build_postings(documents), batch.terms.select("term"), ["term"], "left_semi"
    )
    return wanted.select("docid", "term", "tf", "dl")


def collection_frequencies(postings: DataFrame, batch: QueryBatch) -> DataFrame:
    """``term, occurrences, batch_uses, cf`` for the query terms that some article holds.

    ``occurrences`` is the true count, which ``exact`` scoring uses; ``cf`` is the count that ``compat`` scoring uses.
    """
    totals = compute_term_stats(postings).join(batch.uses, "term")
    return totals.selectExpr(
        "term", "occurrences", "batch_uses", "occurrences * batch_uses AS cf"
    )


def _validate_and_count_corpus(
    documents: DataFrame, scope: Sequence[str]
) -> tuple[int, int]:
    """The article count and total length, from the same pass that checks the ids."""
    per_id = documents.groupBy(*scope, "docid").agg(
        F.expr("count(*) AS copies"), F.expr("sum(dl) AS dl")
    )
    found = per_id.selectExpr(
        "count(*) AS n_docs",
        "coalesce(sum(dl), 0) AS total_terms",
        "count_if(docid IS NULL) AS missing",
        "min(docid) FILTER (WHERE copies > 1) AS repeated",
    ).collect()[0]
    if found.missing:
        raise InvalidCorpusError("every article needs an id, but some ids are null")
    if found.repeated is not None:
        raise InvalidCorpusError(
            f"article ids must be unique, but {found.repeated!r} is repeated"
        )
    return found.n_docs, found.total_terms
