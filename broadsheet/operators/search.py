"""End-to-end search: a batch of keyword queries against a table of articles."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.relevance import COMPAT, validate_mode
from broadsheet.functions.text import LEAD_PARAGRAPHS, lead_text
from broadsheet.functions.titles import DEFAULT_DISTANCE_THRESHOLD, Threshold
from broadsheet.operators.corpus import Corpus, QueryBatch
from broadsheet.operators.diversity import PAGE_SIZE, diverse_top_k
from broadsheet.operators.ranking import LeadingHits, rank_results, with_titles
from broadsheet.operators.scoring import (
    query_matches_by_article,
    query_matches,
    query_scores,
    run_scores,
    compute_query_weights,
)
from broadsheet.operators.skew import filter_lookup_by_keys
from broadsheet.operators.skipping import BlockSkipper, should_skip_blocks
from broadsheet.staging import Pinned

Scorer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Search:
    """An analysed query batch and corpus, reusable across scoring and ranking methods."""

    corpus: Corpus
    batch: QueryBatch

    @classmethod
    def prepare(
        cls,
        articles: DataFrame,
        queries: DataFrame,
        analyzer: Analyzer,
        **corpus_options,
    ) -> "Search":
        """Analyse the queries and articles, keeping only the postings that the batch needs.

        ``corpus_options`` are passed to ``Corpus.analyze``.
        """
        batch = QueryBatch.analyze(queries, analyzer)
        return cls(
            Corpus.analyze(articles, analyzer, only=batch.vocabulary, **corpus_options),
            batch,
        )

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a ranking."""
        return [*self.corpus.scope, "query"]

    @cached_property
    def weights(self) -> Pinned:
        """The query terms with their corpus statistics."""
        return compute_query_weights(self.corpus, self.batch)

    @cached_property
    def matches(self) -> DataFrame:
        """One row per query, article and shared term."""
        return query_matches(self.corpus.postings, self.weights, self.corpus.scope)

    @cached_property
    def matches_by_article(self) -> DataFrame:
        """The same rows as ``matches``, partitioned for aggregation by query and article."""
        return query_matches_by_article(
            self.corpus.postings, self.weights, self.corpus.scope
        )

    def scores(self, mode: str = COMPAT) -> DataFrame:
        """Return all hits as ``query, docid, score``."""
        return query_scores(self.matches_by_article, mode, self.keys)

    def skips(self, skip_blocks: bool | None = None, all_terms: bool = False) -> bool:
        """Return ``skip_blocks`` if set, otherwise whether the batch has enough matches to benefit from skipping."""
        return (
            should_skip_blocks(self.weights, all_terms)
            if skip_blocks is None
            else skip_blocks
        )

    def leading(
        self,
        mode: str = COMPAT,
        k: int = PAGE_SIZE,
        *,
        also: Sequence[Column] = (),
        all_terms: bool = False,
        skip_blocks: bool | None = True,
    ) -> LeadingHits:
        """Return each query's top hits, likely enough for ``k`` results, scoring only blocks that can contain them.

        Without block skipping, all hits are returned. ``also`` and ``all_terms`` are passed to ``query_scores``.
        """
        score = partial(
            query_scores, mode=mode, keys=self.keys, also=also, all_terms=all_terms
        )
        if not self.skips(skip_blocks, all_terms):
            return LeadingHits.whole(
                score(self.matches_by_article), partial(self._rescore, score)
            )
        corpus = self.corpus
        postings = self.corpus.postings.drop("positions")
        skipper = BlockSkipper(
            postings,
            self.weights,
            mode,
            score,
            self.keys,
            corpus.scope,
            corpus.extents,
            all_terms,
        )
        return skipper.leading(2 * max(k, 1))

    def ranked(self, mode: str = COMPAT, k: int | None = None) -> DataFrame:
        """Return the top ``k`` hits, or all hits, without title deduplication: ``query, rank, docid, score, title``."""
        if k is not None and self.skips():
            ranked = with_titles(
                self.leading(mode, k).first(k, self.keys), self.corpus.titles
            )
        else:
            ranked = rank_results(self.scores(mode), self.corpus.titles, k, self.keys)
        return ranked.select(*self.keys, "rank", "docid", "score", "title")

    def top(
        self,
        mode: str = COMPAT,
        k: int = PAGE_SIZE,
        threshold: Threshold = DEFAULT_DISTANCE_THRESHOLD,
        *,
        all_terms: bool = False,
        skip_blocks: bool | None = None,
        **options,
    ) -> DataFrame:
        """Return the top ``k`` hits without near-duplicate titles: ``query, rank, docid, score, title``.

        With ``all_terms``, only articles that contain every query term match. Their scores are unchanged.
        With ``skip_blocks``, posting blocks that cannot contribute to the top results are not scored. This never
        changes the result, and is enabled by default when the batch has enough matches to benefit. ``options`` are
        passed to ``diverse_top_k``.
        """
        hits = self.leading(mode, k, all_terms=all_terms, skip_blocks=skip_blocks)
        return diverse_top_k(
            hits, self.corpus.titles, k, threshold, self.keys, **options
        )

    def top_by_mode(self, *modes: str) -> DataFrame:
        """Run ``top`` for each mode, adding a ``mode`` column. Without block skipping, all modes share one pass."""
        if self.skips():
            return reduce(
                DataFrame.union,
                (
                    self.top(mode).select(F.lit(mode).alias("mode"), "*")
                    for mode in modes
                ),
            )
        return self.top_by(
            partial(run_scores, modes=modes, keys=self.keys), extra_keys=["mode"]
        )

    def top_by(
        self, score: Scorer, extra_keys: Sequence[str] = (), **options
    ) -> DataFrame:
        """Like ``top``, with a custom scorer that maps matches to hits. ``extra_keys`` are the key columns it adds."""
        options |= {
            "keys": [*extra_keys, *self.keys],
            "scores_of": partial(self._rescore, score),
        }
        return diverse_top_k(
            score(self.matches_by_article), self.corpus.titles, **options
        )

    def _rescore(self, score: Scorer, rankings: Pinned) -> DataFrame:
        """Return all hits for only the queries listed in ``rankings``."""
        weights = filter_lookup_by_keys(self.weights, rankings, self.keys)
        return score(query_matches(self.corpus.postings, weights, self.corpus.scope))


def rank_documents(
    articles: DataFrame,
    queries: DataFrame,
    k: int = PAGE_SIZE,
    paragraphs: int = LEAD_PARAGRAPHS,
    threshold: float = DEFAULT_DISTANCE_THRESHOLD,
    mode: str = COMPAT,
    analyzer: Analyzer | None = None,
) -> DataFrame:
    """Return the top ``k`` articles per query, dropping those whose title nearly duplicates a higher-ranked one.

    ``queries`` has a ``query`` column. The title and first ``paragraphs`` paragraphs of an article are searched.
    Titles with a distance below ``threshold`` are near-duplicates. ``mode`` is described in ``functions.relevance``.
    The default analyzer uses Spark's English stop words.

    Returns ``query, rank, docid, score, title``; a query without hits has no rows. Raises ``InvalidCorpusError`` if
    an article id is null or duplicated.
    """
    validate_mode(mode)
    search = Search.prepare(
        articles, queries, analyzer or Analyzer.english(), text=lead_text(paragraphs)
    )
    return search.top(mode, k, threshold)
