"""Phrase search over positional postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.relevance import EXACT, term_score
from broadsheet.operators.corpus import Corpus, QueryBatch
from broadsheet.operators.diversity import PAGE_SIZE, diverse_top_k
from broadsheet.operators.search import Search
from broadsheet.operators.skipping import BlockSkipper
from broadsheet.staging import checkpoint_and_measure

# Over-fetch candidates, since most articles that contain a phrase's terms do not contain them consecutively.
_CANDIDATES_PER_RESULT = 10


def analyze_phrases(queries: DataFrame, analyzer: Analyzer) -> QueryBatch:
    """Build a batch with one row per term occurrence in each distinct query; ``offset`` is its phrase position."""
    phrases = (
        queries.select("query").distinct().withColumn("terms", analyzer.terms("query"))
    )
    terms = phrases.selectExpr(
        "query", "posexplode_outer(terms) AS (offset, term)", "size(terms) AS n_terms"
    )
    return QueryBatch(
        checkpoint_and_measure(
            terms.where("term IS NOT NULL").selectExpr(
                "*", "1L AS qtf", "1L AS n_lines"
            )
        )
    )


def phrase_search(
    corpus: Corpus,
    phrases: QueryBatch,
    k: int = PAGE_SIZE,
    *,
    skip_blocks: bool | None = None
) -> DataFrame:
    """Return the top articles, under exact scoring, that contain a query's terms consecutively and in order.

    Each occurrence of a query term implies a start position for the phrase, and the phrase matches where all query
    offsets imply the same start. Returns ``query, rank, docid, score, title, n_occurrences``.

    With ``skip_blocks``, positions are compared only in articles that contain the phrase's rarest term or, if all its
    terms are common, in those that score high enough for the top k. Results are unaffected; see ``Search.skips``.
    """
    if "positions" not in corpus.postings.columns:
        raise ValueError("phrase search needs a corpus or index with positions")
    search = Search(corpus, phrases)
    if not search.skips(skip_blocks, all_terms=True):
        return search.top_by(_phrase_hits, k=k)
    skipper = BlockSkipper(
        corpus.postings,
        search.weights,
        EXACT,
        _phrase_hits,
        extents=corpus.extents,
        all_terms=True,
    )
    return diverse_top_k(
        skipper.leading(_CANDIDATES_PER_RESULT * max(k, 1)), corpus.titles, k
    )


def _phrase_hits(matches: DataFrame) -> DataFrame:
    scored = matches.withColumn("part", term_score(EXACT))
    term_positions = scored.selectExpr(
        "query", "docid", "n_terms", "part", "offset", "explode(positions) AS position"
    )
    phrase_starts = term_positions.groupBy(
        "query", "docid", "n_terms", F.expr("position - offset")
    )
    phrase_starts = phrase_starts.agg(
        F.expr("count(*) AS votes"), F.expr("sum(part) / n_terms AS score")
    )
    occurrences = phrase_starts.where("votes = n_terms AND score > 0").groupBy(
        "query", "docid"
    )
    return occurrences.agg(
        F.expr("max(score) AS score"), F.expr("count(*) AS n_occurrences")
    )
