"""Relevance scoring formulas and the sort order of hits.

Term scores read these columns of a match: ``tf`` and ``dl`` of the article, ``df`` and ``occurrences`` of the
term, ``n_docs`` and ``total_terms`` of the corpus, and ``batch_uses``, the term's count in the whole query batch.

``compat``
    DPH with integer division: the average document length and ``n_docs / cf`` are truncated, and ``cf`` is
    ``occurrences`` times ``batch_uses``. A term whose ``cf`` exceeds ``n_docs`` scores negative infinity, which
    excludes every article containing it, and one query can affect another's scores.
``exact``
    DPH with floating-point division and actual collection frequencies. Queries are scored independently.
``bm25``
    Okapi BM25, the standard baseline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPAT, EXACT, BM25 = "compat", "exact", "bm25"
SCORING_MODES = (COMPAT, EXACT, BM25)

# Relative frequency used when tf equals dl, because DPH is undefined at 1.
MAX_RELATIVE_FREQUENCY = 0.99999
BM25_K1, BM25_B = 1.2, 0.75

# SQL for the average document length and the inverse collection frequency in each DPH mode.
_DPH_STATISTICS = {
    COMPAT: ("total_terms div n_docs", "n_docs div occurrences div batch_uses"),
    EXACT: ("total_terms / n_docs", "n_docs / occurrences"),
}


def dph_weight(avgdl: str, inverse_cf: str, tf: str = "tf", dl: str = "dl") -> Column:
    """Return the parameter-free DPH weight (Amati et al., TREC 2007); ``inverse_cf`` is ``n_docs / cf``."""
    freq_complement = f"(1 - if({tf} < {dl}, {tf} / {dl}, {MAX_RELATIVE_FREQUENCY}D))"
    info_content = _information_content_sql(avgdl, inverse_cf, tf, dl)
    return F.expr(
        f"{freq_complement} * {freq_complement} / ({tf} + 1) * ({tf} * {info_content} + log2(2 * pi() * {tf} * {freq_complement}) / 2)"
    )


def bm25(tf: str = "tf", dl: str = "dl") -> Column:
    """Return the BM25 weight, using the IDF variant that is always positive."""
    idf = "log1p((n_docs - df + 0.5D) / (df + 0.5D))"
    length_norm = f"1 - {BM25_B}D + {BM25_B}D * {dl} / (total_terms / n_docs)"
    return F.expr(
        f"{idf} * {tf} * ({BM25_K1}D + 1) / ({tf} + {BM25_K1}D * ({length_norm}))"
    )


def bo1_weight(feedback_count: str) -> Column:
    """Return the Bose-Einstein weight (Amati, 2003) of a term seen ``feedback_count`` times in feedback articles."""
    expected_tf = "(occurrences / n_docs)"
    return F.expr(
        f"{feedback_count} * log2((1 + {expected_tf}) / {expected_tf}) + log2(1 + {expected_tf})"
    )


def term_score(mode: str, tf: str = "tf", dl: str = "dl") -> Column:
    """Return the score of a term match under ``mode``, one of ``SCORING_MODES``."""
    validate_mode(mode)
    return bm25(tf, dl) if mode == BM25 else dph_weight(*_DPH_STATISTICS[mode], tf, dl)


def score_bound(mode: str) -> Column:
    """Return a non-negative upper bound on match scores within ``min_tf``, ``max_tf``, ``min_dl`` and ``max_dl``.

    BM25 peaks at ``max_tf`` and ``min_dl``. DPH is not monotonic in the term's relative frequency, so each of its
    factors is bounded separately.
    """
    validate_mode(mode)
    if mode == BM25:
        return bm25("max_tf", "min_dl")
    freq_complement = f"greatest(1 - min_tf / max_dl, 1 - {MAX_RELATIVE_FREQUENCY}D)"
    info_content = _information_content_sql(*_DPH_STATISTICS[mode], "max_tf", "min_dl")
    info_bound = f"greatest(max_tf / (max_tf + 1) * {info_content}, min_tf / (min_tf + 1) * {info_content})"
    correction = (
        f"greatest(log2(2 * pi() * max_tf * {freq_complement}), 0) / 2 / (min_tf + 1)"
    )
    return F.expr(
        f"{freq_complement} * {freq_complement} * greatest({info_bound} + {correction}, 0)"
    )


def validate_mode(mode: str) -> None:
    if mode not in SCORING_MODES:
        raise ValueError(
            f"unknown scoring mode {mode!r}; choose one of {', '.join(SCORING_MODES)}"
        )


def quantized_score_sql(score: str = "score") -> str:
    """Return SQL that quantises a score to units of 1e-9, so floating-point summation order does not affect ranking."""
    return f"rint(({score}) * 1e9D)"


def level(score: str = "score") -> Column:
    """Return ``quantized_score_sql`` as a Column."""
    return F.expr(quantized_score_sql(score))


def hit_sort_order() -> list[Column]:
    """Return the sort order of hits: score descending, with ties broken by ``docid`` as a string."""
    return [level().desc(), F.expr("docid")]


def hit_sort_key() -> Column:
    """Return a struct of negated quantised score and ``docid`` that sorts in hit order, for ``min`` and ``<``."""
    return F.expr(f"named_struct('level', -{quantized_score_sql()}, 'docid', docid)")


def _information_content_sql(avgdl: str, inverse_cf: str, tf: str, dl: str) -> str:
    # Spark's log2(0) is null, which a sum would ignore, so fall back to negative infinity.
    return f"coalesce(log2(double({tf}) * ({avgdl}) / {dl} * ({inverse_cf})), double('-inf'))"
