"""Fusion and comparison of rankings for the same queries."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.relevance import BM25, COMPAT, EXACT
from broadsheet.operators.diversity import diverse_top_k
from broadsheet.operators.ranking import rank_results
from broadsheet.operators.scoring import run_scores
from broadsheet.operators.search import Search
from broadsheet.operators.skipping import should_skip_blocks

# The damping constant of reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009).
RRF_RANK_OFFSET = 60


def fuse_rankings(
    search: Search, modes: tuple[str, ...] = (EXACT, BM25), depth: int = 100
) -> DataFrame:
    """Merge the top ``depth`` hits of each scoring mode into one page per query, using reciprocal rank fusion."""
    if should_skip_blocks(search.weights):
        rankings = reduce(
            DataFrame.union,
            (search.leading(mode, depth).first(depth) for mode in modes),
        )
    else:
        rankings = rank_results(
            run_scores(search.matches_by_article, modes),
            k=depth,
            keys=["mode", "query"],
        )
    fused = rankings.groupBy("query", "docid").agg(
        F.sum(1 / (RRF_RANK_OFFSET + F.col("rank"))).alias("score")
    )
    return diverse_top_k(fused, search.corpus.titles)


def compare_scoring_modes(search: Search) -> DataFrame:
    """Compare each query's page under integer and exact arithmetic. A mode's columns are null if it lacks the hit."""
    pivot_aggs = [
        F.max(F.when(F.col("mode") == mode, F.col(name))).alias(f"{prefix}_{name}")
        for prefix, mode in (("default", COMPAT), ("exact", EXACT))
        for name in ("rank", "score")
    ]
    return search.top_by_mode(COMPAT, EXACT).groupBy("query", "docid").agg(*pivot_aggs)


def diff_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``query, docid, old_rank, new_rank, movement`` for every hit in either ranking."""
    joined = old.selectExpr("query", "docid", "rank AS old_rank").join(
        new.selectExpr("query", "docid", "rank AS new_rank"), ["query", "docid"], "full"
    )
    return joined.selectExpr(
        "*",
        """CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down' ELSE 'same' END AS movement""",
    )
