"""Group postings with similar scores into blocks.

A posting's score depends only on term frequency and document length, so each term's postings are bucketed by those two
values on a log scale, with four buckets per doubling. A term has at most a few hundred blocks regardless of corpus
size, and their min/max statistics bound its scores for any scoring mode and any corpus statistics.
"""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_STATS_SCHEMA = "term string, block int, n_postings bigint, min_tf bigint, max_tf bigint, min_dl bigint, max_dl bigint"

_LENGTH_CLASSES = 256


def with_block_id(postings: DataFrame) -> DataFrame:
    """Add the ``block`` column if it is missing. Block ids are ordered by term frequency, then document length."""
    if "block" in postings.columns:
        return postings
    return postings.selectExpr(
        "*",
        f"int(4 * log2(tf + 0.5D)) * {_LENGTH_CLASSES} + int(4 * log2(dl + 0.5D)) AS block",
    )


def compute_block_stats(postings: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per block with ``group_cols``, the ``BLOCK_STATS_SCHEMA`` columns and ``total_tf``."""
    totals = F.count("*").alias("n_postings"), F.sum("tf").alias("total_tf")
    bounds = (
        F.expr(f"{agg}({name}) AS {agg}_{name}")
        for name in ("tf", "dl")
        for agg in ("min", "max")
    )
    return (
        with_block_id(postings)
        .groupBy(*group_cols, "term", "block")
        .agg(*totals, *bounds)
    )


def build_block_filter(term: str, blocks: Iterable[int]) -> Column:
    """Build a predicate that keeps the given blocks of ``term`` and all rows of other terms.

    The blocks are covered by a few range conditions so that Parquet can skip pages.
    """
    tf_groups = (
        list(group)
        for _, group in groupby(sorted(blocks), lambda block: block // _LENGTH_CLASSES)
    )
    ranges = " OR ".join(
        f"block BETWEEN {group[0]:d} AND {group[-1]:d}" for group in tf_groups
    )
    return (F.col("term") != term) | F.expr(ranges or "false")
