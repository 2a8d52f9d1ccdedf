"""Tiled cross join between the two sides of a block, with bounded array sizes regardless of block size.

Input rows have the ``block`` columns, a ``member`` of any type, and a boolean ``own`` that identifies the side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.skew import lookup_join, with_row_number, spread
from broadsheet.staging import checkpoint_and_measure


def sorted_tile_meetings(
    members: DataFrame,
    block: Sequence[str],
    size: int,
    order: Sequence[Column],
    summary: Column,
    may_meet: Column,
) -> DataFrame:
    """Return ``owns, others`` arrays of at most ``size`` members that cover each cross-side pair in a block once.

    Each side of an oversized block is sorted by ``order`` and split into tiles. The aggregate ``summary`` is computed
    per tile, and two tiles are paired only if ``may_meet`` holds for their summaries, named ``owns`` and ``others``.
    No members are shuffled for pruned tile pairs. Block keys must not be null.
    """
    oversized_blocks = checkpoint_and_measure(
        _find_oversized_blocks(members, block, size)
    )
    untiled = members.selectExpr(*block, "member", "own", "0L AS i", "0L AS j")
    if not oversized_blocks.rows:
        return _collect_tile_lists(untiled, block)

    side_keys = [*block, "own"]
    members_to_tile = lookup_join(
        members,
        oversized_blocks.where("own_tiles > 0 AND other_tiles > 0"),
        block,
        "left_semi",
    )
    tiled = with_row_number(members_to_tile, side_keys, order, "place").withColumn(
        "tile", F.expr(f"(place - 1) div {size:d}")
    )
    tile_summaries = checkpoint_and_measure(
        tiled.groupBy(*side_keys, "tile").agg(summary.alias("summary"))
    )
    own_tiles = spread(
        tile_summaries.table.where("own").selectExpr(
            *block, "tile AS i", "summary AS owns"
        ),
        *block,
        "i",
    )
    other_tiles = tile_summaries.where("NOT own").select(
        *block, F.col("tile").alias("j"), F.col("summary").alias("others")
    )
    tile_pairs = lookup_join(own_tiles, other_tiles, block).where(may_meet)
    assignments = checkpoint_and_measure(
        tile_pairs.selectExpr(
            *block, "i", "j", "stack(2, true, i, false, j) AS (own, tile)"
        )
    )
    replicated = lookup_join(
        spread(tiled, *side_keys, "tile"), assignments, [*side_keys, "tile"]
    )
    return _collect_tile_lists(
        lookup_join(untiled, oversized_blocks, block, "left_anti").unionByName(
            replicated.select(untiled.columns)
        ),
        block,
    )


def _find_oversized_blocks(
    members: DataFrame, block: Sequence[str], size: int
) -> DataFrame:
    tile_counts = members.groupBy(*block).agg(
        F.ceil(F.count_if("own") / size).alias("own_tiles"),
        F.ceil(F.count_if(~F.col("own")) / size).alias("other_tiles"),
    )
    return tile_counts.where("own_tiles > 1 OR other_tiles > 1")


def _collect_tile_lists(tiled_members: DataFrame, block: Sequence[str]) -> DataFrame:
    side_aggs = (
        "collect_list(member) FILTER (WHERE own) AS owns",
        "collect_list(member) FILTER (WHERE NOT own) AS others",
    )
    tile_lists = (
        spread(tiled_members, *block, "i", "j")
        .groupBy(*block, "i", "j")
        .agg(*map(F.expr, side_aggs))
    )
    return tile_lists.where("size(owns) > 0 AND size(others) > 0").select(
        "owns", "others"
    )
