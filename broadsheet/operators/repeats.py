"""Find items with near-duplicate titles published by the same author within a time window.

Items have the columns ``id, author, title, time``. They are first grouped into cells by author, title and period. Each
cell is compared once regardless of its item count, and only with the same author's cells in the same and adjacent
periods. Large groups are split by title length and time into tiles that are prefiltered in separate tasks. Two tiles
are paired only if their length and time ranges allow a match, and only candidate pairs are emitted. No match is missed,
no pair is prefiltered twice, and pairs outside the time window are skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.text import period_index
from broadsheet.functions.titles import (
    DEFAULT_DISTANCE_THRESHOLD,
    find_candidate_matches,
    title_distance,
)
from broadsheet.operators.skew import lookup_join
from broadsheet.operators.tiles import sorted_tile_meetings
from broadsheet.staging import Pinned, checkpoint_and_measure

TILE_SIZE = 256


def assign_cells(items: DataFrame, span: int) -> DataFrame:
    """Add ``period`` (of length ``span``) and ``cell``, dropping items without an author, title or time."""
    valid_items = items.where("author != '' AND title != '' AND time IS NOT NULL")
    with_period = valid_items.withColumn("period", period_index("time", span))
    return with_period.selectExpr(
        "*",
        "left(sha2(to_json(array(author, title, string(period))), 256), 32) AS cell",
    )


def find_similar_cell_pairs(
    items: DataFrame,
    span: int,
    threshold: float = DEFAULT_DISTANCE_THRESHOLD,
    new: str | None = None,
) -> DataFrame:
    """Return ``cell, other_cell, distance`` for cells with similar titles and items at most ``span`` apart.

    The other cell is in the same or the previous period, and may be the cell itself. If ``new`` names a boolean column,
    only cells with flagged items are looked up, and the following period is searched as well.
    """
    time_in_period = F.pmod("time", F.lit(span))
    cells = items.groupBy("author", "period", "title", "cell").agg(
        F.min(time_in_period).alias("first"),
        F.max(time_in_period).alias("last"),
        F.max(new or F.lit(True)).alias("wanted"),
    )
    # Map each period offset to (own level, other level); a pair requires other level >= own level. Within a period,
    # two ``wanted`` cells are compared in one direction only, and the pair is mirrored afterwards.
    levels_by_offset = {
        -1: ("first", "last"),
        0: ("xxhash64(cell)", f"if(wanted, xxhash64(cell), {2**63 - 1})"),
    }
    levels_by_offset |= {1: ("-last", "-first")} if new else {}
    stack_args = [
        f"true, {offset}, {own_level}, false, {offset}, {other_level}"
        for offset, (own_level, other_level) in levels_by_offset.items()
    ]
    members = cells.selectExpr(
        "*",
        f"stack({2 * len(stack_args)}, {', '.join(stack_args)}) AS (own, offset, level)",
    ).selectExpr(
        "author",
        "period - if(own, 0, offset) AS period",
        "offset",
        "own",
        "struct(cell, title, level, offset, wanted) AS member",
    )
    tile_pairs = _find_candidate_tile_pairs(
        members.where("member.wanted OR NOT own"), threshold
    )
    candidate_indices = find_candidate_matches(
        "owns.title", "others.title", threshold, only=("owns.level", "others.level")
    )
    candidate_pairs = tile_pairs.withColumn("suspects", candidate_indices).selectExpr(
        """inline_outer(flatten(transform(suspects, (places, place) ->
               transform(places, other -> named_struct('a', owns[place], 'b', others[other])))))"""
    )
    similar_pairs = candidate_pairs.select(
        "*", title_distance("a.title", "b.title").alias("distance")
    ).where(f"distance < {threshold}")
    n_directions = "if(a.offset = 0 AND b.wanted AND a.level != b.level, 2, 1)"
    both_directions = "array(struct(a.cell AS cell, b.cell AS other_cell), struct(b.cell AS cell, a.cell AS other_cell))"
    return similar_pairs.selectExpr(
        f"inline(slice({both_directions}, 1, {n_directions}))", "distance"
    )


def expand_cell_pairs(
    other_items: DataFrame, cell_pairs: DataFrame, *fields: str
) -> Pinned:
    """Expand ``find_similar_cell_pairs`` output to ``cell, other, distance``, one row per item of the other cell.

    ``other`` is a struct of ``time, id`` and ``fields``, so it sorts in publication order.
    """
    items = other_items.select(
        F.col("cell").alias("other_cell"),
        F.struct("time", "id", *fields).alias("other"),
    )
    return checkpoint_and_measure(
        lookup_join(items, checkpoint_and_measure(cell_pairs), ["other_cell"]).drop(
            "other_cell"
        )
    )


def _find_candidate_tile_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the tile pairs whose min/max statistics allow a match.

    The other tile's highest level must be at least the own tile's lowest, and the relative gap between their title
    length ranges must be below ``threshold``.
    """
    length = F.length("member.title")
    level = F.col("member.level")
    tile_stats = F.struct(
        F.min(length).alias("shortest"),
        F.max(length).alias("longest"),
        F.min(level).alias("lowest"),
        F.max(level).alias("highest"),
    )
    length_gaps = (
        f"({a}.shortest - {b}.longest) / {a}.shortest"
        for a, b in [("owns", "others"), ("others", "owns")]
    )
    join_condition = (F.greatest(*map(F.expr, length_gaps)) < threshold) & F.expr(
        "others.highest >= owns.lowest"
    )
    sort_cols = [F.floor(F.log2(length)), level, F.col("member.cell")]
    return sorted_tile_meetings(
        members,
        ["author", "period", "offset"],
        TILE_SIZE,
        sort_cols,
        tile_stats,
        join_condition,
    )
