"""Archive-wide detection of republished articles: near-duplicate pairs, story clusters and deduplication.

Two articles form a pair if the same author published them at most 24 hours apart with near-duplicate titles. Articles
without an author, title or date are never paired. Clustering and deduplication operate on cells (see ``repeats``), so
they never enumerate the pairs within a group of exact duplicates.
"""

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.text import DAY_MS
from broadsheet.functions.titles import (
    DEFAULT_DISTANCE_THRESHOLD,
    is_near_duplicate_sql,
)
from broadsheet.operators.graphs import connected_components
from broadsheet.operators.repeats import (
    find_similar_cell_pairs,
    expand_cell_pairs,
    assign_cells,
)
from broadsheet.operators.skew import lookup_join, with_row_number, spread
from broadsheet.staging import (
    SLICE_ROWS_CONF,
    Pinned,
    checkpoint_and_measure,
    get_int_conf,
    stage,
)

_SEGMENT_SIZE = 64


class StoryClusters:
    """The near-duplicate graph of ``articles``, computed once and shared by ``pairs``, ``clusters`` and ``verdicts``."""

    def __init__(
        self, articles: DataFrame, threshold: float = DEFAULT_DISTANCE_THRESHOLD
    ):
        self._ids = articles.selectExpr("id AS docid")
        self._threshold = threshold
        dated_articles = articles.selectExpr(
            "id", "author", "title", "published_date AS time"
        ).where("time != 0")
        self._items = stage(assign_cells(dated_articles, DAY_MS), "titles")
        self._near = find_similar_cell_pairs(self._items, DAY_MS, threshold)

    def pairs(self) -> DataFrame:
        """Return ``earlier_docid, later_docid, gap_ms, distance`` for every near-duplicate pair."""
        later_articles = spread(self._items.select("cell", "time", "id"), "id")
        pairs = lookup_join(
            later_articles, expand_cell_pairs(self._items, self._near), ["cell"]
        )
        return pairs.where(
            f"other < struct(time, id) AND time - other.time <= {DAY_MS}"
        ).selectExpr(
            "other.id AS earlier_docid",
            "id AS later_docid",
            "time - other.time AS gap_ms",
            "distance",
        )

    def clusters(self) -> DataFrame:
        """Return ``docid, story_id, story_size`` for every article. A story is a connected component of the pairs."""
        members = self._members.selectExpr("id AS docid", "story_id", "story_size")
        return self._ids.join(members, "docid", "left").selectExpr(
            "docid",
            "coalesce(story_id, docid) AS story_id",
            "coalesce(story_size, 1) AS story_size",
        )

    def verdicts(self) -> DataFrame:
        """Return ``docid, kept, suppressed_by``. In publication order, near-duplicates of kept articles are suppressed."""
        duplicate_pairs = self._rivals(self._members, self._kept())
        suppressors = duplicate_pairs.groupBy(F.col("id").alias("docid")).agg(
            F.min("rival").alias("first")
        )
        return self._ids.join(suppressors, "docid", "left").selectExpr(
            "docid", "first IS NULL AS kept", "first.id AS suppressed_by"
        )

    @cached_property
    def _links(self) -> Pinned:
        return checkpoint_and_measure(
            self._near.where("cell != other_cell").select("cell", "other_cell")
        )

    @cached_property
    def _members(self) -> DataFrame:
        """Articles that belong to a multi-article story, with ``story_id`` and ``story_size``."""
        components = connected_components(
            self._links.table.toDF("a", "b")
        ).table.withColumnRenamed("node", "cell")
        cells = self._items.groupBy("cell").agg(
            F.min("id").alias("least_id"), F.count("*").alias("copies")
        )
        cells = cells.join(components, "cell", "left").where(
            "component IS NOT NULL OR copies > 1"
        )
        cells = checkpoint_and_measure(
            cells.withColumn("component", F.coalesce("component", "cell"))
        ).table
        stories = cells.groupBy("component").agg(
            F.min("least_id").alias("story_id"), F.sum("copies").alias("story_size")
        )
        labelled_cells = lookup_join(
            cells, checkpoint_and_measure(stories), ["component"]
        ).select("cell", "story_id", "story_size")
        return lookup_join(
            self._items, checkpoint_and_measure(labelled_cells), ["cell"]
        ).drop("author", "period")

    def _kept(self) -> DataFrame:
        """Return ``time, id, cell`` for the story members that remain after deduplication.

        Deduplication is sequential within a story. A story too large for one task is split into chunks (``leg``) that
        are processed in order. Between chunks, a distributed anti-join removes every article suppressed by those kept,
        so large runs of duplicates never reach the sequential scan.
        """
        chunk_size = get_int_conf(self._items.sparkSession, SLICE_ROWS_CONF)
        members = checkpoint_and_measure(
            self._members, large=f"story_size > {chunk_size:d}"
        )
        kept_dfs = [self._walk(members.table.where(F.col("story_size") <= chunk_size))]
        if members.counts["large"]:
            large_stories = members.table.where(F.col("story_size") > chunk_size)
            numbered = with_row_number(
                large_stories, ["story_id"], [F.col("time"), F.col("id")], "place"
            )
            pending = checkpoint_and_measure(
                numbered.withColumn(
                    "leg", F.expr(f"(place - 1) div {chunk_size:d}")
                ).drop("place", "story_size")
            )
            while pending.rows:
                current_chunks = checkpoint_and_measure(
                    pending.table.groupBy("story_id").agg(F.min("leg").alias("leg"))
                )
                kept_dfs.append(
                    self._walk(
                        lookup_join(
                            pending.table,
                            current_chunks,
                            ["story_id", "leg"],
                            "left_semi",
                        )
                    )
                )
                remaining = lookup_join(
                    pending.table, current_chunks, ["story_id", "leg"], "left_anti"
                )
                pending = checkpoint_and_measure(
                    remaining.join(
                        self._rivals(remaining, kept_dfs[-1]).select("id"),
                        "id",
                        "left_anti",
                    )
                )
        return reduce(DataFrame.union, kept_dfs)

    def _walk(self, members: DataFrame) -> DataFrame:
        """Greedily deduplicate each story in linear time. The caller must bound the number of members per story.

        Members are processed in segments, each initialized with only the ``recent`` kept articles, newest first.
        """
        is_duplicate_sql = is_near_duplicate_sql(
            "member.title", "other.title", self._threshold
        )
        empty_array_sql = "slice(members, 1, 0)"
        segment_sql = f"""aggregate(
            slice(members, start + 1, {_SEGMENT_SIZE}),
            filter(state.recent, other -> members[start].time - other.time <= {DAY_MS}),
            (kept, member) -> if(exists(kept, other -> member.time - other.time <= {DAY_MS} AND {is_duplicate_sql}),
                                 kept, concat(array(member), kept)),
            kept -> struct(kept AS recent, array_append(state.done, filter(kept, k -> k >= members[start])) AS done))"""
        deduplicate_sql = f"""aggregate(
            sequence(0, size(members) - 1, {_SEGMENT_SIZE}),
            struct({empty_array_sql} AS recent, array({empty_array_sql}) AS done),
            (state, start) -> {segment_sql})"""
        sorted_members = F.expr(
            "sort_array(collect_list(struct(time, id, cell, title))) AS members"
        )
        stories = spread(members, "story_id").groupBy("story_id").agg(sorted_members)
        deduplicated = stories.selectExpr(f"flatten({deduplicate_sql}.done) AS kept")
        return checkpoint_and_measure(
            deduplicated.select(F.inline_outer("kept")).drop("title")
        ).table

    def _rivals(self, members: DataFrame, kept_articles: DataFrame) -> DataFrame:
        """Return ``id, rival``, pairing each member with every earlier kept article that it is a near-duplicate of.

        Join fan-out is low because each cell keeps at most one article and kept titles are dissimilar.
        """
        kept_by_cell = kept_articles.selectExpr(
            "cell AS other_cell", "struct(time, id) AS rival"
        )
        kept_in_similar_cells = self._links.table.join(
            kept_by_cell, "other_cell"
        ).select("cell", "rival")
        candidates_by_cell = kept_by_cell.toDF("cell", "rival").union(
            kept_in_similar_cells
        )
        pairs = lookup_join(
            members.select("cell", "time", "id"),
            checkpoint_and_measure(candidates_by_cell),
            ["cell"],
        )
        return pairs.where(
            f"rival < struct(time, id) AND time - rival.time <= {DAY_MS}"
        ).select("id", "rival")
