"""Rank hits and group them into per-query result lists."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.relevance import hit_sort_key, hit_sort_order
from broadsheet.operators.skew import top_n_per_group, lookup_join, with_row_number
from broadsheet.staging import Pinned, checkpoint_and_measure


@dataclass(frozen=True)
class LeadingHits:
    """An exact prefix of each query's ranked hits, held in ``scores``.

    ``cut_short`` holds the keys of the queries that may be truncated; all others are complete. Given a table of keys,
    ``deeper`` returns a longer prefix for those queries, and all their hits after a few calls.
    """

    scores: DataFrame
    cut_short: DataFrame | None
    deeper: Callable[[Pinned], "LeadingHits"]

    @classmethod
    def whole(
        cls, scores: DataFrame, score_fn: Callable[[Pinned], DataFrame] | None = None
    ) -> "LeadingHits":
        """Wrap a complete set of hits. The optional ``score_fn`` computes only the hits for a given table of keys."""
        return cls(
            scores,
            None,
            lambda keys: cls.whole(score_fn(keys) if score_fn else scores, score_fn),
        )

    def first(self, k: int, keys: Sequence[str] = ("query",)) -> DataFrame:
        """Return each query's top ``k`` hits with their ``rank``, fetching more where the prefix is too short."""
        ranked = rank_results(self.scores, None, k, keys)
        if self.cut_short is None:
            return ranked
        ranked = checkpoint_and_measure(ranked).table
        incomplete_keys = checkpoint_and_measure(
            self.cut_short.join(
                ranked.where(F.col("rank") == k), list(keys), "left_anti"
            )
        )
        if not incomplete_keys.rows:
            return ranked
        return lookup_join(ranked, incomplete_keys, keys, "left_anti").unionByName(
            self.deeper(incomplete_keys).first(k, keys)
        )

    def for_each(self, key_col: str, values: Sequence) -> "LeadingHits":
        """Replicate the hits for each value of a new key column.

        The hits are computed once, and each replica can be extended independently.
        """
        return self._copied(
            key_col, lambda df: df.withColumn(key_col, F.explode(F.lit(list(values))))
        )

    def _copied(
        self, key_col: str, replicate: Callable[[DataFrame], DataFrame]
    ) -> "LeadingHits":
        def fetch_more(replica_keys: Pinned) -> "LeadingHits":
            keys = replica_keys.table.drop(key_col).columns
            hits = self.deeper(replica_keys.select(*keys).distinct())
            return hits._copied(key_col, lambda df: lookup_join(df, replica_keys, keys))

        return LeadingHits(
            replicate(self.scores),
            None if self.cut_short is None else replicate(self.cut_short),
            fetch_more,
        )


def rank_results(
    scores: DataFrame,
    titles: DataFrame | None = None,
    k: int | None = None,
    keys: Sequence[str] = ("query",),
) -> DataFrame:
    """Add a 1-based ``rank`` per query in hit sort order, and ``title`` if ``titles`` is given.

    With ``k``, keep only each query's top ``k`` hits. Titles are joined last to keep rows narrow during the sort.
    """
    if k is None:
        ranked = with_row_number(scores, keys, hit_sort_order(), "rank")
        return (
            ranked
            if titles is None
            else ranked.join(titles, titles.drop("title").columns)
        )
    ranked = top_n_per_group(scores, keys, hit_sort_order(), k, "rank")
    return ranked if titles is None else with_titles(ranked, titles)


def with_titles(hits: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``title`` from ``titles``, using its other columns as the join key.

    If ``hits`` is small, it is broadcast to avoid shuffling ``titles``.
    """
    return titles.join(
        checkpoint_and_measure(hits).hinted, titles.drop("title").columns
    ).select(*hits.columns, "title")


def compute_result_depths(
    results: DataFrame, scores: DataFrame, keys: Sequence[str] = ("query",)
) -> DataFrame:
    """Return ``<keys>, rank, depth``, where ``depth`` is a top-k result's position among all hits of its query.

    This avoids sorting the hits. Each query's short result list is joined to its hits, and each hit is assigned to the
    first result that sorts at or after it. The cumulative count of assigned hits is the depth.
    """
    boundaries = checkpoint_and_measure(
        results.groupBy(*keys).agg(
            F.sort_array(F.collect_list(hit_sort_key())).alias("marks")
        )
    )
    hits = lookup_join(
        scores.select(*keys, hit_sort_key().alias("hit")), boundaries, keys
    ).where("hit <= element_at(marks, -1)")
    hit_counts = hits.groupBy(
        *keys, F.expr("size(filter(marks, mark -> mark < hit)) + 1 AS rank")
    ).count()
    return hit_counts.selectExpr(
        *keys,
        "rank",
        f"sum(count) OVER (PARTITION BY {', '.join(keys)} ORDER BY rank) AS depth",
    )


def with_articles(results: DataFrame, articles: DataFrame) -> DataFrame:
    """Add each result's row from ``articles`` as the struct column ``article``, without shuffling the archive."""
    article_structs = articles.select(
        F.col("id").alias("docid"), F.struct(*articles.columns).alias("article")
    )
    return article_structs.join(checkpoint_and_measure(results).hinted, "docid")


def nest_rankings(results: DataFrame, articles: DataFrame | None = None) -> DataFrame:
    """Group top-k results into one row per ``query``, with the other columns in a rank-ordered ``hits`` array.

    With ``articles``, each hit also includes the full ``article``.
    """
    if articles is not None:
        results = with_articles(results, articles)
    hit = F.struct(
        "rank", *(name for name in results.columns if name not in ("query", "rank"))
    )
    return results.groupBy("query").agg(F.sort_array(F.collect_list(hit)).alias("hits"))
