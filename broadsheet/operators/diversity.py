"""Remove near-duplicate titles from rankings.

Deduplication is greedy: a query's hits are visited in rank order, and a hit is kept unless its title is a
near-duplicate of one already kept. A dropped hit does not suppress later hits. This is sequential within a query, so it
runs as a fold over an array of bounded length, with all queries processed in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.relevance import quantized_score_sql
from broadsheet.functions.titles import (
    DEFAULT_DISTANCE_THRESHOLD,
    Threshold,
    distance_sql,
    find_earlier_candidates,
    is_near_duplicate_sql,
    find_candidate_matches,
    title_distance,
)
from broadsheet.operators.ranking import (
    LeadingHits,
    compute_result_depths,
    rank_results,
    with_titles,
)
from broadsheet.operators.skew import lookup_join, spread, get_parallelism
from broadsheet.staging import Pinned, checkpoint_and_measure

PAGE_SIZE = 10
DEPTH = 100

_MAX_WINDOW_SIZE = 400
# One task merges a query's windows from all partitions; the default window size limits that to about this many rows.
_MERGED_ROWS = 1_000_000


def diverse_top_k(
    scores: DataFrame | LeadingHits,
    titles: DataFrame,
    k: int = PAGE_SIZE,
    threshold: Threshold = DEFAULT_DISTANCE_THRESHOLD,
    keys: Sequence[str] = ("query",),
    *,
    window: int | None = None,
    scores_of: Callable[[Pinned], DataFrame] | None = None,
    original_rank: bool = False,
) -> DataFrame:
    """Return each query's top ``k`` deduplicated hits, from any number of hits: ``<keys>, rank, docid, score, title``.

    Extra columns of ``scores`` are passed through, and ``original_rank`` adds each result's rank before deduplication.
    ``threshold`` may be an expression over ``keys``.

    Each pass folds only the top ``window`` remaining hits of a query. If that yields fewer than ``k`` results, a
    distributed filter removes the near-duplicates of the kept hits, and the next pass continues with the best remaining
    hit. That hit is always kept, so there are at most ``k`` passes, even when millions of hits share a title.
    The result does not depend on ``window``. Later passes rescan all of ``scores``, unless ``scores_of`` is given to
    compute only the scores for a table of keys. With ``LeadingHits``, each pass fetches more hits for the unfinished
    queries, which may take a few extra passes.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    top_hits = (
        scores
        if isinstance(scores, LeadingHits)
        else LeadingHits.whole(scores, scores_of)
    )
    scores, keys = top_hits.scores, list(keys)
    columns = [
        "docid",
        "score",
        "title",
        *(name for name in scores.columns if name not in (*keys, "docid", "score")),
    ]
    window = max(
        window
        or max(min(_MERGED_ROWS // get_parallelism(scores), _MAX_WINDOW_SIZE), 4 * k),
        k,
    )

    def deduplicate_hits(
        hit_lists: DataFrame, truncated_queries: DataFrame | None
    ) -> Pinned:
        if truncated_queries is not None:
            hit_lists = hit_lists.join(
                truncated_queries.selectExpr(*keys, "true AS cut"), keys, "full"
            )
            hit_lists = hit_lists.selectExpr(
                *keys, "coalesce(hits, array()) AS hits", "coalesce(cut, more) AS more"
            )
        # Find duplicate candidates for a prefix only; the few folds that go past it compare with kept titles directly.
        with_candidates = hit_lists.withColumn(
            "suspects",
            find_earlier_candidates(
                f"slice(hits.title, 1, {k + k // 2 + 3})", threshold
            ),
        )
        deduplicated = with_candidates.selectExpr(
            *keys,
            "more",
            f"transform({_kept_positions_sql(threshold, k)}, i -> hits[i]) AS kept",
        )
        return checkpoint_and_measure(
            deduplicated.selectExpr(
                *keys, "kept", f"more AND size(kept) < {k:d} AS open"
            ),
            open="open",
        )

    def get_completed_results(state: Pinned) -> DataFrame:
        hits = state.table.where("NOT open").selectExpr(
            *keys, "posexplode(kept) AS (place, hit)"
        )
        rank_exprs = ["bigint(hit.rank) AS original_rank"] if original_rank else []
        return hits.selectExpr(
            *keys,
            "place + 1 AS rank",
            *(f"hit.{name}" for name in columns),
            *rank_exprs,
        )

    initial_hits = _collect_hit_lists(
        rank_results(scores, titles, window, keys), keys, columns
    )
    state = deduplicate_hits(
        initial_hits.selectExpr("*", f"size(hits) = {window:d} AS more"),
        top_hits.cut_short,
    )
    results = get_completed_results(state)
    while state.counts["open"]:
        unfinished = (
            state.where("open")
            if state.is_small
            else checkpoint_and_measure(state.table.where("open"))
        )
        top_hits = top_hits.deeper(unfinished.select(*keys))
        eligible_hits = _filter_eligible_hits(
            top_hits.scores, titles, unfinished, keys, threshold
        )
        next_hits = _collect_hit_lists(
            rank_results(eligible_hits, None, window, keys), keys, columns
        )
        state = deduplicate_hits(
            _build_next_hit_lists(unfinished.table, next_hits, keys, window),
            top_hits.cut_short,
        )
        completed = get_completed_results(state)
        if original_rank:
            completed = completed.drop("original_rank").join(
                compute_result_depths(completed, top_hits.scores, keys), [*keys, "rank"]
            )
        results = results.union(completed)
    return results


def suppress_near_duplicates(
    results: DataFrame,
    threshold: float = DEFAULT_DISTANCE_THRESHOLD,
    depth: int = DEPTH,
) -> DataFrame:
    """Apply greedy deduplication to ranks 1 to ``depth`` and flag each hit as kept or suppressed.

    Returns ``query, original_rank, docid, kept, new_rank, suppressed_by``; ``suppressed_by`` is the best-ranked kept
    hit with a near-duplicate title.
    """
    with_candidates = _with_duplicate_candidates(results, threshold, depth)
    with_kept_positions = with_candidates.selectExpr(
        "*", f"{_kept_positions_sql(threshold, depth)} AS places"
    )
    is_duplicate = is_near_duplicate_sql("hit.title", "hits[other].title", threshold)
    return with_kept_positions.selectExpr(
        "query",
        f"""inline_outer(transform(hits, (hit, place) -> named_struct(
            'original_rank', int(hit.rank),
            'docid', hit.docid,
            'kept', array_contains(places, place),
            'new_rank', nullif(int(array_position(places, place)), 0),
            'suppressed_by', get(hits, get(filter(array_intersect(suspects[place], places), other -> {is_duplicate}), 0)).docid
        )))""",
    )


def similar_title_pairs(
    results: DataFrame,
    threshold: float = DEFAULT_DISTANCE_THRESHOLD,
    depth: int = DEPTH,
) -> DataFrame:
    """Find the pairs of near-duplicate titles within ranks 1 to ``depth`` of each query.

    Returns ``query, higher_rank, lower_rank, higher_docid, lower_docid, distance``.
    """
    candidate_pairs = _with_duplicate_candidates(results, threshold, depth).selectExpr(
        "query",
        """inline_outer(flatten(transform(suspects, (others, place) ->
               transform(others, other -> named_struct('higher', hits[other], 'lower', hits[place])))))""",
    )
    pair_distances = candidate_pairs.select(
        "query",
        F.col("higher.rank").cast("int").alias("higher_rank"),
        F.col("lower.rank").cast("int").alias("lower_rank"),
        F.col("higher.docid").alias("higher_docid"),
        F.col("lower.docid").alias("lower_docid"),
        title_distance("higher.title", "lower.title").alias("distance"),
    )
    return pair_distances.where(F.col("distance") < threshold)


def rerank_for_variety(
    results: DataFrame,
    k: int = PAGE_SIZE,
    diversity_weight: float = 0.3,
    depth: int = 50,
) -> DataFrame:
    """Select ``k`` hits from ranks 1 to ``depth`` by maximal marginal relevance (Carbonell and Goldstein, 1998).

    A candidate's gain combines its score, normalised by the top hit's, with its distance from the closest title already
    selected, the latter weighted by ``diversity_weight``. Returns ``query, rank, docid, original_rank, gain``.
    """
    hit_lists = _collect_top_hits(results, depth, "docid", "score", "title")
    gain = f"double({1 - diversity_weight}) * item.hit.score / hits[0].score + double({diversity_weight}) * item.distance"
    # Remaining candidates stay sorted by gain and then by rank, so the next one to select is always first.
    add_gain = f"item -> struct(-{quantized_score_sql(gain)} AS level, item.hit AS hit, {gain} AS gain, item.distance AS distance)"
    candidates = f"sort_array(transform(transform(hits, hit -> struct(hit AS hit, 1D AS distance)), {add_gain}))"
    min_distance = f"least(other.distance, {distance_sql('other.hit.title', 'state.waiting[0].hit.title')})"
    remaining = f"transform(slice(state.waiting, 2, {depth:d}), other -> struct(other.hit AS hit, {min_distance} AS distance))"
    selected = f"""aggregate(
        slice(hits, 1, {k:d}),
        struct(slice({candidates}, 1, 0) AS picked, {candidates} AS waiting),
        (state, turn) -> struct(concat(state.picked, slice(state.waiting, 1, 1)) AS picked,
                                sort_array(transform({remaining}, {add_gain})) AS waiting)
    ).picked"""
    return hit_lists.selectExpr(
        "query", f"posexplode_outer({selected}) AS (place, pick)"
    ).selectExpr(
        "query",
        "place + 1 AS rank",
        "pick.hit.docid",
        "int(pick.hit.rank) AS original_rank",
        "pick.gain",
    )


def _collect_hit_lists(
    ranked_hits: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Collect each query's rows into a ``hits`` array in rank order. The caller must bound the rows per query."""
    return ranked_hits.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("rank", *columns))).alias("hits")
    )


def _build_next_hit_lists(
    unfinished: DataFrame, next_hits: DataFrame, keys: list[str], window: int
) -> DataFrame:
    """Build the input for the next pass: each query's kept hits, followed by its ``next_hits``, if any."""
    return unfinished.join(next_hits, keys, "left").selectExpr(
        *keys,
        "concat(kept, coalesce(hits, array())) AS hits",
        f"size(hits) <=> {window:d} AS more",
    )


def _collect_top_hits(results: DataFrame, depth: int, *columns: str) -> DataFrame:
    return spread(
        _collect_hit_lists(
            results.where(f"rank <= {depth:d}"), ["query"], list(columns)
        )
    )


def _with_duplicate_candidates(
    results: DataFrame, threshold: float, depth: int
) -> DataFrame:
    hit_lists = _collect_top_hits(results, depth, "docid", "title")
    return hit_lists.withColumn(
        "suspects", find_earlier_candidates("hits.title", threshold)
    )


def _kept_positions_sql(threshold: Threshold, limit: int) -> str:
    """Build SQL for the indices of the first ``limit`` kept hits, given ``suspects`` for a prefix of ``hits``."""
    candidates = "coalesce(array_intersect(get(suspects, place), so_far), so_far)"
    is_duplicate = f"exists({candidates}, other -> {is_near_duplicate_sql('hits[place].title', 'hits[other].title', threshold)})"
    return f"""aggregate(
        transform(hits, (hit, place) -> place),
        cast(array() AS array<int>),
        (so_far, place) -> if(size(so_far) >= {limit:d} OR {is_duplicate}, so_far, concat(so_far, array(place))))"""


def _filter_eligible_hits(
    scores: DataFrame,
    titles: DataFrame,
    unfinished: Pinned,
    keys: list[str],
    threshold: Threshold,
) -> DataFrame:
    """Return the hits of unfinished queries, with titles, excluding kept hits and their near-duplicates."""
    kept_hits = unfinished.select(
        *keys, F.expr("kept.docid AS kept_ids"), F.expr("kept.title AS kept_titles")
    )
    remaining = (
        lookup_join(scores, kept_hits, keys)
        .where("NOT array_contains(kept_ids, docid)")
        .select(*scores.columns)
    )
    remaining = lookup_join(with_titles(remaining, titles), kept_hits, keys)
    # Exact duplicates of a kept title, usually most of the remaining rows, can be dropped without candidate matching.
    is_exact_duplicate = f"array_contains(kept_titles, title) <=> true AND {is_near_duplicate_sql('title', 'title', threshold)}"
    remaining = remaining.where(f"NOT ({is_exact_duplicate})")
    with_candidates = remaining.withColumn(
        "suspects", find_candidate_matches("array(title)", "kept_titles", threshold)
    )
    is_duplicate = f"exists(suspects[0], other -> {is_near_duplicate_sql('title', 'kept_titles[other]', threshold)})"
    return with_candidates.where(f"NOT {is_duplicate}").select(*scores.columns, "title")
