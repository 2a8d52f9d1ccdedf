"""Top-k retrieval that skips postings which cannot contribute to a query's top hits.

Implements MaxScore (Turtle and Flood, 1995) over impact-ordered blocks (Anh and Moffat, 2006) as batch-wide joins:

1. Estimate a score threshold (``floor``) per query from block statistics, so that about k articles should exceed it.
2. Split the threshold across the query's terms. An article above the threshold must exceed some term's share, so only
   blocks whose upper bound exceeds that share can produce candidates. These are the seed blocks.
3. Look up the candidates' remaining terms, skipping blocks that stay below the threshold even when all other terms
   contribute their maximum score.

Hits above the threshold are complete and exact for any threshold. Overestimating it only costs another pass.

For conjunctive queries, the articles containing the rarest term already form the full candidate set. If that set is
small enough, the query needs no threshold and its common terms are looked up only for those articles.

The number of matches grows with request log size times archive size, so large batches never shuffle them. Postings are
grouped by article once and the queries are broadcast in chunks. Thresholds are raised using scores from a sample of
articles. All articles are then searched, and only the few hits above the threshold are shuffled.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.relevance import BM25, level, score_bound, term_score
from broadsheet.operators.blocks import (
    compute_block_stats,
    build_block_filter,
    with_block_id,
)
from broadsheet.operators.ranking import LeadingHits, rank_results
from broadsheet.operators.scoring import query_matches_by_article
from broadsheet.operators.skew import (
    lookup_join,
    filter_lookup_by_keys,
    split_for_broadcast,
    bloom_filter_join,
    spread,
    get_parallelism,
)
from broadsheet.staging import (
    Pinned,
    held_in_place,
    checkpoint_and_measure,
    get_int_conf,
    stage,
)

# Session config key and default for the match count above which a batch benefits from block skipping.
SKIPPING_MATCHES_CONF = ("spark.broadsheet.skippingMatches", 10_000_000)

_TERM_STATS_COLUMNS = ("df", "occurrences", "n_docs", "total_terms", "batch_uses")
_DEPTH_GROWTH_FACTOR = 10
# Keep a threshold just below the score it is derived from, so that the many articles tied at that score exceed it.
_THRESHOLD_SAFETY_FACTOR = 0.9999
# Approximate cost of generating a candidate and looking up each of its terms, in exhaustively scored matches.
_CANDIDATE_COST = "(1 + size(terms))"
_MAX_FILTERED_TERMS = 8
_MATCHES_PER_TASK = 1_000_000
# Conjunctive queries yield few hits to rank, so exhaustive scoring can handle this many times more matches.
_ALL_TERMS_HEADROOM = 4
# A batch with more query terms than this takes the large-batch path in every pass, even if it could be broadcast.
_LARGE_BATCH_TERMS = 10_000
# Approximate number of rows that a query in a large batch may shuffle per requested hit.
_SHUFFLED_PER_HIT = 4
# Growth factor between successive article samples.
_SAMPLE_STEP = 16


def should_skip_blocks(weights: Pinned, all_terms: bool = False) -> bool:
    """Return whether scoring all of a batch's ``matches`` would cost more than planning which blocks to skip."""
    headroom = _ALL_TERMS_HEADROOM if all_terms else 1
    return weights.counts["matches"] > headroom * get_int_conf(
        weights.table.sparkSession, SKIPPING_MATCHES_CONF
    )


class BlockSkipper:
    """Finds the top hits for ``weights``, a batch's query terms with their statistics.

    ``keys`` identify a ranking: ``query``, the ``scope`` of the postings, and any other column the statistics vary by.
    ``score`` converts matches to hits under ``mode``. ``extents`` are the block statistics stored with the postings, if
    any; they may also cover deleted postings. Set ``all_terms`` only if ``score`` drops every article that lacks one of
    its query's terms. All columns of ``postings`` are carried with the candidates, so pass only those ``score`` reads.
    """

    def __init__(
        self,
        postings: DataFrame,
        weights: Pinned,
        mode: str,
        score: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = ("query",),
        scope: Sequence[str] = (),
        extents: DataFrame | None = None,
        all_terms: bool = False,
    ):
        self._postings = postings
        self._weights = weights
        self._score = score
        self._keys = list(keys)
        self._scope = list(scope)
        self._all_terms = all_terms
        self._term = [*(name for name in keys if name != "query"), "term"]
        self._weight = "qtf" if mode == BM25 else "qtf / n_terms"

        term_stats = checkpoint_and_measure(
            weights.table.select(*self._term, *_TERM_STATS_COLUMNS).distinct()
        )
        blocks = bloom_filter_join(
            compute_block_stats(postings, *scope) if extents is None else extents,
            term_stats,
            [*scope, "term"],
        )
        midpoint_score = term_score(
            mode, "((min_tf + max_tf) / 2)", "((min_dl + max_dl) / 2)"
        )
        score_cols = score_bound(mode).alias("high"), F.greatest(
            midpoint_score * _THRESHOLD_SAFETY_FACTOR, F.lit(0.0)
        ).alias("typical")
        self._bounds = checkpoint_and_measure(
            blocks.select(*self._term, "n_docs", "block", "n_postings", *score_cols)
        )
        self._ladders = checkpoint_and_measure(_ladders(self._bounds.table, self._term))

    def leading(self, depth: int, rankings: Pinned | None = None) -> LeadingHits:
        """Return roughly the top ``depth`` hits or more for the given ``rankings``, or for all rankings by default."""
        plan = self._plan(
            (
                self._weights
                if rankings is None
                else filter_lookup_by_keys(self._weights, rankings, self._keys)
            ),
            depth,
        )
        fetch_more = partial(self.leading, depth * _DEPTH_GROWTH_FACTOR)
        if self._weights.rows > _LARGE_BATCH_TERMS or not plan.is_small:
            return LeadingHits(
                *self._large_batch_hits(plan, _SHUFFLED_PER_HIT * depth), fetch_more
            )
        if not plan.counts["skipping"]:
            return LeadingHits(self._all_hits(plan), None, fetch_more)
        thresholds = self._floors(plan)
        hits = self._above(self._score(self._candidate_matches(plan)), thresholds)
        if plan.counts["skipping"] < plan.rows:
            hits = hits.unionByName(self._all_hits(plan.where("NOT skipping")))
        return LeadingHits(hits, thresholds.table.select(*self._keys), fetch_more)

    def _plan(self, weights: Pinned, depth: int) -> Pinned:
        """Add each query's threshold (``floor``) and each term's block cutoffs (``seed_above``, ``read_above``).

        The threshold is split so that all terms produce equally many candidates, at the quantile level (``rung``) where
        their upper bounds sum to it, interpolating between levels. ``skipping`` is false if a query's candidates would
        cost more than scoring all its matches. The ``by_rarest`` strategy never needs another pass, so it may produce
        as many candidates as the next pass would. ``n_scored`` estimates how many articles the query will score.
        """
        term_quantiles = lookup_join(
            weights.table, self._ladders, self._term
        ).withColumn("weight", F.expr(self._weight))
        term_struct = F.struct(
            *(name for name in term_quantiles.columns if name not in self._keys)
        )
        queries = (
            spread(term_quantiles, *self._keys)
            .groupBy(*self._keys)
            .agg(F.collect_list(term_struct).alias("terms"))
        )
        if self._all_terms:
            queries = queries.where(
                "aggregate(terms, 0L, (known, t) -> known + t.qtf) = terms[0].n_terms"
            )
        for name, expression in {
            "floor": _score_threshold_sql(depth),
            "totals": """aggregate(terms, transform(terms[0].highs, high -> 0D),
                (sums, t) -> zip_with(sums, t.highs, (total, high) -> total + t.weight * high))""",
            "rung": "size(filter(totals, total -> total <= floor)) - 1",
            "beyond": "coalesce((floor - totals[rung]) / (get(totals, rung + 1) - totals[rung]), 0)",
            "candidates": "aggregate(terms, 0D, (total, t) -> total + least(t.df, t.n_docs / pow(2, rung + beyond)))",
            "matches": "aggregate(terms, 0D, (total, t) -> total + t.df)",
            "by_rarest": f"""{self._all_terms} AND array_min(terms.df) < {_DEPTH_GROWTH_FACTOR} * candidates
                AND {_CANDIDATE_COST} * array_min(terms.df) < matches""",
            "by_floor": f"{_CANDIDATE_COST} * candidates < matches AND NOT by_rarest",
        }.items():
            queries = queries.withColumn(name, F.expr(expression))
        read_cutoff = (
            "(floor - (array_max(totals) - t.weight * array_max(t.highs))) / t.weight"
        )
        term_share = "t.highs[rung] + beyond * coalesce(get(t.highs, rung + 1) - t.highs[rung], 0)"
        rarest_term_cutoff = "if(place + 1 = array_position(terms.df, array_min(terms.df)), -1, double('inf'))"
        plan = queries.selectExpr(
            "*", "posexplode_outer(terms) AS (place, t)"
        ).selectExpr(
            *(
                name if name in self._keys else f"t.{name}"
                for name in weights.table.columns
            ),
            "by_floor OR by_rarest AS skipping",
            "place = 0 AS is_first",
            f"if(by_floor, {read_cutoff}, -1) AS read_above",
            f"if(by_rarest, {rarest_term_cutoff}, greatest({term_share}, {read_cutoff})) AS seed_above",
            "if(by_floor, floor, 0) AS floor",
            "matches AS n_matches",
            "if(by_rarest, array_min(terms.df), if(by_floor, candidates, matches)) AS n_scored",
        )
        return checkpoint_and_measure(plan, skipping="skipping")

    def _floors(self, plan: Pinned) -> Pinned:
        return plan.where("is_first AND floor > 0").select(*self._keys, "floor")

    def _above(self, scores: DataFrame, thresholds: Pinned) -> DataFrame:
        # A missed or partially matched article may round up to one score level above the threshold, but no higher.
        is_exact = F.isnull("floor") | (level() > level("floor") + 1)
        return (
            lookup_join(scores, thresholds, self._keys, "left")
            .where(is_exact)
            .drop("floor")
        )

    def _large_batch_hits(
        self, plan: Pinned, shuffle_budget: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the top hits and the rankings that may have more. Shuffles about ``shuffle_budget`` rows per ranking."""
        is_light = F.col("n_matches") <= float(shuffle_budget)
        term_keys = [*self._scope, "term"]
        heavy_plan = plan.table.where(~is_light).withColumn(
            "_query", self._number("query")
        )
        heavy_plan = checkpoint_and_measure(
            heavy_plan, rankings="is_first", scored="n_scored * int(is_first)"
        )
        if not heavy_plan.rows:
            return self._all_hits(plan), None
        seeds = self._seeds(heavy_plan.where("skipping"))
        seeds = checkpoint_and_measure(
            seeds.select(
                self._number("term", "block").alias("_block"),
                self._number("query").alias("_query"),
            )
        )
        terms = checkpoint_and_measure(
            heavy_plan.table.groupBy(*term_keys).agg(F.max("df").alias("df")),
            postings="df",
        )
        postings = with_block_id(
            bloom_filter_join(
                self._postings, terms.select(*term_keys), term_keys, "left_semi"
            )
        )

        n_scored = heavy_plan.counts["scored"]
        article_keys = [*self._scope, "docid"]
        n_partitions = max(
            get_parallelism(postings),
            max(n_scored, terms.counts["postings"]) // _MATCHES_PER_TASK,
        )
        postings_agg = F.collect_list(
            F.struct(*postings.drop(*article_keys).columns)
        ).alias("postings")
        n_samples = math.ceil(
            math.log(
                max(n_scored / heavy_plan.counts["rankings"] / shuffle_budget, 1),
                _SAMPLE_STEP,
            )
        )
        hits, truncated_rankings = [], []
        with held_in_place(
            postings.repartition(n_partitions, *article_keys)
            .groupBy(*article_keys)
            .agg(postings_agg)
        ) as articles:
            for chunk, chunk_seeds in split_for_broadcast("_query", heavy_plan, seeds):
                thresholds = self._floors(chunk)
                for step in range(n_samples, 0, -1):
                    sample = articles.where(
                        F.xxhash64("docid") % _SAMPLE_STEP**step == 0
                    )
                    thresholds = self._raised(
                        thresholds,
                        self._scores_in_place(sample, chunk, chunk_seeds),
                        shuffle_budget,
                    )
                hits.append(
                    stage(
                        self._above(
                            self._scores_in_place(articles, chunk, chunk_seeds),
                            thresholds,
                        ),
                        "scores",
                    )
                )
                truncated_rankings.append(thresholds.table.select(*self._keys))
        if heavy_plan.rows < plan.rows:
            hits.append(
                self._all_hits(
                    checkpoint_and_measure(
                        plan.table.where(is_light).select(self._weights.table.columns)
                    )
                )
            )
        return reduce(DataFrame.unionByName, hits), reduce(
            DataFrame.union, truncated_rankings
        )

    def _scores_in_place(
        self, articles: DataFrame, plan: Pinned, seeds: Pinned
    ) -> DataFrame:
        """Score ``articles`` from their ``postings`` arrays. Needs no shuffle if ``plan`` and ``seeds`` are small."""
        article_keys = [*self._scope, "docid"]
        term_keys = [*self._scope, "term"]
        postings = articles.select(*article_keys, F.inline("postings"))
        seed_postings = lookup_join(
            postings.withColumn("_block", self._number("term", "block")),
            seeds,
            ["_block"],
        )
        candidates = (
            seed_postings.select(*article_keys, "_query")
            .distinct()
            .join(articles.hint("merge"), article_keys)
        )
        candidate_postings = candidates.select(
            *article_keys, "_query", F.inline("postings")
        )
        matches = lookup_join(
            candidate_postings, plan.where("skipping"), ["_query", *term_keys]
        )
        return self._score(matches).unionByName(
            self._score(lookup_join(postings, plan.where("NOT skipping"), term_keys))
        )

    def _raised(
        self, thresholds: Pinned, sample_scores: DataFrame, shuffle_budget: int
    ) -> Pinned:
        """Raise thresholds so that about ``shuffle_budget`` hits exceed them in a sample ``_SAMPLE_STEP`` times larger."""
        cutoff_rank = math.ceil(shuffle_budget / _SAMPLE_STEP)
        cutoff_hits = rank_results(
            self._above(sample_scores, thresholds), None, cutoff_rank, self._keys
        ).where(F.col("rank") == cutoff_rank)
        combined = thresholds.table.union(
            cutoff_hits.select(*self._keys, F.col("score") * _THRESHOLD_SAFETY_FACTOR)
        )
        return checkpoint_and_measure(
            combined.groupBy(*self._keys).agg(F.max("floor").alias("floor"))
        )

    def _number(self, *columns: str) -> Column:
        """Hash a block or query to a compact surrogate key. Collisions only produce extra candidates."""
        return F.xxhash64(*self._scope, *columns)

    def _seeds(self, skipping: Pinned) -> DataFrame:
        """Return the blocks that generate candidates for each query."""
        blocks = lookup_join(
            skipping.table,
            self._bounds.select(*self._term, "block", "high"),
            self._term,
        )
        return (
            blocks.where("high > seed_above")
            .select(*self._scope, "term", "block", "query")
            .distinct()
        )

    def _all_hits(self, weights: Pinned) -> DataFrame:
        query_keys = [*self._scope, "query"]
        term_keys = [*self._scope, "term"]
        if weights.is_small or set(self._keys) <= set(query_keys):
            return self._score(
                query_matches_by_article(self._postings, weights, self._scope)
            )
        # If a query fits in one task, shuffle its postings once and score all of its rankings in that task.
        fits_one_task = (
            F.sum("df").over(Window.partitionBy(*query_keys)) <= _MATCHES_PER_TASK
        )
        flagged_weights = checkpoint_and_measure(
            weights.table.select(
                *self._weights.table.columns, fits_one_task.alias("fits")
            ),
            matches="df * int(fits)",
        )
        n_partitions = max(
            get_parallelism(flagged_weights.table),
            flagged_weights.counts["matches"] // _MATCHES_PER_TASK,
        )
        light_weights = flagged_weights.table.where("fits").drop("fits")
        rankings_agg = F.collect_list(
            F.struct(*light_weights.drop(*query_keys).columns)
        ).alias("rankings")
        rankings = (
            light_weights.repartition(n_partitions, *query_keys)
            .groupBy(*query_keys)
            .agg(rankings_agg)
        )
        matches = bloom_filter_join(
            self._postings,
            checkpoint_and_measure(
                light_weights.select(*query_keys, "term").distinct()
            ),
            term_keys,
        )
        joined = (
            matches.withColumnRenamed("term", "held")
            .repartition(n_partitions, *query_keys)
            .join(rankings.hint("merge"), query_keys)
        )
        hits = self._score(
            joined.selectExpr("*", "inline(rankings)")
            .where("term = held")
            .drop("rankings", "held")
        )
        heavy_weights = checkpoint_and_measure(
            flagged_weights.table.where("NOT fits").drop("fits")
        )
        if not heavy_weights.rows:
            return hits
        return hits.unionByName(
            self._score(
                query_matches_by_article(self._postings, heavy_weights, self._scope)
            )
        )

    def _candidate_matches(self, plan: Pinned) -> DataFrame:
        block_keys = [*self._scope, "term", "block"]
        query_keys = [*self._scope, "query"]
        skipping_plan = plan.where("skipping")
        min_cutoffs = skipping_plan.table.groupBy(*self._term).agg(
            F.min("read_above").alias("read_above")
        )
        grouped_bounds = lookup_join(min_cutoffs, self._bounds, self._term).groupBy(
            *block_keys
        )
        blocks = checkpoint_and_measure(
            grouped_bounds.agg(
                F.expr("any(high > read_above) AS needed"),
                F.max("n_postings").alias("n_postings"),
            )
        )
        postings = self._scanned(blocks.table)

        candidates = (
            bloom_filter_join(
                postings, checkpoint_and_measure(self._seeds(skipping_plan)), block_keys
            )
            .select(*query_keys, "docid")
            .distinct()
        )
        # Pruning blocks is only an optimization, so it is not worth shuffling all postings.
        if blocks.is_small:
            postings = lookup_join(
                postings,
                blocks.where("needed").select(*block_keys),
                block_keys,
                "left_semi",
            )

        # Rankings of one query that differ only in their statistics share candidates and lookups.
        lookups = checkpoint_and_measure(
            lookup_join(
                candidates,
                skipping_plan.select(*query_keys, "term").distinct(),
                query_keys,
            )
        )
        matches = checkpoint_and_measure(
            bloom_filter_join(postings, lookups, [*self._scope, "term", "docid"])
        )
        return lookup_join(matches.table, skipping_plan, [*query_keys, "term"])

    def _scanned(self, blocks: DataFrame) -> DataFrame:
        """Return the postings. If they are stored by block, push down block filters for the terms that benefit most."""
        if "block" not in self._postings.columns:
            return with_block_id(self._postings)
        terms = blocks.groupBy("term").agg(
            F.expr("collect_set(block) FILTER (WHERE needed) AS blocks"),
            F.expr("sum(n_postings) FILTER (WHERE NOT needed) AS gain"),
        )
        top_terms = (
            terms.where("gain > 0")
            .orderBy(F.desc("gain"), "term")
            .take(_MAX_FILTERED_TERMS)
        )
        return reduce(
            DataFrame.where,
            (build_block_filter(row.term, row.blocks) for row in top_terms),
            self._postings,
        )


def _ladders(bounds: DataFrame, term: list[str]) -> DataFrame:
    """Compute each term's score quantiles, ``highs`` and ``typicals``. Level r covers its top n_docs / 2^r postings.

    Fewer postings than that lie in blocks whose upper bound exceeds ``highs[r]``, and about that many reach
    ``typicals[r]``. Both are 0 at level 0 and wherever the term has too few postings. The last entry of ``highs`` is
    the term's maximum upper bound.
    """

    def quantiles_sql(score: str) -> str:
        eligible_scores = f"filter(blocks, b -> rung > 0 AND b.through_{score} >= n_docs / pow(2, rung)).{score}"
        return f"transform(sequence(0, int(log2(n_docs)) + 1), rung -> coalesce(array_max({eligible_scores}), 0)) AS {score}s"

    cumulative_counts = {
        f"through_{score}": F.sum("n_postings").over(
            Window.partitionBy(*term).orderBy(F.desc(score))
        )
        for score in ("high", "typical")
    }
    blocks_agg = F.collect_list(F.struct("high", "typical", *cumulative_counts)).alias(
        "blocks"
    )
    terms = (
        spread(bounds, *term)
        .withColumns(cumulative_counts)
        .groupBy(*term, "n_docs")
        .agg(blocks_agg)
    )
    return terms.selectExpr(*term, quantiles_sql("high"), quantiles_sql("typical"))


def _score_threshold_sql(depth: int) -> str:
    """Build SQL for the highest sum of typical scores that ``depth`` articles reach, assuming independent ``terms``.

    Under independence, a fraction 2^-(a+b) of articles reach quantile level a for one term and level b for another. At
    least as many again offset a lower score on one term with a higher score on the other, which adds one more level.
    """
    n_levels = f"greatest(int(log2(terms[0].n_docs) - {math.log2(depth)}D), 0) + 1"
    split_totals = "transform(sequence(0, rung), own -> t.weight * t.typicals[own] + best[rung - greatest(own - 1, 0)])"
    best_with_term = f"transform(best, (total, rung) -> array_max({split_totals}))"
    return f"array_max(aggregate(terms, array_repeat(0D, {n_levels}), (best, t) -> {best_with_term}))"
