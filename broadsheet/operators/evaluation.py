"""Evaluate rankings against relevance judgments (``query_text, docid, grade``; a null grade means skipped)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.relevance import EXACT, SCORING_MODES
from broadsheet.functions.text import lead_text
from broadsheet.operators.diversity import PAGE_SIZE, diverse_top_k
from broadsheet.operators.search import Search
from broadsheet.operators.skew import lookup_join
from broadsheet.staging import checkpoint_and_measure

_SWEEP_WINDOW = 10 * PAGE_SIZE


def relevance_labels(judgments: DataFrame) -> DataFrame:
    """Return the highest grade for each judged query-article pair: ``query, docid, label``."""
    graded = judgments.where("grade IS NOT NULL")
    return graded.groupBy(F.col("query_text").alias("query"), "docid").agg(
        F.max("grade").alias("label")
    )


def filter_applicable_labels(
    judgments: DataFrame, articles: DataFrame, queries: DataFrame
) -> DataFrame:
    """Return the ``relevance_labels`` whose query is in the batch and whose article still exists."""
    labels = lookup_join(
        relevance_labels(judgments),
        checkpoint_and_measure(queries.select("query")),
        ["query"],
        "left_semi",
    )
    return labels.join(articles.selectExpr("id AS docid"), "docid", "left_semi")


def evaluate_rankings(results: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute first-page ranking metrics for each query that has a relevant article (label 1 or more).

    Returns ``query, n_relevant, n_judged, precision_10, reciprocal_rank, ndcg_10``. Unlabelled hits count as not
    relevant, and a query without hits gets zeros.
    """
    metrics = (
        _compute_ideal_dcg(labels)
        .join(_compute_page_metrics(results, labels), "query", "left")
        .fillna(0)
    )
    return metrics.selectExpr(
        "query",
        "n_relevant",
        "int(n_judged) AS n_judged",
        "precision_10",
        "reciprocal_rank",
        "dcg / ideal AS ndcg_10",
    )


def compare_run_quality(
    search: Search, labels: DataFrame, modes: Sequence[str] = SCORING_MODES
) -> DataFrame:
    """Compute mean metrics per scoring mode, with a paired comparison of its nDCG against the first mode's.

    Returns ``mode, n_queries, mean_precision_10, mean_ndcg_10, n_better, n_worse, t_statistic``. A paired t statistic
    above about 2 in absolute value indicates a statistically significant difference; it is null if nothing differs.
    """
    ideal_dcg = _compute_ideal_dcg(labels).withColumn(
        "mode", F.explode(F.lit(list(modes)))
    )
    metrics = ideal_dcg.join(
        _compute_page_metrics(search.top_by_mode(*modes), labels, "mode"),
        ["mode", "query"],
        "left",
    )
    baseline_dcg = f"max(if(mode = '{modes[0]}', dcg, NULL)) OVER (PARTITION BY query)"
    paired_metrics = metrics.fillna(0).selectExpr(
        "*", f"round((dcg - {baseline_dcg}) / ideal, 12) AS gain"
    )
    return paired_metrics.groupBy("mode").agg(
        F.expr("count(*) AS n_queries"),
        F.expr("avg(precision_10) AS mean_precision_10"),
        F.expr("avg(dcg / ideal) AS mean_ndcg_10"),
        F.expr("count_if(gain > 0) AS n_better"),
        F.expr("count_if(gain < 0) AS n_worse"),
        F.expr("try_divide(avg(gain) * sqrt(count(*)), stddev(gain)) AS t_statistic"),
    )


def sweep_search_settings(
    articles: DataFrame,
    queries: DataFrame,
    labels: DataFrame,
    analyzer: Analyzer,
    paragraph_counts: Sequence[int] = (1, 5, 20),
    threshold_percents: Sequence[int] = (30, 50, 70),
) -> DataFrame:
    """Compute mean metrics of exact search for every combination of paragraph count and title distance threshold.

    The settings are key columns in a single job, so the archive is read once and hits are reused across thresholds.
    Returns ``n_paragraphs, threshold_percent, n_results, mean_precision_10, mean_ndcg_10``.
    """
    setting_keys = ["n_paragraphs", "threshold_percent"]

    def explode_paragraph_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("n_paragraphs", F.explode(F.lit(list(paragraph_counts))))

    def explode_thresholds(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "threshold_percent", F.explode(F.lit(list(threshold_percents)))
        )

    variants = [
        F.struct(F.lit(n).alias("n_paragraphs"), lead_text(n).alias("text"))
        for n in paragraph_counts
    ]
    texts = articles.withColumn("variants", F.array(*variants)).select(
        "id", "title", F.inline_outer("variants")
    )
    search = Search.prepare(
        texts, queries, analyzer, text=F.col("text"), scope=["n_paragraphs"]
    )
    results = diverse_top_k(
        search.leading(EXACT, skip_blocks=None).for_each(
            "threshold_percent", threshold_percents
        ),
        search.corpus.titles,
        threshold="threshold_percent / 100",
        keys=["threshold_percent", *search.keys],
        window=_SWEEP_WINDOW,
    )

    ideal_dcg = explode_thresholds(explode_paragraph_counts(_compute_ideal_dcg(labels)))
    metrics = ideal_dcg.join(
        _compute_page_metrics(results, labels, *setting_keys),
        [*setting_keys, "query"],
        "left",
    ).fillna(0)
    mean_metrics = metrics.groupBy(*setting_keys).agg(
        F.sum("n_results").alias("n_results"),
        F.avg("precision_10").alias("mean_precision_10"),
        F.avg(F.col("dcg") / F.col("ideal")).alias("mean_ndcg_10"),
    )
    grid = explode_thresholds(
        explode_paragraph_counts(articles.sparkSession.range(1))
    ).drop("id")
    return grid.join(mean_metrics, setting_keys, "left").fillna(0, ["n_results"])


def judging_pool(runs: DataFrame, judgments: DataFrame) -> DataFrame:
    """Pool the ungraded results from a union of runs: ``query, docid, n_runs, best_rank, title``."""
    pooled = runs.groupBy("query", "docid", "title").agg(
        F.count("*").alias("n_runs"), F.min("rank").alias("best_rank")
    )
    ungraded = pooled.join(relevance_labels(judgments), ["query", "docid"], "left_anti")
    return ungraded.selectExpr(
        "query", "docid", "int(n_runs) AS n_runs", "best_rank", "title"
    )


def _discounted_gain(label: Column, rank: Column) -> Column:
    return (F.pow(2, label) - 1) / F.log2(rank + 1)


def _compute_page_metrics(
    results: DataFrame, labels: DataFrame, *keys: str
) -> DataFrame:
    labelled_results = results.where(F.col("rank") <= PAGE_SIZE).join(
        labels, ["query", "docid"], "left"
    )
    label, rank = F.col("label"), F.col("rank")
    return labelled_results.groupBy(*keys, "query").agg(
        F.count("*").alias("n_results"),
        F.count(label).alias("n_judged"),
        (F.count_if(label >= 1) / PAGE_SIZE).alias("precision_10"),
        F.max(F.when(label >= 1, 1 / rank)).alias("reciprocal_rank"),
        F.sum(_discounted_gain(label, rank)).alias("dcg"),
    )


def _compute_ideal_dcg(labels: DataFrame) -> DataFrame:
    """Return ``query, n_relevant, ideal``. Ideal DCG is derived from per-label counts to avoid sorting all labels."""
    label_counts = labels.groupBy("query", "label").count()
    label_counts = label_counts.selectExpr(
        "*", "sum(count) OVER (PARTITION BY query ORDER BY label DESC) AS last"
    )
    ranks = F.expr(
        f"filter(sequence(1, {PAGE_SIZE}), rank -> rank > last - count AND rank <= last)"
    )
    gain = F.aggregate(
        ranks,
        F.lit(0.0),
        lambda acc, rank: acc + _discounted_gain(F.col("label"), rank),
    )
    n_relevant = F.expr("sum(if(label >= 1, count, 0)) AS n_relevant")
    return (
        label_counts.groupBy("query")
        .agg(n_relevant, F.sum(gain).alias("ideal"))
        .where("n_relevant > 0")
    )
