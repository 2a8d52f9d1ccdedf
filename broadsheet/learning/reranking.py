"""Learning to rank: rerank each query's top hits with a model trained on relevance judgments.

The model is linear and is fitted by ridge regression on within-query differences, which is equivalent to a pairwise
squared loss. Queries are assigned to folds by a hash of their text, and each query is always scored by the model
trained without its fold. A single aggregation computes the normal equations for all folds.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.relevance import EXACT
from broadsheet.functions.text import DAY_MS, section
from broadsheet.operators.search import Search
from broadsheet.sources.commits import CommitStore
from broadsheet.staging import checkpoint_and_measure

NUM_FOLDS = 5
RERANK_DEPTH = 50

_L2_PENALTY = 1.0
_TYPE_BITS = 16
_FOLD_SQL = f"int(pmod(xxhash64(query), {NUM_FOLDS}))"
_QUERY_WINDOW_SQL = "OVER (PARTITION BY query)"
_PUBLISHED_DATE_SQL = "nullif(published_date, 0)"
# Without judgments the model falls back to the first feature, which preserves the original ranking.
_FEATURE_EXPRESSIONS = {
    "relative_score": f"score / max(score) {_QUERY_WINDOW_SQL}",
    "score": "score",
    "discount": "1 / log2(original_rank + 1)",
    "coverage": "coverage",
    "term_frequency": "log1p(mean_tf)",
    "length": "log1p(dl)",
    "years_newer": f"asinh(({_PUBLISHED_DATE_SQL} - avg({_PUBLISHED_DATE_SQL}) {_QUERY_WINDOW_SQL}) / {365 * DAY_MS})",
    "undated": f"{_PUBLISHED_DATE_SQL} IS NULL",
    "untitled": "coalesce(title, '') = ''",
    "section_agreement": f"try_divide(count(section) OVER (PARTITION BY query, section), count(section) {_QUERY_WINDOW_SQL})",
    "no_section": "section IS NULL",
    # Encode the article type as hash bits, so the feature count is fixed regardless of cardinality.
    **{f"type_{bit}": f"bit_get(xxhash64(type), {bit})" for bit in range(_TYPE_BITS)},
}


def article_fields() -> list[str | Column]:
    """Return the columns that ``candidates`` requires in the corpus of a ``Search``."""
    return ["type", "published_date", section().alias("section")]


def candidates(search: Search, depth: int = RERANK_DEPTH) -> DataFrame:
    """Return each query's top ``depth`` exact hits, with ``original_rank`` and the feature input columns."""
    match_aggs = [
        F.expr("sum(qtf / n_terms) AS coverage"),
        F.expr("sum(tf * qtf / n_terms) AS mean_tf"),
    ]
    ranked = search.leading(EXACT, depth, also=match_aggs, skip_blocks=None).first(
        depth
    )
    documents = search.corpus.documents.select(
        "docid", "title", "dl", "type", "published_date", "section"
    )
    return checkpoint_and_measure(
        ranked.withColumnRenamed("rank", "original_rank").join(documents, "docid")
    ).table


@dataclass(frozen=True)
class Reranker:
    """Linear reranking model with one set of feature weights per fold."""

    weights: list[dict[str, float]]

    @classmethod
    def fit(cls, hits: DataFrame, labels: DataFrame) -> "Reranker":
        """Fit to the gain ``2^label - 1`` on the ``candidates`` of judged queries. Unlabelled hits have zero gain."""
        feature_names = list(_FEATURE_EXPRESSIONS)
        judged_hits = hits.join(labels.select("query").distinct(), "query").join(
            labels, ["query", "docid"], "left"
        )
        training_df = _with_features(judged_hits).selectExpr(
            "*", "pow(2, coalesce(label, 0)) - 1 AS gain"
        )
        centred_sql = ", ".join(
            f"{name} - avg({name}) {_QUERY_WINDOW_SQL}"
            for name in [*(f"x_{name}" for name in feature_names), "gain"]
        )
        centred_df = training_df.selectExpr(
            f"{_FOLD_SQL} AS fold", f"array({centred_sql}) AS x"
        )
        centred_df = centred_df.selectExpr("*", "posexplode(x) AS (i, xi)")
        products_sql = ", ".join(
            f"sum(xi * x[{j}])" for j in range(len(feature_names) + 1)
        )

        moments = np.zeros((NUM_FOLDS, len(feature_names) + 1, len(feature_names) + 1))
        for fold, i, sums in (
            centred_df.groupBy("fold", "i")
            .agg(F.expr(f"array({products_sql})"))
            .collect()
        ):
            moments[fold, i] = sums
        ridge = _L2_PENALTY * np.eye(len(feature_names))
        train_moments = [
            np.delete(moments, fold, axis=0).sum(axis=0) for fold in range(NUM_FOLDS)
        ]
        fold_weights = [
            np.linalg.solve(sums[:-1, :-1] + ridge, sums[:-1, -1] + ridge[0])
            for sums in train_moments
        ]
        return cls(
            [dict(zip(feature_names, weights.tolist())) for weights in fold_weights]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Reranker":
        return cls(**CommitStore(spark, path).facts())

    def save(self, spark: SparkSession, path: str) -> None:
        with CommitStore(spark, path).commit() as commit:
            commit.facts = asdict(self)

    def rerank(self, hits: DataFrame) -> DataFrame:
        """Rerank the output of ``candidates``, returning ``query, docid, original_rank, model_score, rank``."""
        score_exprs = (
            " + ".join(f"{weight!r}D * x_{name}" for name, weight in model.items())
            for model in self.weights
        )
        scored = _with_features(hits).selectExpr(
            "query",
            "docid",
            "original_rank",
            f"round(array({', '.join(score_exprs)})[{_FOLD_SQL}], 9) AS model_score",
        )
        return scored.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY query ORDER BY model_score DESC, docid) AS rank",
        )


def _with_features(hits: DataFrame) -> DataFrame:
    """Add an ``x_<name>`` column per feature. Window partitions are bounded, as each holds one query's candidates."""
    features = (
        f"coalesce(double({expr}), 0D) AS x_{name}"
        for name, expr in _FEATURE_EXPRESSIONS.items()
    )
    return hits.repartition("query").selectExpr("*", *features)
