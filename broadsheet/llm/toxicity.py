"""Toxicity scores from a convolutional classifier, with decision thresholds calibrated for each language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from broadsheet.llm.convolution import HASH_BITS, ConvolutionalNetwork
from broadsheet.llm.features import (
    build_letter_table,
    to_letter_code_points,
    hash_words,
)
from broadsheet.llm.frames import join_nested_rows, iter_strings, unnest_rows
from broadsheet.llm.storage import load_arrays, save_arrays
from broadsheet.operators.skew import lookup_join
from broadsheet.staging import Pinned, checkpoint_and_measure

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    network: ConvolutionalNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_texts: int = 8000,
        max_bytes: int = 24 << 20,
        steps: int = 20_000,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Train on the texts labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

        Training uses a sample of distinct, untruncated texts, capped at ``max_texts`` and ``max_bytes`` with half of
        each budget per class. Null ids, labels and texts are ignored, and conflicting labels resolve to toxic. If
        either class has no examples, the model gives every text the same score.
        """
        letter_table = build_letter_table()
        features = []
        targets = []
        for text, toxic in _sample_training_texts(
            docs, labels, max_texts, max_bytes, seed
        ):
            features.append(
                hash_words(to_letter_code_points(text, letter_table), HASH_BITS)
            )
            targets.append(toxic)
        return cls(ConvolutionalNetwork.train(features, targets, steps, seed))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        params = load_arrays(spark, path)
        return cls(
            ConvolutionalNetwork(**params | {"intercept": float(params["intercept"])})
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, vars(self.network))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` between 0 and 1 to ``docs``.

        Reads only ``text``, without truncation, and does not shuffle. Null texts and texts without letters get the
        baseline score of a text that activates no convolution filter. Duplicate rows are preserved and empty input
        returns no rows. Other columns pass through, except that an existing ``score`` is overwritten.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(self.network))

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            network = ConvolutionalNetwork(**broadcast_params.value)
            letter_table = build_letter_table()
            logits = np.array(
                [
                    network.logit(
                        hash_words(to_letter_code_points(text, letter_table), HASH_BITS)
                    )
                    for text in iter_strings(texts)
                ]
            )
            return pa.array(np.exp(-np.logaddexp(0, -logits)))

        return docs.withColumn("score", score_toxicity("text"))


def fit_language_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``lang, threshold``, minimizing misclassified labelled rows per language in steps of 0.01.

    Use held-out labels, since the model is overconfident on its training data. Ties go to the threshold closest to
    ``DEFAULT_THRESHOLD``. A null language is treated as its own group.
    """
    labelled = lookup_join(
        scored.select("doc_id", "lang", "score"),
        _deduplicate_labels(labels),
        ["doc_id"],
    )
    histogram = labelled.groupBy(
        "lang", "toxic", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("level")
    ).count()
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    ).groupBy("lang", "cut")
    errors = candidates.agg(
        F.expr("sum(if(int(level >= cut) = toxic, 0, count)) AS errors")
    )
    best = F.min(
        F.struct(
            "errors", F.abs(F.col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS), "cut"
        )
    )
    return errors.groupBy("lang").agg(
        (best["cut"] / _THRESHOLD_STEPS).alias("threshold")
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``flagged`` and the per-language ``threshold`` to ``scored``, falling back to ``DEFAULT_THRESHOLD``."""
    lookup = checkpoint_and_measure(
        thresholds.select(F.struct("lang").alias("key"), "threshold")
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    flagged = F.col("row.score") >= threshold
    return unnest_rows(
        join_nested_rows(scored, F.struct("lang"), lookup),
        threshold=threshold,
        flagged=flagged,
    )


def _deduplicate_labels(labels: DataFrame) -> Pinned:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    return checkpoint_and_measure(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int, seed: int
) -> list[tuple[str, int]]:
    """Sample ``(text, label)`` pairs using only text hashes and sizes, then collect just the sampled texts."""
    texts = docs.where("text IS NOT NULL").select(
        "doc_id", "text", F.xxhash64("text", F.lit(seed)).alias("draw")
    )
    labelled = lookup_join(
        texts.selectExpr("doc_id", "draw", "octet_length(text) AS bytes"),
        _deduplicate_labels(labels),
        ["doc_id"],
    )
    candidates = checkpoint_and_measure(
        labelled.groupBy("draw", "bytes").agg(F.max("toxic").alias("toxic"))
    ).table

    def sample_class(label: int) -> DataFrame:
        eligible = (
            candidates.where(f"toxic = {label} AND bytes <= {max_bytes // 2}")
            .orderBy("draw")
            .limit(max_texts // 2)
        )
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("toxic").orderBy("draw")
        )
        return (
            eligible.withColumn("spent", cumulative_bytes)
            .where(f"spent <= {max_bytes // 2}")
            .select("draw", "toxic")
        )

    sampled_texts = (
        texts.join(F.broadcast(sample_class(0).union(sample_class(1))), "draw")
        .select("draw", "text", "toxic")
        .distinct()
    )
    sample = sampled_texts.toArrow().sort_by("draw")
    return list(zip(iter_strings(sample["text"]), sample["toxic"].to_pylist()))
