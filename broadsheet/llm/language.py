"""Language identification by averaged subword embeddings and a linear softmax (Joulin et al. 2017), with rejection."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.features import (
    build_letter_table,
    to_letter_code_points,
    hash_subwords,
)
from broadsheet.llm.frames import iter_strings, unnest_rows
from broadsheet.llm.matrices import PackedArrays, pack
from broadsheet.llm.storage import load_arrays, save_arrays

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65
MAX_LANGUAGES = 2000
PASSAGE_CHARS = 500
# Fixed logit of the extra "unknown language" class, which is trained on random subwords.
UNKNOWN_LOGIT = 2.0

_BITS, _DIMENSIONS = 18, 16
# Calibration search grid: (logit scale, subword count at which half of that scale applies).
_CALIBRATIONS = list(product(2.0 ** np.arange(-2, 2.5, 0.5), (0, 8, 32, 128)))
_BIAS_FIT_STEPS = 2


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose size depends only on its settings and language count, so it can always be broadcast.

    ``unseen`` is the estimated fraction of subwords missing from the training sample, which softens the penalty for
    unfamiliar texts. ``biases`` restore the class priors, which balanced training ignores. ``confidences`` holds the
    mean score of the labelled texts predicted as each language; it is well below 1 when two labels denote nearly the
    same language.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    unseen: float
    biases: np.ndarray
    confidences: np.ndarray
    calibration: tuple[float, float] = (1.0, 0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_passages: int = 12_000,
        steps: int = 50_000,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, ignoring rows where either is null. Empty input gives an untrained model.

        Gradient descent runs on at most ``max_passages`` passages, sampled evenly across languages and across positions
        in their texts. Calibration, biases and confidences are then fitted on the full text of every labelled row.
        Raises ``ValueError`` if ``lang`` has more than ``MAX_LANGUAGES`` values, as it then cannot be a language label.
        """
        labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
            "doc_id", "text", "lang"
        )
        letter_table = build_letter_table()
        sample = [
            (to_letter_code_points(text, letter_table), lang)
            for text, lang in _sample_passages(labelled, max_passages, seed)
        ]
        model = cls._train(
            [(code_points, lang) for code_points, lang in sample if code_points.any()],
            steps,
            seed,
        )
        if not model.languages:
            return model
        summaries = model._summaries(labelled).persist()
        try:
            return model._calibrated(PackedArrays(summaries))
        finally:
            summaries.unpersist()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = load_arrays(spark, path)
        return cls(
            **arrays
            | {
                "languages": arrays["languages"].tolist(),
                "calibration": tuple(arrays["calibration"]),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, vars(self))

    def identify(
        self, docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag to ``docs``.

        Prediction uses only ``text``, without truncation, and needs no shuffle. A text is rejected if its score is
        below ``min_confidence`` times the mean score of its predicted language, which is typical of mixed-language,
        very short and unknown-script texts. A text that is null or has no letters is labelled ``und``, scores 0 and is
        rejected. An untrained model labels every text ``und`` and rejects only null or letterless ones.

        Ties go to the first language in code point order. Duplicate rows are preserved, empty input gives no rows, and
        other columns pass through unless their names collide with an output column.
        """
        predictions = docs.select(
            F.struct("*").alias("row"),
            self._verdict(docs, min_confidence).alias("verdict"),
        )
        return unnest_rows(
            predictions,
            **{
                name: F.col("verdict")[name]
                for name in ("lang_pred", "score", "rejected")
            },
        )

    def accepted(
        self, docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Filter ``docs`` to the rows that ``identify`` does not reject, without adding columns."""
        return docs.where(~self._verdict(docs, min_confidence)["rejected"])

    def _means(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean embedding and subword count of each text."""
        letter_table = build_letter_table()
        sums = []
        counts = []
        for text in texts:
            sums.append(np.zeros(_DIMENSIONS))
            counts.append(0)
            for buckets in hash_subwords(
                to_letter_code_points(text, letter_table), _BITS
            ):
                sums[-1] += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                    buckets, axis=0
                )
                counts[-1] += len(buckets)
        return np.reshape(sums, (-1, _DIMENSIONS)) / np.maximum(counts, 1)[
            :, None
        ], np.array(counts)

    def _log_chances(self, means: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return ``log(P(known) * P(language | known))`` for each text and language."""
        logits, (scale, half_scale_count) = (
            np.einsum("td,dl->tl", means, self.weights),
            self.calibration,
        )
        unknown_probs = np.exp(
            -np.logaddexp(
                0, logits.max(axis=1, keepdims=True, initial=0) - UNKNOWN_LOGIT
            )
        )
        scaled_logits = (
            logits
            * (scale * counts / np.maximum(counts + half_scale_count, 1))[:, None]
        )
        return np.log1p((self.unseen - 1) * unknown_probs) + _log_softmax(
            scaled_logits + self.biases
        )

    def _verdict(self, docs: DataFrame, min_confidence: float) -> Column:
        broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(self))

        @F.arrow_udf("lang_pred string, score double, rejected boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            model = LanguageModel(**broadcast_params.value)
            means, counts = model._means(iter_strings(texts))
            probs = np.pad(
                np.exp(model._log_chances(means, counts)) * (counts > 0)[:, None],
                ((0, 0), (1, 0)),
            )
            best_indices = probs.argmax(axis=1)
            scores = probs.max(axis=1)
            rejected = (counts == 0) | (
                scores < min_confidence * np.append(0, model.confidences)[best_indices]
            )
            predicted_langs = pa.array([UNDETERMINED, *model.languages]).take(
                best_indices
            )
            return pa.StructArray.from_arrays(
                [predicted_langs, scores, rejected], ["lang_pred", "score", "rejected"]
            )

        return predict_language("text")

    @classmethod
    def _train(
        cls, sample: list[tuple[np.ndarray, str]], steps: int, seed: int
    ) -> "LanguageModel":
        """Run SGD with class-balanced sampling. Embeddings start at 0, so unseen subwords favour no language."""
        languages = sorted({lang for _, lang in sample})
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((1 << _BITS, _DIMENSIONS), np.float32)
        weights = rng.normal(0, 0.5, (_DIMENSIONS, len(languages))).astype(np.float32)
        examples_by_class = [*([] for _ in languages), [np.arange(1 << _BITS)]]
        for code_points, lang in sample:
            examples_by_class[languages.index(lang)].append(
                next(hash_subwords(code_points, _BITS))
            )
        for rate in np.linspace(
            0.3, 0, min(steps, 2000 * len(sample)), dtype=np.float32
        ):
            label = rng.integers(len(examples_by_class))
            buckets = examples_by_class[label][
                rng.integers(len(examples_by_class[label]))
            ]
            # Train each step on a small random sample of subwords, so the model also learns to classify short texts.
            sampled_buckets = buckets[
                rng.integers(len(buckets), size=8 << rng.integers(4))
            ]
            descend(embeddings, weights, sampled_buckets, label, rate)
        unseen = _estimate_unseen_mass(chain.from_iterable(examples_by_class[:-1]))
        return cls(
            languages,
            embeddings,
            weights,
            unseen,
            np.zeros(len(languages)),
            np.ones(len(languages)),
        )

    def _summaries(self, labelled: DataFrame) -> DataFrame:
        """Return packed matrices with one row per text that has letters: label, subword count and mean embedding."""
        broadcast_params = labelled.sparkSession.sparkContext.broadcast(vars(self))

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = LanguageModel(**broadcast_params.value)
            for batch in batches:
                means, counts = model._means(iter_strings(batch["text"]))
                labels = [
                    model.languages.index(lang) for lang in batch["lang"].to_pylist()
                ]
                yield pa.record_batch(
                    {
                        "rows": [
                            pack(np.column_stack([labels, counts, means])[counts > 0])
                        ]
                    }
                )

        known_lang_docs = labelled.where(F.col("lang").isin(self.languages))
        return known_lang_docs.select("text", "lang").mapInArrow(
            summarize, "rows binary"
        )

    def _calibrated(self, summaries: PackedArrays) -> "LanguageModel":
        """Return a copy of the model with the lowest-loss calibration and matching biases and confidences.

        Biases start at the log priors. Iterative scaling then brings each language's expected count close to its
        label count.
        """

        def compute_stats(model: LanguageModel, rows: np.ndarray) -> np.ndarray:
            """Return per-language label count, log loss, expected count, prediction count and prediction score sum."""
            labels = rows[:, 0].astype(int)
            log_probs = model._log_chances(rows[:, 2:], rows[:, 1])
            is_label, is_predicted = (
                np.arange(len(model.languages)) == indices[:, None]
                for indices in (labels, log_probs.argmax(axis=1))
            )
            terms = (
                is_label,
                -log_probs * is_label,
                np.exp(log_probs),
                is_predicted,
                np.exp(log_probs) * is_predicted,
            )
            # Use fixed-point values (units of 1e-4) so the result does not depend on summation order.
            return np.array([np.rint(1e4 * term).sum(axis=0) for term in terms])

        def evaluate(*models: LanguageModel) -> np.ndarray:
            return (
                summaries.total(
                    lambda rows: np.array(
                        [compute_stats(model, rows) for model in models]
                    )
                )
                / 1e4
            )

        head = replace(self, embeddings=np.empty(0))
        n_texts = evaluate(head)[0, 0]
        candidates = [
            replace(head, biases=np.log(n_texts), calibration=calibration)
            for calibration in _CALIBRATIONS
        ]
        head = candidates[evaluate(*candidates)[:, 1].sum(axis=1).argmin()]
        for _ in range(_BIAS_FIT_STEPS):
            head = replace(
                head,
                biases=head.biases + np.log((n_texts + 1) / (evaluate(head)[0, 2] + 1)),
            )
        *_, n_predicted, score_sums = evaluate(head)[0]
        return replace(
            head,
            embeddings=self.embeddings,
            confidences=(score_sums + 1) / (n_predicted + 1),
        )


def descend(
    embeddings: np.ndarray,
    weights: np.ndarray,
    buckets: np.ndarray,
    label: int,
    rate: float,
) -> None:
    """Apply one in-place SGD step on the log loss of a bag of subwords. The last label is the unknown class."""
    hidden = embeddings[buckets].mean(axis=0)
    error = np.exp(_log_softmax(np.append(hidden @ weights, UNKNOWN_LOGIT))).astype(
        weights.dtype
    )
    error[label] -= 1
    np.subtract.at(embeddings, buckets, rate / len(buckets) * (weights @ error[:-1]))
    weights -= rate * np.outer(hidden, error[:-1])


def _estimate_unseen_mass(passages: Iterable[np.ndarray]) -> float:
    """Return the Good-Turing estimate: the fraction of subwords in the deduplicated passages that occur only once."""
    counts = np.zeros(1 << _BITS, np.int64)
    for passage in {
        xxhash.xxh3_64_intdigest(passage): passage for passage in passages
    }.values():
        np.add.at(counts, passage, 1)
    return (counts == 1).sum() / (counts.sum() + 1)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _sample_passages(
    labelled: DataFrame, max_passages: int, seed: int
) -> list[tuple[str, str]]:
    passage_counts = (
        labelled.groupBy("lang")
        .agg(F.sum(F.ceil(F.length("text") / PASSAGE_CHARS)))
        .take(MAX_LANGUAGES + 1)
    )
    if len(passage_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not passage_counts:
        return []
    sampling_rates = F.create_map(
        *(
            F.lit(x)
            for lang, n in passage_counts
            for x in (lang, max_passages / len(passage_counts) / max(n, 1))
        )
    )
    start = F.explode(
        F.sequence(
            F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PASSAGE_CHARS)
        )
    )
    passages = labelled.withColumn(
        "hash", F.xxhash64("doc_id", "text", F.lit(seed))
    ).withColumn("start", start)
    randomized = passages.withColumn(
        "draw", F.xxhash64("hash", "start") / 2.0**64 + 0.5
    )
    sampled = randomized.where(F.col("draw") < sampling_rates[F.col("lang")]).select(
        "draw",
        F.substring("text", F.col("start"), PASSAGE_CHARS).alias("passage"),
        "lang",
    )
    return [
        (row.passage, row.lang)
        for row in sampled.orderBy(*sampled.columns).limit(max_passages).collect()
    ]
