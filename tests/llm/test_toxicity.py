"""Tests for toxicity classification. Made-up nonsense words stand in for offensive terms."""

import random
import zlib

import numpy as np
import pytest

from broadsheet.llm import convolution
from broadsheet.llm.convolution import (
    HASH_BITS,
    EMBEDDING_DIM,
    FILTERS_PER_WIDTH,
    KERNEL_WIDTHS,
    ConvolutionalNetwork,
)
from broadsheet.llm.features import (
    build_letter_table,
    to_letter_code_points,
    hash_words,
)
from broadsheet.llm.jobs import toxicity_report
from broadsheet.llm.toxicity import ToxicityModel, flag_toxic, fit_language_thresholds
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    numeric_gradient,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LETTER_TABLE = build_letter_table()


def buckets(text: str) -> np.ndarray:
    return hash_words(to_letter_code_points(text, LETTER_TABLE), HASH_BITS)


def test_held_out_accuracy(spark, folder, corpus, labels):
    report = {row.doc_id: row for row in toxicity_report(spark, folder).collect()}
    assert len(report) == len(corpus)
    for doc_id, row in report.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        (label["toxic"], report[i].predicted)
        for i, label in labels.items()
        if report[i].held_out
    ]
    assert np.mean([predicted for toxic, predicted in held_out if toxic]) >= 0.8
    assert np.mean([predicted for toxic, predicted in held_out if not toxic]) <= 0.03


def test_wide_filters_learn_word_order_and_block_size_does_not_affect_logits(
    monkeypatch,
):
    rng = random.Random(14)
    vocabulary = random_text(rng, 30).split()

    def make_example(label: int) -> np.ndarray:
        doc_words = rng.choices(vocabulary, k=12)
        doc_words.insert(rng.randint(0, 12), "zorg blat" if label else "blat zorg")
        return buckets(" ".join(doc_words))

    targets = [0, 1] * 300
    network = ConvolutionalNetwork.train(
        list(map(make_example, targets)), targets, steps=20_000, seed=0
    )
    test_examples = list(map(make_example, targets))
    logits = np.array(list(map(network.logit, test_examples)))
    assert np.mean((logits > 0) == targets) > 0.95
    monkeypatch.setattr(convolution, "_BLOCK_WORDS", 4)
    assert list(map(network.logit, test_examples)) == pytest.approx(logits, abs=1e-4)


def test_detects_toxic_word_at_end_of_long_text_and_scores_edge_case_rows(
    spark, tmp_path
):
    rng = random.Random(15)
    vocabulary = random_text(rng, 200).split()

    def make_text(n_words: int, toxic: bool) -> str:
        doc_words = rng.choices(vocabulary, k=n_words) + ["grimble"] * toxic
        return " ".join(rng.sample(doc_words, len(doc_words)))

    label_rows = [(i, int(i % 4 == 0)) for i in range(200)]
    train_df = documents(
        spark,
        [(i, make_text(30, toxic)) for i, toxic in label_rows]
        + [(None, "x"), (500, None)],
    )
    model = ToxicityModel.fit(
        train_df,
        spark.createDataFrame(
            label_rows * 2 + [(None, 1), (1, None), (500, 1)], LABELS_SCHEMA
        ),
    )
    long_text = make_text(40_000, False)
    docs_df = with_conflicting_columns(
        documents(
            spark, enumerate([f"{long_text} Grimbles!", long_text, None, "", "123"])
        )
    )
    model.save(spark, f"{tmp_path}/model")
    scored = (
        ToxicityModel.load(spark, f"{tmp_path}/model")
        .score(docs_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored] == [
        True,
        False,
        False,
        False,
        False,
    ] and preserves_conflicting_columns(scored)


def test_per_language_thresholds_minimize_errors(spark):
    rows = [
        ("en", 0.1, 0),
        ("en", 0.9, 1),
        ("fr", 0.105, 0),
        ("fr", 0.305, 1),
        (None, 0.705, 0),
        (None, 1.0, 1),
    ]
    rows += [("de", 0.6, None)]
    schema = "doc_id long, lang string, score double, toxic int"
    scored_df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], schema)
    flagged = (
        flag_toxic(scored_df, fit_language_thresholds(scored_df, scored_df))
        .orderBy("doc_id")
        .collect()
    )
    assert {row.lang: row.threshold for row in flagged} == {
        "en": 0.5,
        "fr": 0.3,
        None: 0.71,
        "de": 0.5,
    }
    assert [row.flagged for row in flagged] == [False, True] * 3 + [True]


@pytest.mark.parametrize("marks", [[], [(0, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, marks):
    docs_df = documents(spark, enumerate(["some words", None]))
    model = ToxicityModel.fit(docs_df, spark.createDataFrame(marks, LABELS_SCHEMA))
    assert (
        all(row.score < 0.5 for row in model.score(docs_df).collect())
        and model.score(docs_df.limit(0)).count() == 0
    )


def reference_logit(network: ConvolutionalNetwork, bucket_ids: np.ndarray) -> float:
    word_vectors = [
        network.embeddings[word_buckets].sum(axis=0) for word_buckets in bucket_ids.T
    ]
    logit = network.intercept
    for width, *params in zip(
        np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH),
        network.filters,
        network.biases,
        network.weights,
    ):
        kernel, bias, weight = params[0].reshape(-1, EMBEDDING_DIM)[:width], *params[1:]
        max_activation = max(
            sum(tap @ vector for tap, vector in zip(kernel, word_vectors[start:]))
            for start in range(len(word_vectors))
        )
        logit += weight * max(max_activation + bias, 0)
    return logit


@pytest.mark.parametrize("label", [0, 1])
def test_forward_pass_matches_reference_and_sgd_step_matches_numeric_gradient(label):
    rng = np.random.default_rng(label)
    n_filters = len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH
    filters = (
        rng.normal(0, 0.3, convolution._KERNEL_MASK.shape) * convolution._KERNEL_MASK
    )
    params = [
        rng.normal(0, 0.3, (12, EMBEDDING_DIM)),
        filters,
        *rng.normal(0, 0.3, (2, n_filters)),
    ]
    network = ConvolutionalNetwork(*params, 0.1)
    bucket_ids = rng.integers(12, size=(4, 5))
    assert network.logit(bucket_ids) == pytest.approx(
        reference_logit(network, bucket_ids), abs=1e-5
    )

    def loss() -> float:
        return np.logaddexp(0, (1 - 2 * label) * reference_logit(network, bucket_ids))

    expected = [param - numeric_gradient(loss, param) for param in params]
    network.descend(bucket_ids, label, rate=1)
    assert all(
        param == pytest.approx(expected_param, abs=1e-5)
        for param, expected_param in zip(params, expected)
    )


def test_duplicates_are_dropped_for_training_but_all_are_scored(spark):
    rows = [(0, "calm words"), (1, "grimble words")]
    labels_df = spark.createDataFrame([(0, 0), (1, 1)], LABELS_SCHEMA)
    baseline_model, duplicates_model = (
        ToxicityModel.fit(documents(spark, train_rows), labels_df)
        for train_rows in (rows, rows + rows[:1] * 50)
    )
    scored = duplicates_model.score(documents(spark, rows * 3)).collect()
    assert np.array_equal(
        baseline_model.network.filters, duplicates_model.network.filters
    ) and (len(scored), len(set(scored))) == (6, 2)
