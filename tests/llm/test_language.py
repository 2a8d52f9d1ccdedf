import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from broadsheet.llm import features
from broadsheet.llm.jobs import language_report
from broadsheet.llm.language import UNKNOWN_LOGIT, LanguageModel, descend
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    numeric_gradient,
    random_text,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "aeioubcdfg", "bb": "aeiouklmnp", "el": "αβγδεζηθικ"}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(12)
    langs = rng.choices(list(ALPHABETS), [20, 5, 1], k=400)
    return [
        (i, random_text(rng, rng.randint(1, 150), ALPHABETS[lang]), lang)
        for i, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark, rows) -> LanguageModel:
    return LanguageModel.fit(
        documents(
            spark,
            [*rows, (None, None, "xx"), (1, "123", "yy"), (2, "unlabelled", None)],
        )
    )


def test_held_out_accuracy_and_calibration(spark, folder, corpus):
    report = {row.doc_id: row for row in language_report(spark, folder).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        for i, row in report.items()
    )
    held_out = [
        (report[doc["doc_id"]], doc["lang"])
        for doc in corpus
        if report[doc["doc_id"]].held_out
    ]
    accuracy = np.mean([row.lang_pred == lang for row, lang in held_out])
    assert len(report) == len(corpus) and accuracy > 0.98
    assert np.mean([row.score for row, _ in held_out]) == pytest.approx(
        accuracy, abs=0.02
    )
    assert np.mean([row.rejected for row, _ in held_out]) < 0.02


def test_subwords_respect_word_boundaries_regardless_of_block_size(monkeypatch):
    letter_table = features.build_letter_table()

    def count_subwords(text: str) -> Counter:
        return Counter(
            bucket
            for block in features.hash_subwords(
                features.to_letter_code_points(text, letter_table), 30
            )
            for bucket in block
        )

    full_text_counts = count_subwords("Été, 12 a  words!")
    assert (
        full_text_counts
        == count_subwords("words") + count_subwords("a") + count_subwords("été")
        and count_subwords("abc").total() == 4 + 3 + 2
    )
    monkeypatch.setattr(features, "_BLOCK_CHARS", 3)
    assert count_subwords("Été, 12 a  words!") == full_text_counts


def test_classifies_full_text_and_rejects_unknown_scripts(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    rng = random.Random(13)
    long_mixed_text = f"{random_text(rng, 15_000, ALPHABETS['aa'])} {random_text(rng, 60_000, ALPHABETS['bb'])}"
    texts = [
        long_mixed_text,
        random_text(rng, 8, ALPHABETS["el"]),
        random_text(rng, 80, "абвгдежзиклмнопрст"),
        None,
        "",
        "12 😀 !",
    ]
    docs = with_conflicting_columns(
        documents(spark, [(i, text, "aa") for i, text in enumerate(texts)])
    )
    predictions = model.identify(docs).orderBy("doc_id").collect()
    assert model.languages == list(ALPHABETS) and preserves_conflicting_columns(
        predictions
    )
    assert [row.lang_pred for row in predictions[:2]] == ["bb", "el"]
    assert [(row.lang_pred, row.score) for row in predictions[3:]] == [
        ("und", 0)
    ] * 3 and predictions[2].lang_pred in ALPHABETS
    assert [row.rejected for row in predictions] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    accepted = LanguageModel.load(spark, f"{tmp_path}/model").accepted(docs)
    assert sorted(row.doc_id for row in accepted.collect()) == [0, 1]


def test_model_is_independent_of_partitioning(spark, rows):
    model_a, model_b = (
        LanguageModel.fit(documents(spark, rows[::step], n), 90, 500)
        for step, n in ((1, 1), (-1, 5))
    )
    assert (
        np.array_equal(model_a.embeddings, model_b.embeddings)
        and model_a.calibration == model_b.calibration
    )
    assert np.array_equal(
        [model_a.biases, model_a.confidences], [model_b.biases, model_b.confidences]
    )


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    docs = documents(spark, [(1, "words"), (1, "words"), (2, None)])
    predictions = LanguageModel.fit(docs).identify(docs).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", False),
        ("und", True),
    ]
    assert LanguageModel.fit(docs.limit(0)).identify(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("share", "max_passages"),
    [(0.03, 12_000), (0.1, 12_000), (0.03, 300), (0.5, 12_000)],
)
def test_second_label_for_majority_language_does_not_reduce_recall(
    spark, corpus, share, max_passages
):
    rng = random.Random(18)
    rows = [
        (
            doc["doc_id"],
            doc["text"],
            "en-GB" if doc["lang"] == "en" and rng.random() < share else doc["lang"],
        )
        for doc in corpus
    ]
    rows += [(-n, random_text(rng, 60, ALPHABETS["el"]), "el") for n in range(1, 7)]
    docs = documents(
        spark, [*rows, (-9, random_text(rng, 80, "абвгдежзиклмнопрст"), None)]
    )
    model = LanguageModel.fit(docs.where("doc_id % 3 != 0"), max_passages)
    predictions = model.identify(docs.where("doc_id % 3 = 0")).collect()
    valid_labels = {"en"} if share < 0.5 else {"en", "en-GB"}
    assert (
        np.mean(
            [
                row.lang_pred in valid_labels and not row.rejected
                for row in predictions
                if row.lang == "en"
            ]
        )
        >= 0.95
    )
    assert [
        (row.lang_pred, row.rejected) for row in predictions if row.lang == "el"
    ] == [("el", False)] * 2
    assert [row.rejected for row in predictions if row.doc_id == -9] == [True]


def test_scores_match_reference_forward_pass(spark, model, rows):
    letter_table, (max_scale, half_saturation) = (
        features.build_letter_table(),
        model.calibration,
    )
    mixed_rows = [
        (n, f"{left[1][: n + 2]} {right[1][:9]}")
        for n, (left, right) in enumerate(zip(rows[:40], rows[40:]))
    ]
    for row in model.identify(documents(spark, mixed_rows)).collect():
        buckets = [
            bucket
            for block in features.hash_subwords(
                features.to_letter_code_points(row.text, letter_table), 18
            )
            for bucket in block
        ]
        logits = [
            sum(float(model.embeddings[bucket] @ lang_weights) for bucket in buckets)
            / len(buckets)
            for lang_weights in model.weights.T
        ]
        scale = max_scale * len(buckets) / (len(buckets) + half_saturation)
        exp_logits = {
            lang: math.exp(scale * z + bias)
            for lang, z, bias in zip(model.languages, logits, model.biases)
        }
        known_lang_prob = model.unseen + (1 - model.unseen) / (
            1 + math.exp(UNKNOWN_LOGIT - max(0, *logits))
        )
        assert row.lang_pred == max(exp_logits, key=exp_logits.get)
        assert row.score == pytest.approx(
            known_lang_prob * exp_logits[row.lang_pred] / sum(exp_logits.values()),
            rel=1e-4,
        )


@pytest.mark.parametrize("label", [0, 2, 3])
def test_sgd_step_matches_numeric_gradient(label):
    rng = np.random.default_rng(label)
    buckets = np.array([1, 4, 4, 2])
    embeddings = rng.normal(size=(6, 5))
    weights = rng.normal(size=(5, 3))

    def loss() -> float:
        logits = [*(embeddings[buckets].mean(axis=0) @ weights), UNKNOWN_LOGIT]
        return math.log(sum(map(math.exp, logits))) - logits[label]

    expected = [
        array - numeric_gradient(loss, array) for array in (embeddings, weights)
    ]
    descend(embeddings, weights, buckets, label, rate=1)
    assert embeddings == pytest.approx(
        expected[0], abs=1e-6
    ) and weights == pytest.approx(expected[1], abs=1e-6)


def test_ties_resolve_to_first_language(spark, model, rows):
    tied_model = replace(model, weights=model.weights[:, [1, 1, 1]], biases=np.zeros(3))
    assert {
        row.lang_pred for row in tied_model.identify(documents(spark, rows)).collect()
    } == {"aa"}
