import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.llm.jobs import quality_report
from broadsheet.llm.quality import (
    FEATURE_EXPRESSIONS,
    evaluate_quality,
    compute_text_statistics,
)
from broadsheet.llm.robust import chi_square_quantile, with_robust_distances
from tests.llm.support import (
    documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text: str | None) -> list[int]:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(doc_words[i : i + 5]) for i in range(len(doc_words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    return [
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def reference_distances(points: np.ndarray) -> np.ndarray:
    """Compute robust squared distances with MCD concentration steps on exact subsets.

    The constant consistency factor is not applied.
    """
    center = np.median(points, axis=0)
    scatter = np.eye(points.shape[1])
    for _ in range(50):
        distances = mahalanobis(points, center, scatter)
        inliers = points[np.argsort(distances)[: len(points) * 3 // 4]]
        center = inliers.mean(axis=0)
        scatter = np.cov(inliers.T, bias=True) + np.eye(points.shape[1])
    return distances


def test_report_has_exact_counts_and_filters_low_quality_text(
    spark, folder, corpus, labels
):
    report = {row.doc_id: row for row in quality_report(spark, folder).collect()}
    for doc in corpus:
        row, counts = report[doc["doc_id"]], brute_force(doc["text"])
        assert [row[name] for name in COUNT_COLUMNS] == counts
        assert row.base_failed == (
            counts[0] < 10 or 5 * counts[4] > counts[0]
        ) and not (row.base_failed and row.kept)
    outcomes = [
        (label["quality"], report[i].kept)
        for i, label in labels.items()
        if not report[i].base_failed
    ]
    assert (
        np.mean([kept for is_high_quality, kept in outcomes if is_high_quality]) > 0.97
    )
    assert (
        np.mean([kept for is_high_quality, kept in outcomes if not is_high_quality])
        < 0.1
    )


def test_statistics_match_brute_force_on_edge_case_texts(spark):
    rng = random.Random(8)
    texts = [
        "".join(
            rng.choices(
                ["a ", "a ", "b ", "\n", "\r\n", "#😀", "\x0b", "\xa0"], k=n % 60
            )
        )
        for n in range(900)
    ]
    texts += [
        None,
        "a a a a a",
        "a a a a a a",
        "x " * 100_000,
        random_text(rng, 100_000),
    ]
    stats_df = compute_text_statistics(documents(spark, enumerate(texts)), "doc_id")
    assert [
        [row[name] for name in COUNT_COLUMNS] for row in sorted(stats_df.collect())
    ] == list(map(brute_force, texts))
    assert not uses_python_udf(stats_df)


def test_distances_are_robust_to_20_percent_outliers_per_group(spark):
    rng = np.random.default_rng(9)
    inliers = rng.multivariate_normal(
        [0, 0, 0], [[100, 90, 0], [90, 100, 0], [0, 0, 0]], 800
    )
    points = np.vstack([inliers, rng.normal([20, -20, 0], 1, (200, 3))])
    groups = {"a": points, None: points[:, ::-1] + 500}
    rows = [
        (name, i, point.tolist())
        for name, group_points in groups.items()
        for i, point in enumerate(group_points)
    ]
    distances_df = with_robust_distances(
        spark.createDataFrame(rows, "g string, i int, v array<double>"),
        ["g"],
        F.col("v"),
        3,
    )
    assert not uses_python_udf(distances_df)
    results = distances_df.orderBy("i").collect()
    for name, group_points in groups.items():
        distances = np.array([row.distance for row in results if row.g == name])
        is_outlier = distances > chi_square_quantile(0.999, 3)
        assert is_outlier[800:].all() and is_outlier[:800].mean() < 0.01
        assert (
            np.corrcoef(distances[:800], reference_distances(group_points)[:800])[0, 1]
            > 0.995
        )


def test_baseline_is_per_group_and_small_groups_fall_back_to_corpus(spark):
    rng = random.Random(10)
    rows = [(i, random_text(rng, 80), "en", None) for i in range(300)]
    rows += [
        (i, random_text(rng, 80).upper(), "en", "telegrams") for i in range(300, 360)
    ]
    uppercase_text = random_text(rng, 80).upper()
    rows += [
        (400, uppercase_text, "en", None),
        (401, uppercase_text, None, "rare"),
        (402, uppercase_text.lower(), "en", "telegrams"),
        (403, None),
    ]
    rows += [(None, uppercase_text.lower(), None, "rare")] * 2
    results = evaluate_quality(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(results) == len(rows) and {
        row.doc_id for row in results if not row.kept
    } == {400, 401, 402, 403}


def test_rejects_short_symbol_heavy_text_and_mostly_duplicate_lines(spark):
    rng = random.Random(11)
    texts = [random_text(rng, 80) for _ in range(200)]
    # Two synthetic low-quality texts, followed by two similar texts that should pass.
    symbol_heavy = " ".join(
        word + "&&&" * (i < 3) for i, word in enumerate(words(random_text(rng, 15)))
    )
    duplicate_lines = "".join(
        f"{random_text(rng, 12)}\nshare\nprint\n" for _ in range(10)
    )
    with_names = "Ada And Bob " + random_text(rng, 9)
    one_duplicate_line = "".join(f"{random_text(rng, 40)}\nagain\n" for _ in range(2))
    results = evaluate_quality(
        documents(
            spark,
            enumerate(
                [symbol_heavy, duplicate_lines, with_names, one_duplicate_line, *texts]
            ),
        )
    ).collect()
    assert not any(row.base_failed for row in results)
    assert {row.doc_id for row in results if not row.kept} == {0, 1}


@pytest.mark.parametrize("copies", [0, 3, 80])
def test_empty_tiny_and_constant_corpora(spark, copies):
    result_df = evaluate_quality(
        documents(spark, [(1, random_text(random.Random(0), 40))] * copies)
    )
    assert [row.kept for row in result_df.collect()] == [True] * copies


def reference_estimate(
    points: np.ndarray, prior: tuple | None
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate center and scatter with MCD concentration steps on exact subsets.

    If given, ``prior`` is the parent group's center and scatter, and the estimate is shrunk towards it.
    """
    identity = np.eye(points.shape[1])
    scatter_prior_weight = 24 * np.exp(-len(points) / 48) if prior else 0
    center = np.median(points, axis=0)
    scatter = identity
    center_prior_weight = scatter_prior_weight / 24
    if (n_inliers := 0.75 * len(points) - 0.25 * scatter_prior_weight) <= 0:
        return prior
    for _ in range(50):
        weights = np.clip(
            n_inliers - np.argsort(np.argsort(mahalanobis(points, center, scatter))),
            0,
            1,
        )
        mean = np.average(points, 0, weights)
        covariance = np.cov(points.T, aweights=weights, bias=True) + identity
        center = mean
        scatter = covariance + identity * (24 / n_inliers) ** 2
        if prior:
            center = (n_inliers * mean + center_prior_weight * prior[0]) / (
                n_inliers + center_prior_weight
            )
            covariance += (
                center_prior_weight
                / (center_prior_weight + n_inliers)
                * np.outer(mean - prior[0], mean - prior[0])
            )
            scatter = (n_inliers * covariance + scatter_prior_weight * prior[1]) / (
                n_inliers + scatter_prior_weight
            )
    return center, scatter


def mahalanobis(
    points: np.ndarray, center: np.ndarray, scatter: np.ndarray
) -> np.ndarray:
    return np.einsum(
        "ni,ij,nj->n", points - center, np.linalg.inv(scatter), points - center
    )


def test_distances_and_filter_decisions_match_reference_across_group_sizes(spark):
    rng = random.Random(19)
    sizes = [1, 6, 12, 49, 50, 300]

    def make_text(size: int) -> str:
        alphabet = (
            "abcdefgh" * 4
            + "A" * rng.randint(1, 3 + size % 3)
            + "1" * rng.randint(1, 4)
        )
        return random_text(rng, 70, alphabet + "#" * 9 * (rng.random() < 0.08))

    docs_df = documents(
        spark,
        [(n, make_text(size), "en", str(size)) for size in sizes for n in range(size)],
    )
    results = (
        evaluate_quality(docs_df)
        .selectExpr("*", f"array({', '.join(FEATURE_EXPRESSIONS)}) AS x")
        .collect()
    )
    points = np.array([row.x for row in results])
    sources = np.array([row.source for row in results])
    language_prior = reference_estimate(points, reference_estimate(points, None))
    expected = np.zeros(len(points))
    for mask in (sources == str(size) for size in sizes):
        # Consistency factor: the central 75% of a 6-dimensional normal distribution has 0.735 times its covariance.
        expected[mask] = 0.735 * mahalanobis(
            points[mask], *reference_estimate(points[mask], language_prior)
        )
    assert [row.distance for row in results] == pytest.approx(
        expected, rel=0.1, abs=0.3
    )
    assert [row.kept for row in results] == (
        expected < 27.9
    ).tolist() and 0.85 < np.mean(expected < 27.9) < 0.97


@pytest.mark.parametrize("n_edits", [0, 2])
def test_mass_duplicates_do_not_skew_baseline(spark, n_edits):
    rng = random.Random(20)
    # Synthetic low-quality text.
    spam_words = words(random_text(rng, 60, "ab#$%1"))

    def make_duplicate() -> str:
        edit_positions = rng.sample(range(len(spam_words)), n_edits)
        return " ".join(
            random_text(rng, 1) if i in edit_positions else word
            for i, word in enumerate(spam_words)
        )

    rows = [
        (n, random_text(rng, 80), "en", "flooded" if n < 121 else "other")
        for n in range(400)
    ]
    result_df = evaluate_quality(
        documents(
            spark,
            rows + [(n, make_duplicate(), "en", "flooded") for n in range(400, 5400)],
        )
    )
    assert sorted(row.doc_id for row in result_df.where("kept").collect()) == list(
        range(400)
    )
