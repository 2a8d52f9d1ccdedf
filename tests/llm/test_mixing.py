import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from broadsheet.llm.jobs import default_mix, source_mix_report
from broadsheet.llm.mixing import cyclic_weights, mix_sources, pivotal_sample
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)


def targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        remaining_budget, total_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(w for s, w in weights.items() if s not in capped)
        allocations = {
            source: remaining_budget * weight / total_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in allocations
            if allocations[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return allocations | capped
        capped |= newly_capped


def assert_on_target(plan_rows, input_rows) -> None:
    expected = Counter(
        (doc_id, source, len(words(text))) for doc_id, text, _, source in input_rows
    )
    assert Counter((row.doc_id, row.source, row.size) for row in plan_rows) == expected
    by_source = {
        source: [row for row in plan_rows if row.source == source]
        for *_, source in input_rows
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            r.source_size == sizes[source]
            and r.target == pytest.approx(target)
            and r.copies <= 3
            for r in source_rows
        )
        assert (
            abs(sum(r.size * r.copies for r in source_rows) - target)
            <= max(r.size for r in source_rows) / 2 + 1e-6
        )


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(2)
    sources = rng.choices(
        ["hot", "Z", "a", "é", "😀", "\uffff", None], [60, 1, 20, 2, 10, 4, 3], k=600
    )
    return [
        (i, "w " * rng.randint(0, 60), None, source) for i, source in enumerate(sources)
    ]


def test_pivotal_sampling_preserves_inclusion_probabilities_and_weighted_sum():
    rng = np.random.default_rng(0)
    probabilities = [0.1, 0.5, 1.0, 0.9, 0.3, 0.0, 0.7]
    sizes = [5, 1, 4, 30, 2, 8, 9]
    samples = np.array(
        [pivotal_sample(probabilities, sizes, rng) for _ in range(20_000)]
    )
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.015)
    assert (
        np.allclose(samples @ sizes, np.dot(probabilities, sizes))
        and (samples % 1 > 0).sum(axis=1).max() == 1
    )


def test_report_meets_source_targets(spark, folder, corpus):
    report = source_mix_report(spark, folder).collect()
    assert_on_target(
        report, [(doc["doc_id"], doc["text"], None, doc["source"]) for doc in corpus]
    )
    assert all(row.taken == row.size * row.copies for row in report)


def test_deep_sampling_tree_meets_capped_targets_regardless_of_partitioning(
    spark, as_if_large
):
    rows, results = make_skewed_rows(), []
    for num_partitions, ordered_rows in ((1, rows), (7, rows[::-1])):
        docs = documents(spark, ordered_rows, num_partitions)
        results.append(
            set(
                mix_sources(docs, cyclic_weights(docs, [1, 2, 3]), fan_in=5)
                .per_document()
                .collect()
            )
        )
    assert results[0] == results[1]
    assert_on_target(results[0], rows)


def test_edge_case_and_duplicate_rows_are_resampled_as_planned(spark):
    rows = make_skewed_rows()[:80] + [(7, "one two three", None, "hot")] * 101
    rows += [
        (None, "x y", None, "a"),
        (None, "z z", None, "a"),
        (900, None, None, "mute"),
        (901, " \n", None, "mute"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = default_mix(docs)
    plan_rows = mix.per_document().collect()
    mixed_rows = mix.apply(docs).collect()
    assert_on_target(plan_rows, rows)
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert (
        preserves_conflicting_columns(mixed_rows)
        and list(mixed_rows[0].asDict()) == docs.columns
    )


def test_handles_empty_input_and_null_text(spark):
    assert default_mix(documents(spark, [])).per_document().count() == 0
    assert [
        tuple(row)
        for row in default_mix(documents(spark, [(1, None)])).per_document().collect()
    ] == [(1, None, 0, 0, 0.0, 0)]


def test_upsampled_copies_are_rarely_adjacent(spark):
    docs = documents(spark, [(n, "some words", None, "only") for n in range(500)])
    ids = [
        row.doc_id
        for row in mix_sources(docs, cyclic_weights(docs, [1]), share=3)
        .apply(docs)
        .collect()
    ]
    assert len(ids) == 1500 and sum(a == b for a, b in pairwise(ids)) < 10


def test_long_text_is_counted_without_truncation(spark):
    rows = [*make_skewed_rows()[:50], (50, "long\n" * 500_000, None, "hot")]
    assert_on_target(default_mix(documents(spark, rows)).per_document().collect(), rows)
