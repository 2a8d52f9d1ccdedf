import hashlib
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import repeated_spans
from broadsheet.llm.jobs import repeated_span_report
from broadsheet.llm.repeated_spans import remove_repeated_spans
from broadsheet.llm.suffixes import multikey_quicksort, pad_text
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)


def reference_remove_spans(rows, length: int) -> list[tuple]:
    """Return ``(doc_id, removed ranges, remaining bytes)`` for each row, computed by brute force."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_span = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        min_doc_id_by_span.update(
            (text[i : i + length], doc_id) for i in range(len(text) - length + 1)
        )
    results = []
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if doc_id is not None and min_doc_id_by_span[text[i : i + length]] < doc_id:
                removed_mask[i : i + length] = b"\1" * length
        ranges = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        results.append(
            (
                doc_id,
                ranges,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_reference(spark, rows, length: int = 50, **options) -> None:
    results = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows)), length, **options
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.remaining))
        for row in results
    ]
    assert Counter(actual) == Counter(
        reference_remove_spans(rows, length)
    ) and preserves_conflicting_columns(results)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0", b"a", b"\xff", b"abcdefgh"]), min_size=1, max_size=5
        ).map(b"".join)
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(strings):
    sizes = np.array(list(map(len, strings)), np.int64)
    sorted_strings = sorted(strings, key=lambda string: (len(string), string))
    ranks = multikey_quicksort(
        pad_text(b"".join(strings), 8), np.cumsum(sizes) - sizes, sizes
    )
    assert ranks.tolist() == list(map(sorted_strings.index, strings))


def test_report_matches_reference(spark, folder, corpus):
    expected = [
        (
            doc_id,
            len(remaining) + (n := sum(b - a for a, b in ranges)),
            n,
            len(ranges),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, ranges, remaining in reference_remove_spans(
            [(doc["doc_id"], doc["text"]) for doc in corpus], 50
        )
    ]
    assert sorted(map(tuple, repeated_span_report(spark, folder).collect())) == expected


@pytest.mark.parametrize("length", [2, 9, 50, 120])
def test_matches_reference_with_many_buckets(spark, length):
    rng = random.Random(length)
    passages = [random_text(rng, 30, "abé😀") for _ in range(3)] + [
        "ha " * 70,
        "a" * 150,
        "\0" * 60,
    ]

    def make_text() -> str:
        parts = (
            rng.choice(passages)[rng.randint(0, 40) :]
            + random_text(rng, rng.randint(0, 3), "ab")
            for _ in range(3)
        )
        return "".join(parts)

    texts = [make_text() for _ in range(120)] + [passages[0]] * 80
    assert_matches_reference(
        spark,
        list(zip(rng.sample(range(-300, 300), len(texts)), texts)),
        length,
        bucket_bytes=150,
    )


@pytest.mark.parametrize(("fan_out", "max_splitters"), [(100, 1000), (3, 40)])
def test_matches_reference_with_multilevel_or_hash_partitioning(
    spark, monkeypatch, fan_out, max_splitters
):
    monkeypatch.setattr(repeated_spans, "FAN_OUT", fan_out)
    monkeypatch.setattr(repeated_spans, "MAX_SPLITTERS", max_splitters)
    monkeypatch.setattr(repeated_spans, "_OPENED_BYTES", 2000)
    rng = random.Random(fan_out)
    passages = [random_text(rng, 40) for _ in range(30)] + ["ha " * 70] * 20
    texts = [
        "".join(
            rng.choice(passages)[rng.randint(0, 99) :] + random_text(rng, 2)
            for _ in range(3)
        )
        for _ in range(150)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), bucket_bytes=150)


@pytest.mark.parametrize("n_buckets", [250, 15_000, 500_000, 10**8])
def test_each_partitioning_level_respects_fan_out_limit(n_buckets):
    widths = [n_buckets, *repeated_spans._zone_widths(n_buckets), 1]
    assert (
        len(widths) <= 5
        and max(parent / child for parent, child in pairwise(widths))
        <= repeated_spans.FAN_OUT
    )


def test_span_document_and_segment_boundaries(spark):
    rng = random.Random(5)
    a = random_text(rng, 30)
    b = random_text(rng, 30)
    long_text = random_text(rng, 30_000)
    texts = [
        a[:50],
        f"<{a[:49]}>",
        f"<{a[:50]}>",
        b[:30],
        b[30:70],
        b[:70],
        long_text[65_000:66_000],
        long_text,
        long_text[::-1] * 2,
    ]
    assert_matches_reference(
        spark, list(enumerate([*texts, "é" + a[60:110] + "ü", "©" + a[60:110] + "ö"]))
    )


def test_edge_case_ids_and_texts(spark):
    a = random_text(random.Random(6), 40)
    b = random_text(random.Random(7), 40)
    rows = [
        (None, a),
        (1, a),
        (1, a),
        (1, b),
        (2, a),
        (2, b[:90] + "!"),
        (3, None),
        (4, ""),
        (2**63 - 1, b),
    ]
    assert_matches_reference(spark, rows)
    assert_matches_reference(spark, [(1, None)])
    assert_matches_reference(spark, [])
