"""Decision tables too large to broadcast are joined to the documents via a Bloom filter, with identical results."""

import random

import pytest

from broadsheet.llm.near_duplicates import find_near_duplicates
from broadsheet.llm.repeated_spans import remove_repeated_spans
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_urls import reference_verdict, judged
from tests.support.plans import get_executed_plan


@pytest.fixture
def room_for_a_filter_only(configure):
    configure("spark.broadsheet.broadcastBytes", 128)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return 60 unique documents, three edge-case rows, and duplicates of the first 20 documents."""
    rng = random.Random(21)
    originals = [random_text(rng, 40) for _ in range(60)]
    return [
        *enumerate(originals),
        (60, None),
        (61, ""),
        (None, "no id"),
        *enumerate(originals[:20], 100),
    ]


def test_removes_duplicates(spark, rows, request):
    docs = with_conflicting_columns(documents(spark, rows))
    clusters = find_near_duplicates(docs)
    request.getfixturevalue("room_for_a_filter_only")
    deduplicated = clusters.apply(docs)
    result = deduplicated.collect()
    assert "_bits" in get_executed_plan(deduplicated) and preserves_conflicting_columns(
        result
    )
    assert len(result) == 63 and {row[:2] for row in result} == set(rows[:63])


def test_removes_repeated_spans(spark, rows, room_for_a_filter_only):
    cleaned = remove_repeated_spans(with_conflicting_columns(documents(spark, rows)))
    result = cleaned.collect()
    assert (
        "_bits" in get_executed_plan(cleaned)
        and preserves_conflicting_columns(result)
        and len(result) == len(rows)
    )
    expected = {doc_id: (text or "").encode() for doc_id, text in rows} | dict.fromkeys(
        range(100, 120), b""
    )
    assert {row.doc_id: row.remaining for row in result} == expected


def test_applies_url_rules(spark, room_for_a_filter_only):
    rules = [("org", "/1", "block"), ("a.org", "/12", "allow")]
    urls = [None, *(f"http://a.org/{n}" for n in range(130))]
    assert judged(spark, urls, rules) == [reference_verdict(url, rules) for url in urls]
