"""Tests for PII detection and masking. All addresses and numbers are synthetic or published examples."""

import hashlib
import random
import re

from broadsheet.llm.jobs import personal_data_report
from broadsheet.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    passes_luhn,
    passes_mod97,
)
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)


def is_luhn_valid(digits: str) -> bool:
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(map(int, digits[::-2])) + sum(doubled[int(d)] for d in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 8 <= len(digits) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, m, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *m.span())
        for kind, m, is_valid in matches
        if is_valid(m[0], re.sub("[^0-9]", "", m[0]))
    ]


def found(spark, *texts) -> list[list]:
    return [
        row.spans
        for row in find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_report_matches_reference_patterns(spark, folder, corpus):
    report = {row.doc_id: row for row in personal_data_report(spark, folder).collect()}
    assert len(report) == len(corpus)
    for doc in corpus:
        spans, row = reference_spans(doc["text"]), report[doc["doc_id"]]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]


def test_guarded_patterns_match_reference_on_random_text(spark):
    rng = random.Random(0)
    parts = [
        *"a1.@_-+ ()😀",
        "25",
        "256",
        "0",
        ".1",
        "b.c",
        "@d.e",
        "4111111111111111",
        "+4912",
        "345678",
        "1.2.3.4",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(4000)] + [
        "a@b.c_d@e.f"
    ]
    for text, spans in zip(texts, found(spark, *texts), strict=True):
        assert [
            tuple(span)[:3] for span in spans if span.kind in REFERENCE_DETECTORS
        ] == reference_spans(text), text


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod97("GB82 WEST 1234 5698 7654 32") and not passes_mod97(
        "GB82 WEST 1234 5698 7654 33"
    )


def test_extended_detectors_use_checksums_and_context(spark):
    expected = {
        "pay DE89370400440532013000 now": ["iban"],
        "pay BE68 5390 0754 7034 EUR": ["iban"],
        "pay DE89370400440532013001 now": [],
        "her SSN is 219-09-9999": ["ssn"],
        "part 219-09-9999": [],
        "ssn 000-09-9999": [],
        "Amex 378282246310005": ["short_card"],
        "card order 378282246310005": [],
        "call (555) 010-4477": ["local_phone"],
        "call +1 555 010 4477": ["phone"],
        "4111111111111111 5555 5555 5555 4444": ["embedded_card", "embedded_card"],
        "+1 (555) 010-4477 192.168.10.20": ["ip", "embedded_phone"],
        "call 192.168.100.20": ["ip"],
        "room 555 010 4477": [],
    }
    assert [[span.kind for span in spans] for spans in found(spark, *expected)] == list(
        expected.values()
    )


def test_context_adjusts_score_without_dropping_high_confidence_spans(spark):
    scores = [
        span.score
        for (span,) in found(
            spark, "version 10.0.0.1", "see 10.0.0.1", "server 10.0.0.1"
        )
    ]
    assert scores == [0.5, 0.7, 1.0]


def test_long_character_runs_are_scanned_in_linear_time(spark):
    texts = (
        "a" * 2_000_000 + " x@y.z",
        "1" * 2_000_000 + " 1.2.3.4",
        "0" * 9000 + "1.2.3.4",
    )
    assert [[(s.kind, s.start) for s in spans] for spans in found(spark, *texts)] == [
        [("email", 2_000_001)],
        [("ip", 2_000_001)],
        [("ip", 0)],
    ]


def test_masking_handles_edge_case_rows(spark):
    rows = [
        (1, "é😀 a@b.org, 1.2.3.4@c.de!"),
        (2, None),
        (3, ""),
        (None, "clean"),
        (None, "clean"),
    ]
    masked = (
        mask_personal_data(with_conflicting_columns(documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in masked] == [
        "clean",
        "clean",
        "é😀 [EMAIL], [EMAIL]!",
        None,
        "",
    ]
    assert preserves_conflicting_columns(masked)
    assert found(spark, None, "") == [[], []] and found(spark) == []
