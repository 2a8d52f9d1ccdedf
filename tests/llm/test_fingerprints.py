import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from broadsheet.llm.fingerprints import (
    SUBSET_HALVINGS,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
    subset_bitmask,
)
from tests.llm.support import documents, uses_python_udf, with_conflicting_columns
from tests.support.plans import get_executed_plan

BAND = (math.log(2), math.log(50))


def make_background_texts() -> list[str]:
    rng = random.Random(11)
    return [
        f"the rare{i} " + " ".join(f"wörd{n}" for n in rng.sample(range(600), 60))
        for i in range(200)
    ]


def compute_fingerprints(spark, texts: list) -> list[str]:
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    result = fingerprint_documents(docs, build_lexicon(docs, BAND))
    assert not uses_python_udf(result)
    return [row.fingerprint for row in sorted(result.collect())]


def compute_similarities(spark, reference: str, others: list[str]) -> list[float]:
    return list(
        spark.range(1)
        .select(
            *(
                fingerprint_similarity(F.lit(reference), F.lit(other))
                for other in others
            )
        )
        .first()
    )


@pytest.mark.parametrize("large", [False, True])
def test_first_hashes_match_iff_terms_in_idf_band_match(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    texts = make_background_texts()
    texts += [
        ", ".join(text.upper().split()[:1:-1]) + f" new{i}"
        for i, text in enumerate(texts[:20])
    ]
    texts += [text.rsplit(" ", 1)[0] for text in texts[:20]]
    terms = [set(text.lower().replace(",", "").split()) for text in texts]
    doc_freqs = Counter(term for doc_terms in terms for term in doc_terms)
    band_terms = [
        frozenset(
            t
            for t in doc_terms
            if BAND[0] <= math.log(len(texts) / doc_freqs[t]) <= BAND[1]
        )
        for doc_terms in terms
    ]
    first_hashes = [
        fingerprint.split(":")[0] for fingerprint in compute_fingerprints(spark, texts)
    ]
    assert (
        len(set(first_hashes))
        == len(set(band_terms))
        == len(set(zip(first_hashes, band_terms)))
        == 220
    )


@pytest.mark.parametrize("replaced", [0, 2, 30, 60])
def test_mean_similarity_matches_random_subset_expectation(spark, replaced):
    texts = make_background_texts()
    terms = [text.split()[2:] for text in texts]
    variants = [
        doc_terms[replaced:] + other_terms[:replaced]
        for doc_terms, other_terms in zip(terms, terms[100:])
    ]
    fingerprints = compute_fingerprints(spark, texts + list(map(" ".join, variants)))
    pairs = spark.createDataFrame(
        list(zip(fingerprints, fingerprints[200:])), "a string, b string"
    )

    def expected_similarity(a: set, b: set) -> float:
        n_matching, n_empty = (
            sum((1 - 0.5**n) ** len(term_set) for n in SUBSET_HALVINGS)
            for term_set in (a ^ b, a | b)
        )
        return (n_matching - n_empty) / (len(SUBSET_HALVINGS) - n_empty)

    expected = sum(
        expected_similarity(set(a), set(b)) for a, b in zip(terms, variants)
    ) / len(variants)
    assert pairs.agg(F.avg(fingerprint_similarity("a", "b"))).first()[
        0
    ] == pytest.approx(expected, abs=0.02)


def test_short_and_edge_case_texts_are_fingerprinted_consistently(spark):
    edge_cases = [
        None,
        "",
        "?!",
        "Hello big world",
        "hello big world!",
        "hello big",
        "x " * 200_000,
    ]
    *_, null, empty, punctuation, short, reformatted, shorter, long = (
        compute_fingerprints(spark, make_background_texts() + edge_cases)
    )
    assert (
        compute_similarities(spark, null, [empty, punctuation, short, long])
        == [1, 0, 0, 0]
        and short == reformatted != shorter
    )


def test_adding_one_word_preserves_similarity_with_few_lexicon_terms(spark):
    def make_text(prefix: str, n_lexicon_terms: int) -> str:
        return " ".join(
            [
                *(f"{prefix}{n}" for n in range(200)),
                *(f"wörd{n}" for n in range(n_lexicon_terms)),
            ]
        )

    docs = documents(
        spark,
        enumerate(
            [make_text("seldom", 5), *(make_text("scarce", n) for n in range(30))]
        ),
    )
    result = fingerprint_documents(
        docs, build_lexicon(documents(spark, enumerate(make_background_texts())), BAND)
    )
    unrelated, *variants = (row.fingerprint for row in sorted(result.collect()))
    adjacent_pairs = spark.createDataFrame(
        list(pairwise(variants)), "a string, b string"
    )
    assert (
        adjacent_pairs.agg(F.min(fingerprint_similarity("a", "b"))).first()[0]
        > 0.4
        > 0.2
        > compute_similarities(spark, unrelated, variants[5:6])[0]
    )


@pytest.mark.parametrize("large", [False, True])
def test_hashes_map_one_to_one_to_reference_term_subsets(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    texts = make_background_texts() + [
        " ".join(f"wörd{n * size}" for n in range(size))
        for size in (3, 20, 90, 90, 300)
    ]
    docs = documents(spark, [(len(text), text) for text in texts])
    lexicon = build_lexicon(docs, BAND)
    vocabulary = docs.select(F.explode(F.split("text", " ")).alias("word"))
    word_hashes = dict(vocabulary.select("word", F.xxhash64("word")).collect())
    lexicon_rows = {*lexicon.table.collect()}
    hash_subset_pairs = set()
    for text, fingerprint in (
        result := fingerprint_documents(docs, lexicon, ["text"]).collect()
    ):
        terms = sorted(
            {word_hashes[word] for word in text.split()},
            key=lambda term: ((term,) not in lexicon_rows, term),
        )
        selected_terms = terms[
            : max(
                16,
                math.ceil(len(terms) / 5),
                sum((term,) in lexicon_rows for term in terms),
            )
        ]
        for index, (halvings, subset_hash) in enumerate(
            zip(SUBSET_HALVINGS, fingerprint.split(":"), strict=True)
        ):
            mask, value = subset_bitmask(index, halvings)
            assert mask.bit_count() == halvings
            hash_subset_pairs.add(
                (
                    subset_hash,
                    frozenset(term for term in selected_terms if term & mask == value),
                )
            )
    assert len(result) == len(texts) and ("", frozenset()) in hash_subset_pairs
    assert (
        len(hash_subset_pairs)
        == len({subset_hash for subset_hash, _ in hash_subset_pairs})
        == len({subset for _, subset in hash_subset_pairs})
    )


def test_lexicon_lookup_does_not_explode_terms(spark):
    docs = documents(spark, enumerate(make_background_texts()))
    assert "Generate" not in get_executed_plan(
        fingerprint_documents(docs, build_lexicon(docs))
    )


@pytest.mark.parametrize("added", [0, 1, 6])
def test_cluster_covering_a_third_of_rows_still_matches(spark, added):
    # Build the cluster from copies of one synthetic text, each with a few background words appended.
    rng = random.Random(12)
    background = make_background_texts()
    shared_words = [f"notice{n}" for n in range(80)]
    cluster = [
        shared_words + [f"wörd{n}" for n in rng.sample(range(600), added)]
        for _ in range(100)
    ]
    uppercased = ", ".join(cluster[0]).upper()
    half_overlap = " ".join(shared_words[:40] + background[0].split()[:30])
    docs = documents(
        spark,
        enumerate([uppercased, half_overlap, *map(" ".join, cluster), *background]),
    )
    lexicons = build_lexicon(docs), build_lexicon(
        docs.where("doc_id NOT BETWEEN 12 AND 101")
    )
    fingerprints, small_cluster_fingerprints = (
        [row[1] for row in sorted(fingerprint_documents(docs, lexicon).collect())]
        for lexicon in lexicons
    )
    assert fingerprints[2:102] == small_cluster_fingerprints[2:102]
    uppercased_score, half_overlap_score, _, *member_scores = compute_similarities(
        spark, fingerprints[2], fingerprints[:12]
    )
    assert uppercased_score == 1 and min(half_overlap_score, *member_scores) > max(
        compute_similarities(spark, fingerprints[2], fingerprints[-10:])
    )


def test_duplicates_do_not_evict_lexicon_terms(spark):
    texts = make_background_texts()
    dfs = (
        documents(spark, enumerate(corpus_texts))
        for corpus_texts in (texts, texts + texts[:1] * 2000)
    )
    baseline_terms, terms_with_duplicates = (
        {row.term for row in build_lexicon(docs, BAND).table.collect()} for docs in dfs
    )
    assert baseline_terms and baseline_terms <= terms_with_duplicates


def test_out_of_lexicon_texts_match_their_near_duplicates(spark):
    original, unrelated = (
        " ".join(f"{prefix}{n}" for n in range(40)) for prefix in ("scarce", "seldom")
    )
    texts = [
        original,
        original.upper(),
        unrelated,
        *(f"{original} more{n}" for n in range(3)),
    ]
    reference, *others = compute_fingerprints(
        spark, texts + make_background_texts() * 2
    )[: len(texts)]
    uppercased_score, unrelated_score, *near_duplicate_scores = compute_similarities(
        spark, reference, others
    )
    assert (
        uppercased_score == 1
        and 0.5 < sum(near_duplicate_scores) / 3 < 1
        and unrelated_score == 0
    )


def test_handles_null_keys_duplicate_keys_and_empty_input(spark):
    docs = documents(spark, [(None, "a"), (None, "b"), (1, "a"), (1, "a")])
    assert Counter(
        row.doc_id for row in fingerprint_documents(docs, build_lexicon(docs)).collect()
    ) == {None: 2, 1: 2}
    assert compute_fingerprints(spark, []) == []
