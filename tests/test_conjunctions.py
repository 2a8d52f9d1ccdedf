"""Test that phrase and all-terms queries match the reference search while pruning postings. Articles are synthetic."""

import random

import pytest

from broadsheet import Analyzer, Search
from broadsheet.functions.relevance import SCORING_MODES
from broadsheet.operators import phrases
from broadsheet.operators.corpus import Corpus
from broadsheet.operators.index import InvertedIndex
from tests.support.plain_search import PlainSearch
from tests.support.rows import (
    article,
    articles,
    make_delivery,
    feed,
    queries,
    collect_sorted_rows,
)


def make_shuffled_article(docid: str, **word_probabilities: float) -> dict:
    """Build an article containing each word with the given probability, sometimes wrapped in "first" and "last"."""
    rng = random.Random(docid)
    words = [
        word
        for word, probability in word_probabilities.items()
        if rng.random() < probability
        for _ in range(1 + int(rng.expovariate(1)))
    ]
    words += ["filler"] * rng.randint(5, 30)
    rng.shuffle(words)
    body_words = ["first", *words, "last"] if rng.random() < 0.4 else words
    return article(
        docid, "".join(rng.choices("bcdfghjklmnpqrtvwxz", k=9)), " ".join(body_words)
    )


ARCHIVE = [
    make_shuffled_article(f"a{n}", storm=0.3, flood=0.3, rain=0.6, dam=0.01)
    for n in range(6000)
]
DUPLICATE_ARTICLES = [
    article(f"copy{n}", "Storm flood", "storm flood " * 4 + "filler " * 20)
    for n in range(500)
]
QUERIES = [
    "storm",
    "storm flood",
    "flood flood",
    "rain dam",
    "dam filler storm",
    "first last",
    "storm nothing",
    "",
]


def occurrences(plain: PlainSearch, query: str, docid: str) -> int:
    phrase = plain.terms(query)
    terms = plain.terms(plain.text(plain.articles[docid]))
    return sum(
        terms[start : start + len(phrase)] == phrase for start in range(len(terms))
    )


def holds_all(plain: PlainSearch, query: str, docid: str) -> bool:
    return set(plain.terms(query)) <= plain.counts[docid].keys()


def assert_results_match_reference(
    actual, plain: PlainSearch, mode: str, match_fn
) -> None:
    hits_by_query = {
        q: [hit for hit in plain.hits(q, mode) if match_fn(plain, q, hit[0])]
        for q in plain.queries
    }
    expected = [
        (query, *row)
        for query in hits_by_query
        for row in plain.walk(hits_by_query[query])
    ]
    actual = collect_sorted_rows(actual)
    assert expected and [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
    assert all(
        count == match_fn(plain, row[0], row[2]) for row in actual for count in row[5:]
    )


def run_phrase_search(spark, rows, query_texts):
    batch = phrases.analyze_phrases(queries(spark, *query_texts), Analyzer())
    corpus = Corpus.analyze(
        articles(spark, *rows), Analyzer(), only=batch.vocabulary, positions=True
    )
    return phrases.phrase_search(corpus, batch, skip_blocks=True)


@pytest.mark.parametrize(
    ("mode", "skip_blocks"),
    [*((mode, True) for mode in SCORING_MODES), ("exact", False)],
)
def test_all_terms_search_matches_reference(spark, mode, skip_blocks):
    search = Search.prepare(
        articles(spark, *ARCHIVE), queries(spark, *QUERIES), Analyzer()
    )
    result_df = search.top(mode, all_terms=True, skip_blocks=skip_blocks)
    assert_results_match_reference(
        result_df, PlainSearch(ARCHIVE, QUERIES, set()), mode, holds_all
    )


def test_phrase_search_matches_reference(spark):
    rows = ARCHIVE + DUPLICATE_ARTICLES
    assert_results_match_reference(
        run_phrase_search(spark, rows, QUERIES),
        PlainSearch(rows, QUERIES, set()),
        "exact",
        occurrences,
    )


@pytest.mark.parametrize(
    ("phrase", "share"), [("storm dam", 0.03), ("storm flood", 0.35)]
)
def test_phrase_search_skips_most_position_comparisons_for_common_terms(
    spark, monkeypatch, phrase, share
):
    rows = [
        make_shuffled_article(f"a{n}", storm=0.3, flood=0.3, dam=0.005)
        for n in range(30_000)
    ]
    reference = PlainSearch(rows, [phrase], set())
    compared_counts = []
    original_phrase_hits = phrases._phrase_hits
    monkeypatch.setattr(
        phrases,
        "_phrase_hits",
        lambda df: compared_counts.append(df.count()) or original_phrase_hits(df),
    )
    assert_results_match_reference(
        run_phrase_search(spark, rows, [phrase]), reference, "exact", occurrences
    )
    assert len(compared_counts) == 1 and compared_counts[0] < share * sum(
        reference.df[term] for term in phrase.split()
    )


@pytest.mark.parametrize("rows", [[], ARCHIVE[:50]])
def test_phrases_with_unknown_terms_return_no_results(spark, rows):
    assert run_phrase_search(spark, rows, ["storm nothing", "nothing", ""]).isEmpty()


def test_phrase_search_matches_reference_after_index_update(spark, tmp_path):
    index = InvertedIndex.build(articles(spark, *ARCHIVE), Analyzer(), tmp_path)
    query_texts = ["storm flood", "rain dam"]
    upserts = [
        *(make_shuffled_article(f"a{n}", rain=1, dam=0.1) for n in range(300)),
        article("new", "Late", "storm flood today"),
    ]
    index.update(
        feed(
            spark,
            *(
                make_delivery(delivery_id, 1, row)
                for delivery_id, row in enumerate(upserts)
            ),
        )
    )
    batch = phrases.analyze_phrases(queries(spark, *query_texts), index.analyzer)
    result_df = phrases.phrase_search(index.corpus(batch), batch, skip_blocks=True)
    assert_results_match_reference(
        result_df,
        PlainSearch(ARCHIVE + upserts, query_texts, set()),
        "exact",
        occurrences,
    )
