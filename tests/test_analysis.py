import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from broadsheet.functions import analyzer as analyzer_module
from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.porter import stem
from broadsheet.functions.text import full_text, link_targets, published_month, section
from broadsheet.operators.analysis import (
    analyze_queries,
    document_terms,
    lead_paragraphs,
    remove_stopwords,
    stem_corpus,
    tokenize_corpus,
)
from tests.support.rows import (
    article,
    articles,
    paragraph,
    queries,
    collect_sorted_rows,
    table,
)

STOPWORDS = frozenset({"the", "of", "be"})
# U+212A and U+0130 lower-case to ASCII letters, but are not ASCII and so must separate tokens.
WORDS = [
    "The",
    "of",
    "being",
    "PONIES",
    "pony",
    "hop",
    "hopping",
    "it’s",
    "café",
    "a_b",
    "2022",
    "📰",
    "Kb",
    "İx",
]


def extract_reference_terms(text):
    return [
        stem(token)
        for token in map(str.lower, re.findall("[A-Za-z0-9]+", text or ""))
        if token not in STOPWORDS
    ]


@pytest.fixture
def texts(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = random.Random(1)
    random_texts = [
        rng.choice([" ", ", ", "\n"]).join(rng.choices(WORDS, k=rng.randrange(12)))
        for _ in range(60)
    ]
    return table(
        spark,
        "key int, text string",
        enumerate([None, None, None, "", " ", "the of", *random_texts]),
    ).coalesce(2)


def test_terms_match_reference(texts):
    for row in texts.select(
        "text", Analyzer(STOPWORDS).terms("text").alias("terms")
    ).collect():
        assert row.terms == extract_reference_terms(row.text)


@pytest.mark.parametrize("only", [None, {"poni", "be", "s", "absent"}, set()])
def test_counts_and_positions_match_reference(texts, only):
    for row in texts.select(
        "text", Analyzer(STOPWORDS).counts("text", only, positions=True).alias("found")
    ).collect():
        terms = extract_reference_terms(row.text)
        expected = {
            term: (
                tf,
                [position for position, other in enumerate(terms) if other == term],
            )
            for term, tf in Counter(terms).items()
            if only is None or term in only
        }
        assert row.found.dl == len(terms)
        assert {
            entry.term: (entry.tf, entry.positions) for entry in row.found.counts
        } == expected


def test_tokenize_remove_stopwords_and_stem_pipeline_matches_reference(spark, texts):
    stop_words_df = table(
        spark, "word string", [(word,) for word in [*STOPWORDS, "the"]]
    )
    stemmed_rows = collect_sorted_rows(
        stem_corpus(
            remove_stopwords(tokenize_corpus(texts, "key", "text"), stop_words_df)
        )
    )
    expected = [
        (key, term)
        for key, text in collect_sorted_rows(texts)
        for term in extract_reference_terms(text)
    ]
    assert [(key, term) for key, _, _, term in stemmed_rows] == expected


def test_custom_token_pattern(spark):
    df = table(spark, "key int, text string", [(1, "Cafés of Zürich"), (2, None)])
    assert collect_sorted_rows(tokenize_corpus(df, "key", "text", r"\p{L}+")) == [
        (1, 0, "cafés"),
        (1, 1, "of"),
        (1, 2, "zürich"),
    ]
    assert collect_sorted_rows(
        df.select(Analyzer(STOPWORDS, r"\p{L}+").terms("text"))
    ) == [([],), (["café", "zürich"],)]


def test_lead_paragraphs_are_first_five_non_null_paragraph_blocks(spark):
    skipped_blocks = [
        None,
        paragraph(None),
        {"subtype": "Paragraph", "content": "x"},
        {"content": "x"},
        {"fullcaption": "x"},
    ]
    blocks = [
        *skipped_blocks,
        *map(paragraph, ["one", "", "three", "three", "<b>five</b>", "six"]),
    ]
    articles_df = articles(
        spark,
        article("a", None, contents=blocks),
        article("b", "Head", contents=None),
        article("c", ""),
    )
    assert collect_sorted_rows(lead_paragraphs(articles_df)) == [
        ("a", ["one", "", "three", "three", "<b>five</b>"]),
        ("b", []),
        ("c", []),
    ]
    assert collect_sorted_rows(
        document_terms(articles_df, Analyzer(stemmed=False))
    ) == [
        ("a", ["one", "three", "three", "b", "five", "b"], 6),
        ("b", ["head"], 1),
        ("c", [], 0),
    ]


def test_analyze_queries_counts_repeated_terms_and_drops_queries_without_terms(spark):
    query_terms_df = analyze_queries(
        queries(spark, "Ponies of the pony hop", "the of", ""), Analyzer(STOPWORDS)
    )
    assert collect_sorted_rows(query_terms_df) == [
        ("Ponies of the pony hop", "hop", 1, 3),
        ("Ponies of the pony hop", "poni", 2, 3),
    ]


def test_full_text_strips_html_tags_per_block(spark):
    blocks = [
        paragraph("a<b\nc>d < e"),
        paragraph("f > g &amp;"),
        None,
        {"fullcaption": "<i>h</i>"},
    ]
    terms_df = articles(spark, article("a", "t<x>u", contents=blocks)).select(
        Analyzer().terms(full_text())
    )
    assert terms_df.first()[0] == ["t", "u", "a", "d", "e", "f", "g", "amp", "h"]


def test_extracts_section_and_link_targets(spark):
    blocks = [
        None,
        {"type": "kicker"},
        {"type": "kicker", "content": "Late"},
        paragraph('href="u#1" href="u" href="v'),
    ]
    rows = (
        article("a", "", contents=blocks),
        article("b", "", contents=blocks[2:3]),
        article("c", ""),
    )
    actual = collect_sorted_rows(
        articles(spark, *rows).select("id", section(), link_targets())
    )
    assert actual == [("a", None, ["u"]), ("b", "Late", []), ("c", None, [])]


def test_published_month_uses_utc_and_handles_extreme_timestamps(spark, configure):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    dates_df = table(
        spark,
        "published_date bigint",
        [(None,), (-(2**63),), (-1,), (0,), (1,), (2**63 - 1,)],
    )
    months = collect_sorted_rows(
        dates_df.select("published_date", published_month().cast("string"))
    )
    expected = [
        None,
        "-5473845-12-01",
        "1969-12-01",
        None,
        "1970-01-01",
        "+5477784-01-01",
    ]
    assert [month for _, month in months] == expected


def test_rejects_oversized_stop_word_list(spark, monkeypatch):
    monkeypatch.setattr(analyzer_module, "MAX_STOP_WORDS", 3)
    with pytest.raises(ValueError, match="at most 3 stop words"):
        Analyzer.from_table(
            spark.range(4).select(F.col("id").cast("string").alias("word"))
        )
