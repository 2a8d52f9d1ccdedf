import math
import random

import pytest

from broadsheet import Analyzer, InvalidCorpusError, Search, rank_documents
from broadsheet.functions.relevance import term_score
from broadsheet.operators.corpus import corpus_stats
from broadsheet.operators.diagnostics import explain_empty_queries
from broadsheet.operators.ranking import nest_rankings
from broadsheet.operators.skipping import should_skip_blocks
from tests.support.rows import article, articles, queries, collect_sorted_rows, table

MATCH_SCHEMA = "tf bigint, dl bigint, n_docs bigint, total_terms bigint, occurrences bigint, batch_uses bigint"

# Expected scores in compat mode (integer arithmetic): (n_docs, avgdl, collection frequency) -> [(tf, dl, score)].
KNOWN_SCORES = {
    (5000, 159, 3): [
        (1, 164, 5.916600869966506),
        (1, 168, 5.9012051470397715),
        (1, 170, 5.893625114685393),
    ],
    (5000, 159, 5): [
        (3, 220, 8.599369624794416),
        (1, 143, 5.640024260606069),
        (1, 220, 5.36081563719126),
    ],
    (72600, 160, 100): [
        (15, 243, 10.748606411795436),
        (11, 163, 10.529664871674026),
        (10, 193, 10.502676105000377),
        (10, 216, 10.491292794472352),
        (11, 124, 10.354974138398347),
        (8, 154, 10.312161313262514),
        (8, 166, 10.307130523557452),
        (10, 112, 10.278724133333416),
        (7, 128, 10.178352160787986),
        (8, 249, 10.172151325907661),
    ],
}


@pytest.fixture(scope="module")
def corpus(spark):
    return articles(
        spark,
        article("d1", "Cricket cup final", "cricket bat cricket pitch"),
        article("d2", "Cricket cup finals", "cricket crowd park rain"),
        article("d3", None, "cricket frog pond night"),
        article("d4", "Bank profit report", "bank stock market bond fund"),
        article("d5", "Storm alert", "wind rain flood road town"),
        article("d6", "Golf cup", "golf club green"),
        article("d7", "", ""),
        article("d8", "Film award", "film star film fan film plot film set film"),
    ).coalesce(2)


def pages(results, *keys):
    hits_by_key = {}
    for *key, _, docid, score in collect_sorted_rows(
        results, *keys, "rank", "docid", "score"
    ):
        hits_by_key.setdefault(tuple(key), []).append((docid, round(score, 6)))
    return hits_by_key


def compute_compat_scores(spark, *matches):
    return [
        row[0]
        for row in table(spark, MATCH_SCHEMA, matches)
        .select(term_score("compat"))
        .collect()
    ]


def test_known_scores(spark):
    cases = [(stats, hit) for stats, hits in KNOWN_SCORES.items() for hit in hits]
    # Set the total length so the mean is just below avgdl + 1; integer division must truncate it to avgdl.
    matches = [
        (tf, dl, n, (avgdl + 1) * n - 1, cf, 1) for (n, avgdl, cf), (tf, dl, _) in cases
    ]
    assert compute_compat_scores(spark, *matches) == pytest.approx(
        [hit[2] for _, hit in cases], abs=1e-12
    )


def test_score_edge_cases(spark):
    negative, tf_equals_dl, vetoed, zero_avgdl, large_counts = compute_compat_scores(
        spark,
        (1, 100, 8, 48, 6, 1),
        (1, 1, 1000, 100_000, 1, 1),
        (1, 5, 8, 48, 6, 2),
        (1, 2, 8, 7, 1, 1),
        (40_000, 50_000, 10**11, 10**14, 10**13, 10**7),
    )
    assert negative < 0
    assert tf_equals_dl == pytest.approx(4.815e-10, rel=1e-3)
    assert vetoed == zero_avgdl == large_counts == -math.inf


def test_corpus_stats_include_all_articles(spark, corpus):
    search = Search.prepare(corpus, queries(spark, "zebra"), Analyzer())
    assert collect_sorted_rows(corpus_stats(search.corpus.documents)) == [
        (8, 49, 6, 6.125)
    ]
    assert search.top().isEmpty()


def test_default_search(spark, corpus):
    assert pages(
        rank_documents(
            corpus, queries(spark, "the cricket cup", "bank zebra", "", "the of")
        ),
        "query",
    ) == {
        ("the cricket cup",): [("d2", 0.632765), ("d6", 0.388451), ("d3", 0.239511)],
        ("bank zebra",): [("d4", 0.636389)],
    }


def test_batched_queries_affect_each_other_only_in_compat_mode(spark, corpus):
    batch = queries(spark, "cricket", "cricket cup", "film film", "zebra", "?")
    search = Search.prepare(corpus, batch, Analyzer())
    assert pages(search.top_by_mode("compat", "exact"), "mode", "query") == {
        ("compat", "cricket cup"): [("d6", 0.388451)],
        ("exact", "cricket"): [("d2", 0.685003), ("d3", 0.604118)],
        ("exact", "cricket cup"): [
            ("d2", 0.790104),
            ("d6", 0.459617),
            ("d3", 0.302059),
        ],
        ("exact", "film film"): [("d8", 0.442183)],
    }
    assert collect_sorted_rows(explain_empty_queries(search, batch)) == [
        ("?", 0, 0, 0, 0, 0, "no_terms"),
        ("cricket", 1, 0, 3, 3, 0, "all_vetoed"),
        ("cricket cup", 2, 0, 4, 3, 1, "ok"),
        ("film film", 2, 0, 1, 1, 0, "all_vetoed"),
        ("zebra", 1, 1, 0, 0, 0, "no_match"),
    ]


def test_duplicate_query_is_ranked_once_and_counted_twice(spark, corpus):
    search = Search.prepare(corpus, queries(spark, "frog", "frog"), Analyzer())
    assert collect_sorted_rows(
        search.matches, "query", "docid", "qtf", "batch_uses"
    ) == [("frog", "d3", 1, 2)]


def test_ranking_options(spark, corpus):
    def get_ranked_ids(**options):
        results = rank_documents(corpus, queries(spark, "cricket"), **options)
        return [docid for _, docid in collect_sorted_rows(results, "rank", "docid")]

    assert get_ranked_ids(threshold=0.01, k=2, mode="bm25") == ["d1", "d2"]
    assert get_ranked_ids(paragraphs=0, mode="exact") == ["d1"]
    assert get_ranked_ids(analyzer=Analyzer(frozenset({"cricket"}))) == []
    with pytest.raises(ValueError, match="unknown scoring mode"):
        get_ranked_ids(mode="fast")


@pytest.mark.parametrize("mode", ["compat", "exact", "bm25"])
def test_block_skipping_on_frequent_terms_matches_exhaustive_search(
    spark, configure, mode
):
    rng = random.Random(12)
    words = ["news"] * 9 + ["flood"] * 9 + [f"name{n}" for n in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(2, 9))) for _ in range(300)]
    rows = [article(f"a{n}", None, text) for n, text in enumerate(texts)]
    rows += [
        article(f"copy{n}", "Flood flood flood", "a b c d e f g h i j k")
        for n in range(40)
    ]
    rows += [article(f"filler{n}", "one two three four five") for n in range(8000)]
    batch = queries(
        spark,
        "news",
        "news flood",
        *(f"{word} name{n}" for word in ("news", "flood") for n in range(12)),
    )
    baseline = Search.prepare(articles(spark, *rows), batch, Analyzer())
    expected = pages(baseline.top(mode, k=5), "query")
    assert not should_skip_blocks(baseline.weights)

    configure("spark.broadsheet.skippingMatches", 100)
    skipping_search = Search(baseline.corpus, baseline.batch)
    assert should_skip_blocks(skipping_search.weights)
    assert (
        len(expected) == 26
        and pages(skipping_search.top(mode, k=5), "query") == expected
    )
    top_hits = skipping_search.leading(mode, k=5)
    assert (
        top_hits.scores.count() < baseline.scores(mode).count() / 3
        and not top_hits.cut_short.isEmpty()
    )


def test_counts_do_not_overflow(spark):
    search = Search.prepare(
        articles(spark, article("a", "x", "word " * 40_000)),
        queries(spark, "word"),
        Analyzer(),
    )
    assert collect_sorted_rows(search.matches, "tf", "dl") == [(40_000, 40_001)]


@pytest.mark.parametrize(
    ("docid", "message"), [(None, "null"), ("a", "'a' is repeated")]
)
def test_rejects_null_or_duplicate_ids(spark, docid, message):
    with pytest.raises(InvalidCorpusError, match=message):
        rank_documents(
            articles(spark, article("a", "one"), article(docid, "two")),
            queries(spark, "three"),
        )


def test_nested_rankings_include_full_articles(spark, corpus):
    hits = [("q", 2, "d1", 1.0), ("q", 1, "d6", 2.0)]
    results = table(spark, "query string, rank int, docid string, score double", hits)
    (ranking,) = nest_rankings(results, corpus).collect()
    assert [(hit.rank, hit.docid, hit.score) for hit in ranking.hits] == [
        (1, "d6", 2.0),
        (2, "d1", 1.0),
    ]
    assert ranking.hits[0].article.contents[0].content == "golf club green"
