"""Tests on synthetic articles that block skipping matches the Python reference search and prunes most postings."""

import random

import pytest
from pyspark.sql import functions as F

from broadsheet import Analyzer, Search
from broadsheet.functions.relevance import SCORING_MODES, score_bound, term_score
from broadsheet.learning.reranking import article_fields, candidates
from broadsheet.operators.blocks import compute_block_stats, with_block_id
from broadsheet.operators.diversity import diverse_top_k
from broadsheet.operators.index import InvertedIndex
from broadsheet.operators.scoring import query_scores
from broadsheet.operators.skipping import BlockSkipper
from tests.support.plain_search import PlainSearch
from tests.support.plans import measure_bytes_read
from tests.support.rows import (
    article,
    articles,
    make_delivery,
    feed,
    queries,
    collect_sorted_rows,
    table,
)


def make_random_article(docid: str, **word_probs: float) -> dict:
    """Generate an article containing each word with the given probability.

    Each further occurrence of an included word has a probability of about one third.
    """
    rng = random.Random(docid)
    words = [
        word
        for word, p in word_probs.items()
        if rng.random() < p
        for _ in range(1 + int(rng.expovariate(1)))
    ]
    title = "".join(rng.choices("bcdfghjklmnpqrtvwxz", k=9))
    return article(docid, title, " ".join(words + ["filler"] * rng.randint(10, 60)))


ARCHIVE = [
    make_random_article(f"a{n}", storm=0.3, flood=0.3, rain=0.9, dam=0.004)
    for n in range(6000)
]
DUPLICATE_ARTICLES = [
    article(f"copy{n}", "Storm flood", "storm flood " * 7 + "filler " * 60)
    for n in range(300)
]
QUERIES = [
    "storm",
    "storm flood",
    "flood flood dam",
    "rain",
    "rain dam storm",
    "dam",
    "filler storm",
    "nothing",
]


def assert_plain_pages(actual, rows, query_texts, mode: str) -> None:
    expected = PlainSearch(rows, query_texts, set()).run(mode)
    actual = collect_sorted_rows(actual, "query", "rank", "docid", "score")
    assert expected and [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


@pytest.mark.parametrize("mode", SCORING_MODES)
def test_posting_scores_do_not_exceed_block_upper_bound(spark, mode):
    lengths = spark.range(1, 400).selectExpr(
        "if(id < 300, id, bigint(pow(1.04, id))) AS dl"
    )
    postings = lengths.selectExpr(
        "dl",
        "explode(concat(sequence(1, least(dl, 60)), array(dl div 2 + 1, dl))) AS tf",
    )
    stats_schema = "term string, df long, occurrences long, n_docs long, total_terms long, batch_uses long"
    terms = [
        (f"t{n}", min(n, 10**6), n, 10**6, 2 * 10**8, 2)
        for n in (1, 5000, 400_000, 900_000, 10**8)
    ]
    matches = postings.withColumn(
        "term", F.explode(F.lit([term for term, *_ in terms]))
    )
    blocks = compute_block_stats(matches).join(
        table(spark, stats_schema, terms), "term"
    )
    scored = with_block_id(matches).join(blocks, ["term", "block"])
    slack = score_bound(mode) - F.greatest(term_score(mode), F.lit(0))
    min_slack, mean_slack = scored.agg(F.min(slack), F.avg(slack)).first()
    assert min_slack > -1e-13 and mean_slack < 0.6


@pytest.mark.parametrize("mode", SCORING_MODES)
def test_results_match_reference_search(spark, mode):
    search = Search.prepare(
        articles(spark, *ARCHIVE, *DUPLICATE_ARTICLES),
        queries(spark, *QUERIES),
        Analyzer(),
    )
    assert_plain_pages(
        search.top(mode, skip_blocks=True), ARCHIVE + DUPLICATE_ARTICLES, QUERIES, mode
    )


@pytest.mark.parametrize(("n_reprints", "share"), [(0, 0.2), (60, 0.5)])
def test_skips_most_postings_of_two_frequent_terms(spark, n_reprints, share):
    rows = [
        make_random_article(f"a{n}", storm=0.3, flood=0.3) for n in range(30_000)
    ] + DUPLICATE_ARTICLES[:n_reprints]
    search = Search.prepare(
        articles(spark, *rows), queries(spark, "storm flood"), Analyzer()
    )
    scored = []

    def record_and_score(matches):
        scored.append(set(collect_sorted_rows(matches, "term", "docid")))
        return query_scores(matches, "exact")

    top_hits = BlockSkipper(
        search.corpus.postings, search.weights, "exact", record_and_score
    ).leading(20)
    assert_plain_pages(
        diverse_top_k(top_hits, search.corpus.titles, window=40),
        rows,
        ["storm flood"],
        "exact",
    )
    assert (
        len(scored) == (2 if n_reprints else 1)
        and len(set().union(*scored)) < share * search.matches.count()
    )


def test_disjoint_terms_need_extra_pass_but_lose_no_hits(spark, configure):
    configure("spark.broadsheet.skippingMatches", 0)
    rows = [
        make_random_article(f"a{n}", **{"storm" if n % 2 else "flood": 0.8})
        for n in range(3000)
    ]
    search = Search.prepare(
        articles(spark, *rows), queries(spark, "storm flood"), Analyzer()
    )
    top_hits = search.leading("bm25")
    assert top_hits.scores.isEmpty()
    assert_plain_pages(
        diverse_top_k(top_hits, search.corpus.titles), rows, ["storm flood"], "bm25"
    )
    expected_ids = [
        docid
        for docid, _ in PlainSearch(rows, [], set()).hits("storm flood", "bm25")[:30]
    ]
    assert collect_sorted_rows(search.ranked("bm25", 30), "rank", "docid") == list(
        enumerate(expected_ids, 1)
    )


def test_results_match_reference_without_broadcast(spark, as_if_large):
    search = Search.prepare(
        articles(spark, *ARCHIVE), queries(spark, *QUERIES[:3]), Analyzer()
    )
    assert_plain_pages(
        search.top("exact", skip_blocks=True), ARCHIVE, QUERIES[:3], "exact"
    )


def test_original_rank_is_correct_with_block_skipping(spark):
    search = Search.prepare(
        articles(spark, *ARCHIVE, *DUPLICATE_ARTICLES),
        queries(spark, "storm flood", "dam"),
        Analyzer(),
    )
    reference = PlainSearch(ARCHIVE + DUPLICATE_ARTICLES, [], set())
    ranked_ids = {
        query: [docid for docid, _ in reference.hits(query, "exact")]
        for query in ("storm flood", "dam")
    }
    results = search.top("exact", skip_blocks=True, original_rank=True).collect()
    assert len(results) == 20 and all(
        ranked_ids[row.query][row.original_rank - 1] == row.docid for row in results
    )


def test_replicated_rankings_fetch_more_hits_independently(spark):
    rows = ARCHIVE + DUPLICATE_ARTICLES
    query_texts = ["storm flood", "dam"]
    search = Search.prepare(
        articles(spark, *rows), queries(spark, *query_texts), Analyzer()
    )
    hits = search.leading("exact").for_each("percent", [0, 50])
    reference = PlainSearch(rows, [], set())
    results = diverse_top_k(
        hits,
        search.corpus.titles,
        threshold="percent / 100",
        keys=["percent", "query"],
        window=40,
    )
    pages = {
        (n, query): reference.walk(reference.hits(query, "exact"), 10, n / 100)
        for n in (0, 50)
        for query in query_texts
    }
    expected = sorted((*key, *row[:2]) for key, page in pages.items() for row in page)
    assert collect_sorted_rows(results, "percent", "query", "rank", "docid") == expected


def test_reranker_features_are_unchanged_by_block_skipping(spark, configure):
    search = Search.prepare(
        articles(spark, *ARCHIVE),
        queries(spark, *QUERIES),
        Analyzer(),
        carry=article_fields(),
    )
    columns = (
        "query",
        "original_rank",
        "docid",
        F.round("coverage", 9),
        F.round("mean_tf", 9),
    )
    expected = collect_sorted_rows(candidates(search), *columns)
    configure("spark.broadsheet.skippingMatches", 0)
    assert expected and collect_sorted_rows(candidates(search), *columns) == expected


def test_stored_block_bounds_remain_valid_after_index_update(spark, tmp_path):
    index = InvertedIndex.build(articles(spark, *ARCHIVE), Analyzer(), tmp_path)
    top_ids = {
        docid
        for query, _, docid, *_ in PlainSearch(ARCHIVE, QUERIES[:2], set()).run("exact")
    }
    changes = [
        *(make_random_article(docid, rain=1) for docid in top_ids),
        article("new", "Late", "storm " * 40 + "filler " * 300),
    ]
    index.update(
        feed(
            spark,
            *(make_delivery(number, 1, row) for number, row in enumerate(changes)),
        )
    )
    search = index.search(queries(spark, *QUERIES))
    assert {file.split("/")[-3] for file in search.corpus.extents.inputFiles()} == {
        "blocks"
    }
    assert_plain_pages(
        search.top("exact", skip_blocks=True), ARCHIVE + changes, QUERIES, "exact"
    )


def test_skipped_index_blocks_are_not_read(spark, tmp_path):
    tf_template = "int(-ln(abs(xxhash64(id, {})) / 1e19))"
    text = f"concat(repeat('storm ', {tf_template.format(1)}), repeat('flood ', {tf_template.format(2)}), repeat('x ', 30))"
    paragraph = f"named_struct('content', {text}, 'subtype', 'paragraph')"
    archive = spark.range(500_000).selectExpr(
        "md5(string(id)) AS id", "'' AS title", f"array({paragraph}) AS contents"
    )
    search = InvertedIndex.build(archive, Analyzer(), tmp_path, positions=False).search(
        queries(spark, "storm flood")
    )
    baseline_bytes = measure_bytes_read(spark, search.scores("exact").count)
    assert (
        measure_bytes_read(spark, lambda: search.leading("exact").scores.count())
        < baseline_bytes / 2
    )
