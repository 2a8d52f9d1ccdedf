"""Test that large query batches are scored within the article partitions. Articles and requests are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from broadsheet import Analyzer, Search
from broadsheet.operators import skipping
from broadsheet.operators.replay import replay_daily_search
from broadsheet.plans.indexing import article_retrievability
from broadsheet.sources.schemas import TABLE_SCHEMAS
from tests import test_conjunctions as conjunctions
from tests import test_skipping as keywords
from tests.scaling.archive import COMMON_REQUESTS, UNTITLED_ARCHIVE
from tests.support.plain_search import PlainSearch
from tests.support.plans import record_scoring_shuffles
from tests.support.rows import (
    article,
    articles,
    make_delivery,
    feed,
    queries,
    collect_sorted_rows,
    table,
    write_tables,
)


@pytest.fixture
def every_batch_large(monkeypatch):
    monkeypatch.setattr(skipping, "_LARGE_BATCH_TERMS", 0)


def test_common_term_requests_shuffle_postings_but_not_matches(
    spark, tmp_path, configure, monkeypatch
):
    data_dir = write_tables(
        tmp_path, {"articles": UNTITLED_ARCHIVE, "search_requests": COMMON_REQUESTS}
    )
    expected = collect_sorted_rows(article_retrievability(spark, data_dir))
    shuffle_keys = record_scoring_shuffles(monkeypatch)
    configure("spark.broadsheet.broadcastBytes", 16_000)
    configure("spark.broadsheet.skippingMatches", 0)
    assert (
        expected
        and collect_sorted_rows(article_retrievability(spark, data_dir)) == expected
    )
    assert shuffle_keys == {"docid"}


def test_tasks_emit_only_top_hits_for_correlated_terms(spark, every_batch_large):
    texts = [
        "storm flood " + "filler " * (n // 4) if n % 4 == 0 else "calm " * 150
        for n in range(8000)
    ]
    rows = [article(f"a{n}", None, text) for n, text in enumerate(texts)]
    top_hits = Search.prepare(
        articles(spark, *rows), queries(spark, "storm flood"), Analyzer()
    ).leading("exact")
    actual_ids = {docid for (docid,) in collect_sorted_rows(top_hits.scores, "docid")}
    reference_ids = [
        docid for docid, _ in PlainSearch(rows, [], set()).hits("storm flood", "exact")
    ]
    assert 10 <= len(actual_ids) < len(reference_ids) / 10 and actual_ids == set(
        reference_ids[: len(actual_ids)]
    )
    assert collect_sorted_rows(top_hits.cut_short) == [("storm flood",)]


@pytest.mark.parametrize("mode", ["exact", "compat"])
def test_large_batch_keyword_search_matches_reference(spark, every_batch_large, mode):
    rows = keywords.ARCHIVE + keywords.DUPLICATE_ARTICLES
    search = Search.prepare(
        articles(spark, *rows), queries(spark, *keywords.QUERIES), Analyzer()
    )
    keywords.assert_plain_pages(
        search.top(mode, skip_blocks=True), rows, keywords.QUERIES, mode
    )


def test_large_batch_phrase_search_matches_reference(spark, every_batch_large):
    rows = conjunctions.ARCHIVE
    query_texts = ["storm flood", "flood flood", "rain dam", "storm nothing"]
    result_df = conjunctions.run_phrase_search(spark, rows, query_texts)
    conjunctions.assert_results_match_reference(
        result_df,
        PlainSearch(rows, query_texts, set()),
        "exact",
        conjunctions.occurrences,
    )


def test_large_batch_replay_ranks_article_versions_as_of_each_day(
    spark, configure, every_batch_large
):
    requests = [
        (n, time + timedelta(days=n // 4), text)
        for n, (_, time, text) in enumerate(COMMON_REQUESTS[:4] * 3)
    ]
    requests_df = table(spark, TABLE_SCHEMAS["search_requests"], requests)
    revised_articles = [
        article(f"a{n % 4}", f"name{n}", f"{requests[n][2]} " * 3 + "late " * 20)
        for n in range(9)
    ]
    revisions_df = feed(
        spark, *(make_delivery(n, 5 * n, row) for n, row in enumerate(revised_articles))
    )

    def run_replay():
        result_df = replay_daily_search(
            articles(spark, *UNTITLED_ARCHIVE), revisions_df, requests_df, Analyzer()
        )
        return collect_sorted_rows(result_df.withColumn("score", F.round("score", 9)))

    expected = run_replay()
    configure("spark.broadsheet.skippingMatches", 0)
    assert expected and run_replay() == expected
