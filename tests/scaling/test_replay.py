from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from broadsheet import Analyzer
from broadsheet.operators import replay, skipping
from broadsheet.operators.replay import replay_daily_search
from broadsheet.sources.schemas import TABLE_SCHEMAS
from tests.scaling.archive import ARCHIVE, N_POSTINGS, DUPLICATE_ARTICLES
from tests.support.plans import record_scans, record_shuffled_fact_counts
from tests.support.rows import (
    START_TIME,
    article,
    articles,
    make_delivery,
    feed,
    collect_sorted_rows,
    table,
)


def test_request_log_too_large_to_broadcast_shuffles_only_matching_postings(
    spark, configure, monkeypatch
):
    requests = [
        (n, START_TIME + timedelta(days=n % 3), f"name{n % 20} place{n % 7}")
        for n in range(120)
    ]
    requests_df = table(
        spark, TABLE_SCHEMAS["search_requests"], [*requests, (120, START_TIME, "w30")]
    )
    revisions_df = feed(
        spark,
        *(
            make_delivery(n, 5 * n, article(f"a{n % 4}", "Revised", f"name{n} late"))
            for n in range(9)
        ),
    )

    def run_replay():
        result_df = replay_daily_search(
            articles(spark, *ARCHIVE), revisions_df, requests_df, Analyzer()
        )
        return collect_sorted_rows(result_df.withColumn("score", F.round("score", 9)))

    expected = run_replay()
    shuffled_counts = record_shuffled_fact_counts(monkeypatch)
    configure("spark.broadsheet.broadcastBytes", 5000)
    configure("spark.broadsheet.skippingMatches", 0)
    assert expected and run_replay() == expected
    assert max(shuffled_counts) < N_POSTINGS / 10


@pytest.mark.parametrize(("refill_depth", "n_scans"), [(1000, 3), (50, 4)])
def test_large_replay_scans_postings_once_for_statistics_and_once_per_refill(
    spark, configure, monkeypatch, refill_depth, n_scans
):
    query_texts = ["storm", "w30 w40", "w31 w41", "", None]
    requests = [
        (n, START_TIME + timedelta(days=n % 2), query_texts[n // 2]) for n in range(10)
    ]
    requests_df = table(spark, TABLE_SCHEMAS["search_requests"], requests * 2)
    revision = make_delivery(1, 5, article("r00", "Calm again"))
    revisions_df = feed(
        spark,
        revision,
        revision,
        make_delivery(2, 5, "[]"),
        make_delivery(3, 5, article(None, "storm")),
    )
    articles_df = articles(
        spark,
        *({**row, "title": None} for row in ARCHIVE),
        *DUPLICATE_ARTICLES,
        article("blank", None),
    )

    def run_replay():
        result_df = replay_daily_search(
            articles_df, revisions_df, requests_df, Analyzer()
        )
        return collect_sorted_rows(result_df.withColumn("score", F.round("score", 9)))

    expected = run_replay()
    scans = record_scans(monkeypatch, spark, "/postings-")
    configure("spark.broadsheet.skippingMatches", 500)
    monkeypatch.setattr(skipping, "_LARGE_BATCH_TERMS", 0)
    monkeypatch.setattr(replay, "_REFILL_DEPTH", refill_depth, raising=False)
    assert run_replay() == expected and len(scans) == n_scans
    assert [docid for _, query, _, docid, *_ in expected if query == "storm"] == [
        "r00",
        "other",
        "r01",
        "other",
    ]
