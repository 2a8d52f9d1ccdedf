import pytest

from broadsheet.plans import indexing, live
from tests.scaling.archive import ARCHIVE, N_POSTINGS
from tests.support.plans import record_shuffled_fact_counts
from tests.support.rows import START_TIME, collect_sorted_rows, write_tables

JOBS = [
    indexing.unanswered_requests,
    indexing.article_retrievability,
    live.stream_answer_requests,
    indexing.answer_requests_from_index,
]


@pytest.mark.parametrize("job", JOBS)
def test_request_log_too_large_to_broadcast_shuffles_only_matching_postings(
    spark, tmp_path, configure, monkeypatch, job
):
    requests = [(n, START_TIME, f"name{n % 20} place{n % 7}") for n in range(120)]
    data_dir = write_tables(
        tmp_path, {"articles": ARCHIVE, "search_requests": requests}
    )
    expected = collect_sorted_rows(job(spark, data_dir))
    shuffled_counts = record_shuffled_fact_counts(monkeypatch)
    configure("spark.broadsheet.broadcastBytes", 5000)
    assert expected and collect_sorted_rows(job(spark, data_dir)) == expected
    assert max(shuffled_counts) < N_POSTINGS / 10
