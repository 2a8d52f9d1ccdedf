"""Test that streaming jobs match batch results regardless of batching, duplicates, late data or restarts."""

import random
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from broadsheet import Analyzer
from broadsheet.cli import jobs
from broadsheet.sources import commits
from broadsheet.sources.commits import CommitStore
from broadsheet.sources.filesystem import FileSystem
from broadsheet.sources.schemas import TABLE_SCHEMAS
from broadsheet.staging import get_shared_folder
from broadsheet.streaming.articles import FeedIngest, RepeatedTitleDetector
from broadsheet.streaming.standing import TermStatistics, TopHits
from tests.support.rows import (
    article,
    articles,
    make_delivery,
    feed,
    queries,
    collect_sorted_rows,
)

STREAMING_SOURCE_TABLES = {
    "stream_ingest_feed": "article_feed",
    "stream_term_statistics": "article_feed",
    "stream_query_alerts": "article_feed",
    "stream_top_hits": "article_feed",
    "stream_repeated_titles": "article_feed",
    "stream_answer_requests": "search_requests",
    "stream_trending_terms": "search_requests",
}


def copy_with_split_table(source_dir: str, target_dir: Path, table_name: str) -> None:
    """Copy all tables, shuffling the named table and splitting it into two files with overlapping rows."""
    (target_dir / f"{table_name}.parquet").mkdir(parents=True)
    for other_table in TABLE_SCHEMAS.keys() - {table_name}:
        source_path = Path(source_dir, f"{other_table}.parquet")
        (shutil.copytree if source_path.is_dir() else shutil.copyfile)(
            source_path, target_dir / source_path.name
        )
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    indices = random.Random(8).sample(range(len(table)), len(table))
    for file_index, file_rows in enumerate(
        [indices[: len(indices) * 3 // 5], indices[len(indices) * 2 // 5 :]]
    ):
        pq.write_table(
            table.take(file_rows),
            target_dir / f"{table_name}.parquet" / f"{file_index}.parquet",
        )


def test_batch_replay_is_idempotent(spark, tmp_path):
    batch_df = feed(
        spark, make_delivery(2, 5, article("a", "New words")), make_delivery(3, 5, "[]")
    )
    FeedIngest(spark, tmp_path, Analyzer()).process(batch_df, 0)
    job = FeedIngest(spark, tmp_path, Analyzer())
    job.process(batch_df, 0)
    job.process(
        batch_df.union(feed(spark, make_delivery(1, -100, article("a", "Old")))), 1
    )
    assert collect_sorted_rows(job.result(), "docid", "delivery_id", "terms", "dl") == [
        ("a", 2, ["new", "word"], 2)
    ]
    assert collect_sorted_rows(job.quarantined(), "delivery_id", "status") == [
        (3, "malformed")
    ]


def test_compaction_preserves_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "PARTS_PER_MERGE", 2)
    job = FeedIngest(spark, tmp_path, Analyzer())
    for batch_id, docid in enumerate("abacb"):
        job.process(
            feed(
                spark,
                make_delivery(batch_id, batch_id, article(docid, "text")),
                make_delivery(9, 0, ""),
            ),
            batch_id,
        )
    job = FeedIngest(spark, tmp_path, Analyzer())
    assert len(job.store.parts("articles")) == 3
    assert collect_sorted_rows(job.result(), "docid", "delivery_id") == [
        ("a", 2),
        ("b", 4),
        ("c", 3),
    ]
    assert job.quarantined().count() == 1


def test_batch_limits_folder_reads_and_cleans_up_staging_files(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.broadsheet.sliceRows", 10)
    archive_df = articles(spark, *(article(str(n), "old news") for n in range(300)))
    job = TermStatistics(tmp_path, archive_df, queries(spark, "old fresh"), Analyzer())
    batch_reads = []
    read_folders = CommitStore.read_folders
    monkeypatch.setattr(
        CommitStore,
        "read_folders",
        lambda *args: batch_reads[-1].extend(args[1]) or read_folders(*args),
    )
    staging_dir = Path(urlparse(get_shared_folder(spark)).path)
    initial_paths = set(staging_dir.rglob("*"))
    for batch_id in range(20):
        batch_reads.append([])
        job.process(
            feed(
                spark,
                make_delivery(
                    batch_id, batch_id, article(str(batch_id % 15 * 25), "fresh")
                ),
            ),
            batch_id,
        )
    assert (
        max(map(len, batch_reads)) <= 10
        and set(staging_dir.rglob("*")) <= initial_paths
    )
    assert all(
        sum("/0000000000-" in folder and "by-id" in folder for folder in folders) == 1
        for folders in batch_reads
    )
    assert collect_sorted_rows(job.result()) == [
        ("fresh", 15, 15, 303, 591),
        ("old", 288, 288, 303, 591),
    ]


def test_top_hits_are_backfilled_when_updated_candidates_no_longer_match(
    spark, tmp_path
):
    rng = random.Random(1)
    fillers = [article(f"filler{n}", "one two three four " * 9) for n in range(20)]
    job = TopHits(
        tmp_path,
        articles(spark, article("x", "storm"), *fillers),
        queries(spark, "storm"),
        Analyzer(),
        12,
    )
    titles = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20)) for _ in range(40)
    ]

    def process_and_rank(batch_id: int, docids, text: str) -> list[int]:
        rows = [
            make_delivery(
                100 * batch_id + n, batch_id, article(f"{n:02d}", titles[n], text)
            )
            for n in docids
        ]
        job.process(feed(spark, *rows), batch_id)
        return [
            int(docid)
            for _, docid in collect_sorted_rows(job.result(), "rank", "docid")
        ]

    assert process_and_rank(0, range(2, 30), "storm") == list(range(2, 12))
    assert process_and_rank(1, [0, 39], "storm") == [0, *range(2, 11)]
    assert process_and_rank(2, [0, 2], "calm") == list(range(3, 13))
    assert process_and_rank(3, range(3, 22), "calm") == [*range(22, 30), 39]


def test_suppressed_hit_is_restored_when_its_near_duplicate_is_updated(spark, tmp_path):
    fillers = [article(f"filler{n}", "one two three four") for n in range(20)]
    archive_df = articles(spark, article("x", "storm sun"), *fillers)
    job = TopHits(tmp_path, archive_df, queries(spark, "storm", "sun"), Analyzer())
    initial_rows = [
        article("a", "Storm hits coast", "today"),
        article("b", "Storm hits coasts"),
        article("c", "Sun is out"),
    ]
    job.process(
        feed(
            spark,
            *(
                make_delivery(delivery_id, 0, row)
                for delivery_id, row in enumerate(initial_rows)
            ),
        ),
        0,
    )
    assert collect_sorted_rows(job.result(), "query", "docid") == [
        ("storm", "a"),
        ("sun", "c"),
    ]
    job.process(feed(spark, make_delivery(9, 1, article("a", "Calm again"))), 1)
    assert collect_sorted_rows(job.result(), "query", "docid") == [
        ("storm", "b"),
        ("sun", "c"),
    ]


def test_detects_repeated_titles_regardless_of_arrival_order(spark, tmp_path):
    def make_briefing(delivery_id, hour, docid):
        return make_delivery(
            delivery_id, hour, article(docid, "Evening briefing", author="Desk")
        )

    job = RepeatedTitleDetector(spark, tmp_path)
    hour_past_window = 48 + 1e-9
    batches = [
        [make_briefing(1, 24, "a")],
        [],
        [
            make_briefing(2, 0, "b"),
            make_briefing(3, hour_past_window, "c"),
            make_briefing(4, 30, "a"),
            make_briefing(1, 24, "a"),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        job.process(feed(spark, *batch), batch_id)
    assert collect_sorted_rows(job.result()) == [
        (1, "a", 2, "b", 0.0),
        (3, "c", 4, "a", 0.0),
    ]


def test_frequently_redelivered_article_is_joined_in_slices(
    spark, tmp_path, as_if_large
):
    rows = [
        make_delivery(
            n,
            n / 10,
            article("hot" if n else "other", "Evening briefing", author="Desk"),
        )
        for n in range(60)
    ]
    job = RepeatedTitleDetector(spark, tmp_path)
    job.process(feed(spark, *rows), 0)
    assert collect_sorted_rows(job.result()) == [
        (n, "hot", 0, "other", 0.0) for n in range(1, 60)
    ]
