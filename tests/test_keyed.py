"""Check that the bytes read per batch do not grow with the store size. All test data is synthetic."""

import pytest

from broadsheet import Analyzer
from broadsheet.operators.index import InvertedIndex
from broadsheet.sources.commits import CommitStore
from broadsheet.sources.keyed import KeyedTable
from broadsheet.sources.schemas import TABLE_SCHEMAS
from broadsheet.staging import checkpoint_and_measure
from broadsheet.streaming.requests import RequestAnswers
from tests.support.plans import measure_bytes_read
from tests.support.rows import (
    START_TIME,
    article,
    articles,
    make_delivery,
    feed,
    collect_sorted_rows,
    table,
)


@pytest.mark.parametrize("shard_rows", [7, 1000])
def test_lookup_returns_latest_row_per_key(spark, tmp_path, configure, shard_rows):
    configure("spark.broadsheet.sliceRows", shard_rows)
    store, latest_commit = CommitStore(spark, tmp_path), {}
    keyed_table = KeyedTable(store, "numbers", "id", "id bigint, commit int")
    for commit_number, ids in enumerate(
        [range(60), range(0), range(50, 70), range(0, 90, 9), range(3)]
    ):
        with store.commit() as commit:
            keyed_table.write(commit, spark.range(ids.start, ids.stop, ids.step))
        latest_commit |= dict.fromkeys(ids, commit_number)
    for lookup_ids in range(0, 200, 3), range(0):
        keys = checkpoint_and_measure(
            spark.range(lookup_ids.start, lookup_ids.stop, lookup_ids.step)
        )
        assert collect_sorted_rows(keyed_table.shards_of(keys).lookup(keys)) == [
            (key, latest_commit[key]) for key in lookup_ids if key in latest_commit
        ]


def test_stale_deliveries_leave_sharded_index_unchanged(spark, tmp_path, configure):
    configure("spark.broadsheet.sliceRows", 2)
    index = InvertedIndex.build(
        articles(spark, *(article(docid, "old") for docid in "abcde")),
        Analyzer(),
        tmp_path,
    )
    index_versions = []
    for hour in (2, 1):
        index.update(feed(spark, make_delivery(hour, hour, article("a", "new"))))
        index_versions.append(index.edition)
    assert index_versions[0] == index_versions[1]


def test_index_update_bytes_read_do_not_scale_with_index_size(
    spark, tmp_path, configure
):
    configure("spark.broadsheet.sliceRows", 400)
    words_expr = "array_join(transform(sequence(1, 150), n -> concat('w', pmod(hash(id, n), 3000))), ' ')"
    upserts = [
        *(article(str(n), "revised") for n in (5, 900)),
        *(article(f"new{n}", "added") for n in range(3)),
    ]

    def measure_update_bytes(size: int) -> int:
        contents_expr = f"array(named_struct('content', {words_expr}, 'subtype', 'paragraph')) AS contents"
        archive = spark.range(size).selectExpr(
            contents_expr, "string(id) AS id", "'' AS title"
        )
        index = InvertedIndex.build(
            archive, Analyzer(), tmp_path / str(size), positions=False
        )
        bytes_read = measure_bytes_read(
            spark,
            lambda: index.update(
                feed(spark, *(make_delivery(n, 1, a) for n, a in enumerate(upserts)))
            ),
        )
        assert (index.corpus().n_docs, index.corpus().total_terms) == (
            size + 3,
            150 * (size - 2) + 5,
        )
        return bytes_read

    assert measure_update_bytes(20_000) < 2 * measure_update_bytes(2000)


def test_request_batch_bytes_read_do_not_scale_with_cache_size(
    spark, tmp_path, configure
):
    configure("spark.broadsheet.sliceRows", 10_000)
    fillers = (article(f"filler{n}", "one two three") for n in range(9))
    index = InvertedIndex.build(
        articles(spark, article("a", "storm at sea"), *fillers),
        Analyzer(),
        tmp_path / "index",
    )
    hits_expr = "transform(sequence(1, 10), n -> named_struct('rank', n, 'docid', md5(concat(id, n)), 'score', 1D)) AS hits"
    batch = table(
        spark,
        TABLE_SCHEMAS["search_requests"],
        [(1, START_TIME, "7"), (2, START_TIME, "4711"), (3, START_TIME, "storm")],
    )

    def measure_batch_bytes(size: int) -> int:
        job = RequestAnswers(spark, tmp_path / str(size), index)
        cached_answers = spark.range(size).selectExpr(
            "string(id) AS query", hits_expr, f"'{index.edition}' AS edition"
        )
        with job.store.commit(0) as commit:
            job.answers.write(
                commit,
                cached_answers.selectExpr(
                    "*", "hits.docid AS docids", "1D AS top_score"
                ),
            )
        bytes_read = measure_bytes_read(spark, lambda: job.process(batch, 0))
        assert [
            len(docids)
            for _, docids in collect_sorted_rows(job.result(), "request_id", "docids")
        ] == [10, 10, 1]
        assert bytes_read < min(
            shard.stat().st_size
            for shard in tmp_path.glob(f"{size}/*/*0-*/answers/*/*.parquet")
        )
        return bytes_read

    assert measure_batch_bytes(200_000) < 2 * measure_batch_bytes(20_000)
