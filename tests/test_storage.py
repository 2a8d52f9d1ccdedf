from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from broadsheet.sources.commits import CommitStore
from broadsheet.staging import (
    IterationStager,
    checkpoint_and_measure,
    scratch_scope,
    get_shared_folder,
    stage,
)
from tests.support.rows import collect_sorted_rows, table


def test_configured_shared_folder_is_set_as_checkpoint_dir():
    set_dir_calls = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: "file:/elsewhere",
        setCheckpointDir=set_dir_calls.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://cluster/shared"}
    )
    assert [get_shared_folder(session)] == set_dir_calls == ["hdfs://cluster/shared"]


def test_tables_are_staged_in_the_shared_folder(spark):
    files = stage(spark.range(3), "numbers").inputFiles()
    assert files and all(
        urlparse(get_shared_folder(spark)).path in name for name in files
    )


def test_scratch_scope_deletes_only_its_own_staged_tables(spark):
    outer_df = stage(spark.range(3), "numbers")
    with scratch_scope():
        inner_file = Path(
            stage(outer_df, "numbers").inputFiles()[0].removeprefix("file://")
        )
        assert inner_file.exists()
    assert not inner_file.parent.exists() and outer_df.count() == 3


def test_iteration_stager_keeps_only_latest_iteration(spark):
    stager = IterationStager("numbers")
    first = stager.stage(spark.range(3))
    first_folder = Path(urlparse(first.inputFiles()[0]).path).parent
    second = stager.stage(first.selectExpr("id + 1 AS id"))
    assert not first_folder.exists() and collect_sorted_rows(second) == [
        (1,),
        (2,),
        (3,),
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_size_includes_nested_values(spark, configure):
    df = table(
        spark, "hits array<struct<title string>>", [([("x" * 5000,), None],), (None,)]
    )
    measured = checkpoint_and_measure(df, none="hits IS NULL")
    assert (measured.rows, measured.counts) == (2, {"none": 1})
    assert 5000 < measured.bytes < 5200 and measured.is_small
    configure("spark.broadsheet.broadcastBytes", 5000)
    assert not measured.is_small


def test_interrupted_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    store = CommitStore(spark, tmp_path)
    with pytest.raises(InterruptedError), store.commit(0) as commit:
        commit.write("numbers", spark.range(5))
        raise InterruptedError
    store = CommitStore(spark, tmp_path)
    assert store.is_empty and store.read("numbers", "id bigint").isEmpty()

    with store.commit(0) as commit:
        commit.write("numbers", spark.range(2))
    with store.commit() as commit:
        commit.write("numbers", spark.range(7, 8))
        commit.facts = {"note": "é"}
    store = CommitStore(spark, tmp_path)
    assert collect_sorted_rows(store.read("numbers", "id bigint")) == [(0,), (1,), (7,)]
    assert collect_sorted_rows(store.read_latest("numbers", "id bigint")) == [(7,)]
    assert store.facts() == {"note": "é"}
    with pytest.raises(FileExistsError), store.commit(1):
        pass


def test_checkpointing_keeps_long_join_chain_fast_to_plan(spark):
    numbers = spark.range(3)
    for _ in range(20):
        numbers = checkpoint_and_measure(
            numbers.join(numbers, "id").join(numbers, "id")
        ).table
    assert collect_sorted_rows(numbers) == [(0,), (1,), (2,)]
