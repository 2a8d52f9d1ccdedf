"""Helpers for inspecting physical plans and measuring their scans and shuffles."""

import re

from broadsheet.operators import search, skew


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df) -> list[str]:
    """Return the partitioning keys of each shuffle, in reverse execution order."""
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(
            r"Exchange \w+partitioning\((.*?), \d+\)", get_executed_plan(df)
        )
    ]


def measure_bytes_read(spark, action) -> int:
    """Return the bytes a local session reads during ``action``. Disables vectored reads, which are not counted."""

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    try:
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def record_scans(monkeypatch, spark, path_fragment: str) -> list[str]:
    """Return a list that records each later scan of a matching path that feeds a checkpoint or Parquet write."""
    scans = []
    dataframe_cls = type(spark.range(0))
    writer_cls = type(spark.range(0).write)
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = writer_cls.parquet

    def record(df) -> None:
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            is_scan = leaf.nodeName().startswith("Scan parquet")
            if (
                is_scan
                and path_fragment in leaf.relation().location().rootPaths().toString()
            ):
                scans.append(leaf.simpleString(10))

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: record(df) or original_checkpoint(df)
    )
    monkeypatch.setattr(
        writer_cls,
        "parquet",
        lambda writer, path: record(writer._df) or original_parquet(writer, path),
    )
    return scans


def record_shuffled_fact_counts(monkeypatch) -> list[int]:
    """Return a list that records the fact table's row count for each later join that shuffles it."""
    counts = []
    original_sliced_join = skew.sliced_join
    monkeypatch.setattr(
        skew,
        "sliced_join",
        lambda *args: counts.append(args[0].count()) or original_sliced_join(*args),
    )
    return counts


def record_scoring_shuffles(monkeypatch) -> set[str]:
    """Return a set that records the keys of each later shuffle between a search's postings and its scores."""
    shuffle_keys = set()
    original_query_scores = search.query_scores

    def score_and_record_shuffles(*args, **kwargs):
        scores_df = original_query_scores(*args, **kwargs)
        shuffle_keys.update(get_shuffle_keys(scores_df))
        return scores_df

    monkeypatch.setattr(search, "query_scores", score_and_record_shuffles)
    return shuffle_keys
