import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import skew
from broadsheet.operators.skew import (
    top_n_per_group,
    lookup_join,
    with_row_number,
    bloom_filter_join,
)
from broadsheet.staging import checkpoint_and_measure
from tests.support.rows import collect_sorted_rows, table


@pytest.fixture
def facts(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(5)
    keys = (
        ["hot"] * 300
        + [None] * 30
        + ["unmatched"] * 20
        + [f"k{rng.randrange(40)}" for _ in range(120)]
    )
    rng.shuffle(keys)
    return table(
        spark, "key string, value int", [(key, value) for value, key in enumerate(keys)]
    )


@pytest.fixture
def lookup(spark):
    return table(
        spark,
        "key string, extra int",
        [("hot", 1), ("hot", 2), ("k3", 3), ("unused", 4), (None, 5)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(facts, lookup, as_if_large, how):
    assert collect_sorted_rows(
        lookup_join(facts, checkpoint_and_measure(lookup), ["key"], how)
    ) == collect_sorted_rows(facts.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(facts, lookup, as_if_large):
    joined = lookup_join(facts, checkpoint_and_measure(lookup), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        max(count for _, count in collect_sorted_rows(joined.groupBy("task").count()))
        < 250
    )


@pytest.mark.parametrize(("n_facts", "n_partners"), [(1, 3000), (60, 50)])
def test_salted_join_splits_hot_key_on_lookup_side(
    spark, as_if_large, configure, n_facts, n_partners
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts = spark.range(n_facts).selectExpr("'hot' AS key", "id AS fact")
    lookup = spark.range(n_partners).selectExpr("'hot' AS key", "id AS partner")
    joined = (
        lookup_join(facts, checkpoint_and_measure(lookup), ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.fact, row.partner) for row in joined) == list(
        product(range(n_facts), range(n_partners))
    )
    assert max(Counter(row.task for row in joined).values()) < len(joined) / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_regular_join_when_filter_is_saturated(
    spark, facts, lookup, configure, how
):
    configure("spark.broadsheet.broadcastBytes", 16)
    lookup = lookup.union(spark.range(23).selectExpr("concat('unused', id)", "int(id)"))
    joined = bloom_filter_join(facts, checkpoint_and_measure(lookup), ["key"], how)
    expected = facts.join(lookup, "key", how)
    assert joined.dtypes == expected.dtypes and collect_sorted_rows(
        joined
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "limit, fewest, most", [(4000, 1000, 1300), (100, 20_000, 20_000)]
)
def test_bloom_filter_join_prunes_unmatched_rows_when_filter_fits(
    spark, configure, monkeypatch, limit, fewest, most
):
    configure("spark.broadsheet.broadcastBytes", limit)
    monkeypatch.setattr(skew, "sliced_join", lambda df, *_: df)
    lookup_keys = checkpoint_and_measure(
        spark.range(0, 20_000, 20).selectExpr("int(id) AS id")
    )
    shuffled_keys = {
        key
        for (key,) in bloom_filter_join(
            spark.range(20_000), lookup_keys, ["id"]
        ).collect()
    }
    assert (
        shuffled_keys >= set(range(0, 20_000, 20))
        and fewest <= len(shuffled_keys) <= most
    )


def test_row_numbers_are_consecutive_across_partitions(facts):
    non_null_df = facts.where("key IS NOT NULL")
    counts, expected = {}, []
    for key, value in sorted(collect_sorted_rows(non_null_df), reverse=True):
        counts[key] = counts.get(key, 0) + 1
        expected.append((key, value, counts[key]))
    assert collect_sorted_rows(
        with_row_number(non_null_df, ["key"], [F.desc("value")], "place")
    ) == sorted(expected)


def test_top_n_is_unchanged_above_window_group_limit_threshold(facts, configure):
    def collect_top_n():
        return collect_sorted_rows(
            top_n_per_group(
                facts.where("key IS NOT NULL"), ["key"], [F.col("value")], 50, "place"
            )
        )

    with_pushdown = collect_top_n()
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 10)
    assert collect_top_n() == with_pushdown
