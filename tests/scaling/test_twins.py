"""Scaling tests for near-duplicate title detection, using synthetic titles."""

from broadsheet.operators import twins
from tests.support.plans import record_shuffled_fact_counts
from tests.support.rows import collect_sorted_rows


def make_templated_titles(spark):
    return spark.range(600).selectExpr(
        "concat('Morning market briefing no. ', id * 7919) AS title"
    )


def test_titles_are_not_joined_per_lsh_key_when_broadcast_is_disabled(
    spark, configure, monkeypatch
):
    titles = twins.distinct_titles(make_templated_titles(spark))
    expected = collect_sorted_rows(twins.find_candidate_pairs(titles))
    shuffled_counts = record_shuffled_fact_counts(monkeypatch)
    configure("spark.broadsheet.broadcastBytes", -1)
    assert collect_sorted_rows(twins.find_candidate_pairs(titles)) == expected
    assert sum(shuffled_counts) <= titles.rows


def test_candidate_pairs_are_independent_of_pruning_and_cell_size(spark, monkeypatch):
    titles = twins.distinct_titles(make_templated_titles(spark))
    expected = collect_sorted_rows(twins.find_candidate_pairs(titles))
    monkeypatch.setattr(twins, "_FIRST_KEYS", twins.NUM_LSH_KEYS)
    monkeypatch.setattr(twins, "_CELL_BYTES", 100_000)
    assert collect_sorted_rows(twins.find_candidate_pairs(titles)) == expected


def test_finds_near_duplicates_for_titles_with_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(twins, "_SAMPLE_STEP", 4)
    assert len(
        twins._Buckets.of(
            twins.distinct_titles(make_templated_titles(spark)), twins.NUM_LSH_KEYS
        ).hot
    )
    assert twins.find_near_duplicate_titles(make_templated_titles(spark)).count() == 600
