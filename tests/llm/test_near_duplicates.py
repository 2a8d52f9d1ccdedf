import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.llm import buckets, near_duplicates
from broadsheet.llm.jobs import near_duplicate_report
from broadsheet.llm.minhash import MinHashConfig
from broadsheet.llm.near_duplicates import find_near_duplicates
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    words,
)


def shingle_set(text: str | None, width: int) -> set:
    tokens = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return (
        {
            " ".join(tokens[i : i + width])
            for i in range(max(1, len(tokens) - width + 1))
        }
        if tokens
        else set()
    )


def reference_near_duplicates(texts: dict, width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (i, a), (j, b) in combinations(shingle_sets.items(), 2):
        if (
            a
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ):
            merged = clusters[i] | clusters[j]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (i, len(shingle_sets[i]), min(clusters[i]), i == min(clusters[i]))
        for i in sorted(shingle_sets)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def test_report_matches_brute_force(spark, folder, corpus):
    expected = reference_near_duplicates(
        {doc["doc_id"]: doc["text"] for doc in corpus}, 4
    )
    assert (
        sorted(map(tuple, near_duplicate_report(spark, folder).collect())) == expected
    )


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_b_bit_minhash_similarity_estimate_is_unbiased(bits, shared):
    minhash = MinHashConfig(shingle_words=1, bits=bits)
    estimates = []
    for trial in range(100):
        texts = (
            " ".join(f"{trial}-{i}" for i in range(start, start + 200))
            for start in (0, 200 - shared)
        )
        sketch_a, sketch_b = (
            np.frombuffer(minhash.sketch(minhash.shingles(t.encode()))[1], np.uint64)[
                None
            ]
            for t in texts
        )
        estimates.append(minhash.estimate(sketch_a, sketch_b)[0, 0])
    assert np.mean(estimates) == pytest.approx(shared / (400 - shared), abs=0.025)


def test_bucket_tiling_preserves_clusters(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(buckets, "GROUP_SHINGLES", 900)
    rng = random.Random(4)
    base = random_text(rng, 150)
    boilerplate = random_text(rng, 80)
    chain = [random_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    # Dense subclusters in which only some members are similar enough to connect one subcluster to another.
    subclusters = [
        apply_random_edits(rng, root, 1)
        for root in (apply_random_edits(rng, base, 2) for _ in range(6))
        for _ in range(12)
    ]
    texts = (
        [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(150)]
        + subclusters
        + chain
        + [chain[3]] * 60
    )
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(4, 25))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), tile_rows=16
    ).per_document()
    assert sorted(map(tuple, result.collect())) == reference_near_duplicates(
        dict(enumerate(texts)), 5
    )


def test_high_degree_node_does_not_cause_task_skew(spark, configure, monkeypatch):
    configure("spark.broadsheet.broadcastBytes", 1 << 20)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng, row_counts = random.Random(22), []

    def map_groups_spy(df, *args):
        assignments = df.select(F.spark_partition_id(), "node").collect()
        row_counts.extend(
            list(Counter(column).values()) for column in zip(*assignments)
        )
        return buckets.map_groups(df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    base = random_text(rng, 150)
    result = find_near_duplicates(
        documents(
            spark,
            enumerate([base, *(apply_random_edits(rng, base, 1) for _ in range(6000))]),
        )
    )
    (rows_per_task, rows_per_node, *_), components = (
        row_counts,
        result.per_document().select("component_id").distinct(),
    )
    assert (
        components.count() == 1
        and max(rows_per_task) <= 3 * np.median(rows_per_task)
        and max(rows_per_node) < 1000
    )


def test_prefix_filter_colocates_similar_sets_and_excludes_boilerplate_matches(spark):
    rng = random.Random(17)
    shingle_sets = [
        set(rng.sample(range(12), rng.randint(7, 12))) | {100 + rng.randrange(60)}
        for _ in range(150)
    ]
    shingle_sets += [
        {*range(1000, 1080), *range(2000 + 20 * n, 2015 + 20 * n)} for n in range(100)
    ]
    rows = [
        (node, len(node_shingles), shingle)
        for node, node_shingles in enumerate(shingle_sets)
        for shingle in node_shingles
    ]
    shingles = spark.createDataFrame(rows, "node long, n_shingles long, shingle long")
    buckets_by_node = defaultdict(set)
    for bucket, node in buckets.build_prefix_filter_buckets(
        shingles, MinHashConfig()
    ).collect():
        buckets_by_node[node].add(bucket)
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert max(buckets_by_node) < 150 < len(similar_pairs) and all(
        buckets_by_node[i] & buckets_by_node[j] for i, j in similar_pairs
    )


def test_threshold_is_inclusive_and_edge_case_texts_match_reference(spark):
    texts = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        None,
        None,
        "",
        " \n",
    ]
    texts += [
        "Few\twords",
        "few WORDS",
        "words few",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "long " * 300_000,
        "long " * 5,
    ]
    result = sorted(
        map(
            tuple,
            find_near_duplicates(documents(spark, enumerate(texts)))
            .per_document()
            .collect(),
        )
    )
    assert result == reference_near_duplicates(dict(enumerate(texts)), 5)
    assert [doc_id for doc_id, *_, is_kept in result if not is_kept] == [1, 9, 16]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    rows = [(1, "same text")] * 3 + [
        (None, "same text"),
        (1, "other text"),
        (2, "Other text"),
    ]
    rows += [(None, "own"), (3, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = (
        find_near_duplicates(docs).apply(docs).orderBy("doc_id", "text").collect()
    )
    assert [row[:2] for row in deduplicated] == [
        (None, "own"),
        (1, "other text"),
        (1, "same text"),
        (3, None),
    ]
    assert preserves_conflicting_columns(deduplicated)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert find_near_duplicates(docs).apply(docs).count() == 0
