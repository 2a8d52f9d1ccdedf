import random

import pytest
from pyspark.sql import functions as F

from broadsheet.functions.titles import find_earlier_candidates, find_candidate_matches
from broadsheet.operators.diversity import (
    diverse_top_k,
    similar_title_pairs,
    suppress_near_duplicates,
)
from broadsheet.operators.ranking import rank_results
from tests.support.brute_force import greedy_page, is_near_duplicate
from tests.support.rows import collect_sorted_rows, table


def make_hit_tables(spark, hits):
    """Build the scores and titles DataFrames from ``(query, docid, score, title)`` rows."""
    hits_df = table(
        spark, "query string, docid string, score double, title string", hits
    )
    return hits_df.drop("title"), hits_df.select("docid", "title").distinct()


def make_ranked_hits(query, titles):
    return [
        (query, f"{query}-{i:03}", 1000.0 - i, title) for i, title in enumerate(titles)
    ]


def mutate_title(rng, title, alphabet):
    chars = list(title)
    for _ in range(rng.randrange(len(title) + 1)):
        position = rng.randrange(len(chars) + 1)
        chars[position : position + rng.randrange(2)] = rng.choices(
            alphabet, k=rng.randrange(2)
        )
    return "".join(chars)


def test_near_duplicate_suppression_edge_cases(spark):
    cases = {
        "chain": (["aaaaaa", "aaaabb", "aabbbb"], [0, 2]),
        "exactly half": (["abcd", "abxy"], [0, 1]),
        "case": (["NEWS", "news"], [0, 1]),
        "missing": ([None, None, "", ""], [0, 1, 2, 3]),
        "accents": (["it’s", "it's"], [0]),
        "code points": (["📰ab", "😀ab", "📰📰xy", "📰📰uv"], [0, 2, 3]),
    }
    hits = [
        hit
        for query, (titles, _) in cases.items()
        for hit in make_ranked_hits(query, titles)
    ]
    expected = sorted(
        (query, f"{query}-{i:03}")
        for query, (_, indices) in cases.items()
        for i in indices
    )
    assert (
        collect_sorted_rows(
            diverse_top_k(*make_hit_tables(spark, hits)), "query", "docid"
        )
        == expected
    )


def test_score_ties_are_broken_lexicographically_by_docid(spark):
    scores, titles = make_hit_tables(
        spark, [("q", "9", 1.0 + 1e-12, "abc"), ("q", "10", 1.0, "xyz")]
    )
    assert collect_sorted_rows(diverse_top_k(scores, titles), "rank", "docid") == [
        (1, "10"),
        (2, "9"),
    ]


def test_returns_full_page_despite_many_duplicates(spark):
    scores, titles = make_hit_tables(
        spark,
        make_ranked_hits(
            "q", ["same title"] * 900 + [letter * 5 for letter in "abcdefghijkl"]
        ),
    )
    page = diverse_top_k(scores, titles, original_rank=True)
    assert collect_sorted_rows(page, "rank", "original_rank") == list(
        zip(range(1, 11), [1, *range(901, 910)])
    )


def test_deduplicates_consecutive_groups_larger_than_window(spark):
    scores, titles = make_hit_tables(
        spark,
        make_ranked_hits("q", [letter * 4 for letter in "abcde" for _ in range(6)]),
    )
    page = diverse_top_k(scores, titles, k=4, window=4, original_rank=True)
    assert collect_sorted_rows(page, "rank", "original_rank") == [
        (1, 1),
        (2, 7),
        (3, 13),
        (4, 19),
    ]


@pytest.mark.parametrize(
    ("k", "window", "threshold"), [(4, 1, 0.5), (6, 9, 0.7), (30, 400, 0.5)]
)
def test_matches_greedy_reference_for_any_window_size(spark, k, window, threshold):
    rng = random.Random(k)
    titles = {
        f"d{n}": "".join(rng.choices("ab", k=rng.randrange(4, 9))) for n in range(150)
    } | {"e": "", "n": None}
    hit_counts = {"none left": 1, "few": 9, "many": 80, "all": 152}
    hits = [
        (query, docid, rng.randrange(20) / 7, titles[docid])
        for query, n_hits in hit_counts.items()
        for docid in rng.sample(list(titles), n_hits)
    ]
    scores, titles_df = make_hit_tables(spark, hits)
    actual = diverse_top_k(
        scores.repartition(5), titles_df, k, threshold, window=window
    )
    pages = {
        query: greedy_page([hit[1:] for hit in hits if hit[0] == query], k, threshold)
        for query in hit_counts
    }
    expected = sorted(
        (query, rank, docid)
        for query, page in pages.items()
        for rank, docid in enumerate(page, 1)
    )
    assert collect_sorted_rows(actual, "query", "rank", "docid") == expected


def test_reports_suppressed_hits_and_similar_title_pairs(spark):
    ranked = rank_results(
        *make_hit_tables(
            spark, make_ranked_hits("q", ["aaaaaa", "aaaabb", "aabbbb", None, "aaaabb"])
        ),
        k=100,
    )
    assert collect_sorted_rows(
        suppress_near_duplicates(ranked),
        "original_rank",
        "kept",
        "new_rank",
        "suppressed_by",
    ) == [
        (1, True, 1, None),
        (2, False, None, "q-000"),
        (3, True, 2, None),
        (4, True, 3, None),
        (5, False, None, "q-000"),
    ]
    pairs = collect_sorted_rows(
        similar_title_pairs(ranked), "higher_rank", "lower_rank", "distance"
    )
    assert pairs == [
        (1, 2, 1 / 3),
        (1, 5, 1 / 3),
        (2, 3, 1 / 3),
        (2, 5, 0),
        (3, 5, 1 / 3),
    ]


def test_candidate_filter_has_no_false_negatives(spark):
    rng = random.Random(3)
    alphabet = "abcdefghijklmnopqrst é📰"
    # These lengths straddle the machine-word boundaries and the maximum length for the word-based implementation.
    originals = [
        "".join(rng.choices(alphabet, k=size))
        for size in (1, 2, 9, 62, 63, 64, 125, 127, 190, 251, 260)
    ]
    title_lists = [
        [
            title,
            *(mutate_title(rng, title, alphabet) for _ in range(5)),
            None,
            "",
            title,
        ]
        for title in originals
    ]
    rows = [
        (titles, threshold) for titles in [[], *title_lists] for threshold in (0.3, 0.5)
    ]
    candidates_df = table(spark, "titles array<string>, limit double", rows).select(
        "*",
        find_earlier_candidates("titles", "limit"),
        find_candidate_matches("titles", "reverse(titles)", "limit"),
    )
    for (
        titles,
        threshold,
        earlier_candidates,
        candidate_matches,
    ) in candidates_df.coalesce(1).collect():
        for i, title in enumerate(titles):
            near_duplicates = {
                j
                for j in range(len(titles))
                if is_near_duplicate(title, titles[j], threshold)
            }
            assert (
                {j for j in near_duplicates if j < i}
                <= set(earlier_candidates[i])
                <= set(range(i))
            )
            assert near_duplicates <= {
                len(titles) - 1 - j for j in candidate_matches[i]
            }


def test_candidate_filter_prunes_most_unrelated_pairs(tables):
    titles = (
        tables.articles.select("title")
        .distinct()
        .agg(F.collect_list("title").alias("titles"))
    )
    n_titles, n_candidates = titles.select(
        F.size("titles"), F.size(F.flatten(find_earlier_candidates("titles")))
    ).first()
    assert n_candidates < 0.01 * n_titles * n_titles / 2
