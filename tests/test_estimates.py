"""Check that each estimate is within its documented error bound of the brute-force result."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from broadsheet import Analyzer, Corpus
from broadsheet.functions.relevance import EXACT, term_score
from broadsheet.operators.estimates import MatchCounter, vocabulary_growth
from broadsheet.operators.pruning import PrunedIndex
from broadsheet.operators.twins import (
    distinct_titles,
    find_candidate_pairs,
    find_near_duplicate_titles,
)
from broadsheet.plans import estimates
from tests.support.brute_force import distance
from tests.support.rows import article, articles, queries, collect_sorted_rows, table


@pytest.mark.parametrize("slice_rows", [5, 100_000])
def test_pruning_keeps_top_20_percent_of_common_term_postings(
    spark, tmp_path, configure, slice_rows
):
    configure("spark.broadsheet.sliceRows", slice_rows)
    rows = [article(f"{n:03d}", "common" + f" w{n}" * (1 + n % 7)) for n in range(400)]
    corpus = Corpus.analyze(articles(spark, *rows), Analyzer())
    scored = corpus.postings.join(corpus.term_stats, "term").where("term = 'common'")
    top_postings = collect_sorted_rows(scored.select(-term_score(EXACT), "docid"))[:80]
    retained_postings = PrunedIndex.build(corpus, tmp_path, at_least=5).postings.where(
        "term = 'common'"
    )
    assert collect_sorted_rows(retained_postings, "docid") == sorted(
        (docid,) for _, docid in top_postings
    )


def test_approx_match_counts_are_within_error_bound(spark, folder, oracle):
    docids_by_term = defaultdict(set)
    docids_by_query = {row["key"]: set() for row in oracle.rows("request_texts")}
    for row in oracle.table("archive_postings").select(["term", "docid"]).to_pylist():
        docids_by_term[row["term"]].add(row["docid"])
    for row in oracle.rows("request_words"):
        docids_by_query[row["key"]] |= docids_by_term[row["term"]]
    actual = collect_sorted_rows(estimates.approx_match_counts(spark, folder))
    assert [query for query, _ in actual] == sorted(docids_by_query)
    for query, estimate in actual:
        exact_count = len(docids_by_query[query])
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2) and (
            estimate == 0
        ) == (exact_count == 0)


def test_persisted_sketches_estimate_new_queries_beyond_exact_range(spark, tmp_path):
    articles_df = spark.range(30_000).selectExpr(
        "string(id) AS id", "concat('two', id % 2, ' three', id % 3) AS title"
    )
    MatchCounter.build(
        articles(spark).unionByName(articles_df, allowMissingColumns=True),
        Analyzer(),
        tmp_path,
    )
    queries_df = queries(spark, "two0 three0", "Three0 two0 two0", "no", "")
    actual = dict(
        collect_sorted_rows(MatchCounter(spark, tmp_path).estimate(queries_df))
    )
    assert (
        actual["two0 three0"]
        == actual["Three0 two0 two0"]
        == pytest.approx(20_000, rel=0.05)
    )
    assert actual["no"] == actual[""] == 0


def test_near_duplicate_title_precision_and_recall(spark, folder, oracle):
    actual = collect_sorted_rows(estimates.approx_title_twins(spark, folder))
    titles = set(
        oracle.query("SELECT title FROM articles WHERE title <> ''")[
            "title"
        ].to_pylist()
    )
    assert len({title for title, *_ in actual}) == len(actual)
    for title, near_duplicate, reported_distance in actual:
        assert {title, near_duplicate} <= titles and 0 < reported_distance == distance(
            title, near_duplicate
        ) < 0.5
    # The byte-level distance is only a prefilter; the final check uses the code point distance.
    candidate_pairs = oracle.query(
        """WITH t AS (SELECT DISTINCT title FROM articles WHERE title <> '')
           SELECT a.title AS a, b.title AS b FROM t a JOIN t b ON a.title < b.title
           WHERE levenshtein(a.title, b.title) <= 0.5 * greatest(strlen(a.title), strlen(b.title))"""
    )
    expected = {
        title
        for pair in candidate_pairs.to_pylist()
        if distance(pair["a"], pair["b"]) <= 0.2
        for title in pair.values()
    }
    assert expected and len(expected & {title for title, *_ in actual}) >= 0.9 * len(
        expected
    )


def make_near_duplicate_titles(
    oracle, n_titles: int, n_pairs: int
) -> tuple[list[str], dict[str, list[str]]]:
    """Generate titles from the archive's headline words, plus near-duplicates at distance 0.2 for each edit type."""
    rng = random.Random(0)
    headlines = oracle.query(
        "SELECT DISTINCT title FROM articles WHERE title <> '' ORDER BY 1"
    )["title"]
    words = " ".join(headlines.to_pylist()).split()
    titles = [
        " ".join(rng.choices(words, k=rng.randint(5, 11))) for _ in range(n_titles)
    ]

    def apply_edits(title: str, positions, *templates: str) -> str:
        return "".join(
            rng.choice(templates).format(c) if i in positions else c
            for i, c in enumerate(title)
        )

    edits = {
        "random": lambda title: apply_edits(
            title, rng.sample(range(len(title)), len(title) // 5), *"xqjz"
        ),
        "even": lambda title: apply_edits(title, range(4, len(title), 5), *"xqjz"),
        "shifting": lambda title: apply_edits(
            title, rng.sample(range(len(title)), len(title) // 5), "", "x{}", "q"
        ),
        "prefixed": lambda title: "x" * (len(title) // 4) + title,
    }
    return titles, {
        kind: list(map(edit, rng.sample(titles, n_pairs)))
        for kind, edit in edits.items()
    }


def test_recall_of_injected_near_duplicates_at_scale(spark, oracle):
    titles, near_duplicates = make_near_duplicate_titles(oracle, 80_000, 500)
    titles_df = table(
        spark, "title string", zip(titles + sum(near_duplicates.values(), []))
    )
    detected = {row.title for row in find_near_duplicate_titles(titles_df).collect()}
    recalls = {
        kind: len(detected & set(injected)) / len(injected)
        for kind, injected in near_duplicates.items()
    }
    assert min(recalls.values()) >= 0.9, recalls


def test_candidate_pair_count_scales_roughly_linearly(spark, oracle):
    titles, _ = make_near_duplicate_titles(oracle, 40_000, 0)
    title_dfs = (
        table(spark, "title string", zip(titles[:size])) for size in (10_000, 40_000)
    )
    small_count, large_count = (
        find_candidate_pairs(distinct_titles(df)).count() for df in title_dfs
    )
    assert large_count <= 6 * small_count


def test_near_duplicates_do_not_depend_on_partitioning(spark, oracle, configure):
    titles, near_duplicates = make_near_duplicate_titles(oracle, 300, 50)
    titles_df = table(
        spark, "title string", zip(titles + sum(near_duplicates.values(), []))
    )
    results = []
    for partitions in (1, 32):
        configure("spark.sql.shuffle.partitions", partitions)
        results.append(
            collect_sorted_rows(
                find_near_duplicate_titles(titles_df.repartition(partitions))
            )
        )
    assert results[0] == results[1]


def test_finds_near_duplicate_for_every_title_in_large_cluster(spark):
    titles_df = spark.range(3000).selectExpr(
        "concat('Morning market briefing no. ', id) AS title"
    )
    assert find_near_duplicate_titles(titles_df).count() == 3000


def test_finds_near_duplicates_up_to_distance_threshold(spark):
    # Synthetic titles with a shared prefix and suffixes that have no characters in common.
    near_pair = ["Harbour ferry timetable changes " + letter * 20 for letter in "XY"]
    cluster = [
        "Council votes on school budget: " + letter * 25
        for letter in "ABCDEFGHIJKLMNOPQRST"
    ]
    distant_pair = [
        "Quiz night winners, July 1984 - " + suffix
        for suffix in ("0" * 20 + "#" * 20, "#" * 20 + "0" * 20)
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_titles(
            table(spark, "title string", zip(near_pair + cluster + distant_pair))
        )
    )
    assert sorted(title for title, *_ in actual) == sorted(near_pair + cluster)
    assert all(
        0.25 < reported_distance == distance(title, match) < 0.5
        for title, match, reported_distance in actual
    )


def test_approx_vocabulary_growth_is_within_error_bound(spark, folder, oracle):
    terms = {row["docid"]: row["terms"] for row in oracle.rows("document_terms")}
    docs_by_month = defaultdict(list)
    for row in oracle.query(
        "SELECT id, published_date FROM articles WHERE published_date <> 0"
    ).to_pylist():
        docs_by_month[
            datetime.fromtimestamp(row["published_date"] / 1000, UTC)
            .date()
            .replace(day=1)
        ].append(terms[row["id"]])
    actual = collect_sorted_rows(estimates.approx_vocabulary_growth(spark, folder))
    cumulative_vocabulary = set()
    assert [row[0] for row in actual] == sorted(docs_by_month)
    for month, n_articles, total_terms, monthly_estimate, cumulative_estimate in actual:
        vocabulary = set().union(*docs_by_month[month])
        cumulative_vocabulary |= vocabulary
        assert (n_articles, total_terms) == (
            len(docs_by_month[month]),
            sum(map(len, docs_by_month[month])),
        )
        assert (monthly_estimate, cumulative_estimate) == pytest.approx(
            (len(vocabulary), len(cumulative_vocabulary)), rel=0.05, abs=2
        )


def test_vocabulary_growth_includes_months_without_terms(spark):
    archive = articles(
        spark,
        article("a", None, published_date=5),
        article("b", "x y", published_date=3 * 10**9),
    )
    assert [
        row[1:] for row in collect_sorted_rows(vocabulary_growth(archive, Analyzer()))
    ] == [(1, 0, 0, 0), (1, 2, 2, 2)]


def test_vocabulary_growth_handles_extreme_dates(spark):
    dates = [-(2**63), -(10**15), 1, 10**15, 2**63 - 1]
    archive = articles(
        spark,
        *(article(str(date), "x", published_date=date) for date in [*dates, 0, None]),
    )
    years = collect_sorted_rows(
        vocabulary_growth(archive, Analyzer()).selectExpr("year(month_start)")
    )
    assert len(years) == 5 and years[1:4] == [(-29719,), (1970,), (33658,)]


@pytest.mark.parametrize("articles_per_batch", [10_000, 150])
def test_approx_frequent_phrases_are_within_error_bound(
    spark, folder, oracle, configure, articles_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", articles_per_batch)
    exact_counts = Counter(
        pair
        for row in oracle.rows("document_terms")
        for pair in zip(row["terms"], row["terms"][1:])
    )
    max_error = 0.0001 * exact_counts.total()
    actual = {
        (first, second): n
        for first, second, n in estimates.approx_frequent_phrases(
            spark, folder
        ).collect()
    }
    assert (
        actual
        and {phrase for phrase, n in exact_counts.items() if n >= 2 * max_error}
        <= actual.keys()
    )
    assert all(
        exact_counts[phrase] >= max_error >= abs(exact_counts[phrase] - n)
        for phrase, n in actual.items()
    )
