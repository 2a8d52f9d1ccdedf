import random
from itertools import combinations
from operator import itemgetter

import pytest

from broadsheet.functions.text import DAY_MS
from broadsheet.functions.titles import find_candidate_matches
from broadsheet.operators import repeats
from broadsheet.operators.stories import StoryClusters
from tests.support.brute_force import components, distance, is_near_duplicate
from tests.support.rows import article, articles, collect_sorted_rows


def make_archive():
    """Generate articles covering the edge cases of story clustering.

    Includes a high-volume author with similar titles, many duplicates, timestamps exactly one day apart,
    and rows with a missing author, title or timestamp.
    """
    rng = random.Random(4)
    rows = [
        ("wire", "".join(rng.choices("abc", k=8)), rng.randrange(-8, 20) * DAY_MS // 4)
        for _ in range(90)
    ]
    rows += [
        (
            "desk",
            rng.choice(["roundup"] * 5 + ["roundup 2"]),
            rng.randrange(1, 3 * DAY_MS),
        )
        for _ in range(60)
    ]
    rows += [
        ("edge", "same", time)
        for time in (1, DAY_MS + 1, 2 * DAY_MS + 2, 2**63 - 1, -(2**63))
    ]
    rows += [("", "same", 5), (None, "same", 5), ("x", "", 5), ("x", None, 5)] * 2
    rows += [("x", "same", None), ("x", "same", 0)] * 2
    ids = rng.sample(range(1000), len(rows))
    return [
        article(str(n), title, author=author, published_date=time)
        for n, (author, title, time) in zip(ids, rows)
    ]


ARCHIVE = make_archive()
SORTED_ARTICLES = sorted(
    (a for a in ARCHIVE if a["author"] and a["published_date"]),
    key=itemgetter("published_date", "id"),
)
PAIRS = [
    (
        a["id"],
        b["id"],
        b["published_date"] - a["published_date"],
        distance(a["title"], b["title"]),
    )
    for a, b in combinations(SORTED_ARTICLES, 2)
    if a["author"] == b["author"]
    and b["published_date"] - a["published_date"] <= DAY_MS
    if is_near_duplicate(a["title"], b["title"])
]


@pytest.fixture(scope="module")
def stories(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(repeats, "TILE_SIZE", 4)
        yield StoryClusters(articles(spark, *ARCHIVE))


def test_pairs_match_brute_force(stories):
    assert collect_sorted_rows(stories.pairs()) == sorted(PAIRS)


def test_clusters_match_connected_components(stories):
    groups = components([a["id"] for a in ARCHIVE], [pair[:2] for pair in PAIRS])
    assert collect_sorted_rows(stories.clusters()) == sorted(
        (docid, min(group), len(group)) for docid, group in groups.items()
    )


@pytest.mark.parametrize("rows_per_task", [100_000, 20])
def test_deduplication_is_independent_of_partitioning(
    stories, configure, rows_per_task
):
    configure("spark.broadsheet.sliceRows", rows_per_task)
    suppressed_by = {}
    for earlier, later, *_ in PAIRS:
        if earlier not in suppressed_by:
            suppressed_by.setdefault(later, earlier)
    expected = sorted(
        (a["id"], a["id"] not in suppressed_by, suppressed_by.get(a["id"]))
        for a in ARCHIVE
    )
    assert collect_sorted_rows(stories.verdicts()) == expected


def test_long_duplicate_chain_keeps_one_article_per_day(spark):
    columns = (
        "string(id) AS id",
        "'desk' AS author",
        "'Bulletin' AS title",
        "id * 3600000 AS published_date",
    )
    hourly_df = spark.range(1, 30_001).selectExpr(*columns)
    deduplicated_df = StoryClusters(hourly_df).verdicts().where("kept")
    assert sorted(int(row.docid) for row in deduplicated_df.collect()) == list(
        range(1, 30_001, 25)
    )


def test_tile_pairs_are_pruned_by_time_and_title_length(spark, monkeypatch):
    rng = random.Random(8)
    pair_tiles = repeats.sorted_tile_meetings
    tile_pairs = []
    monkeypatch.setattr(repeats, "TILE_SIZE", 5)
    monkeypatch.setattr(
        repeats,
        "sorted_tile_meetings",
        lambda *args: tile_pairs.append(pair_tiles(*args)) or tile_pairs[-1],
    )
    titles = [
        "".join(rng.choices("ab", k=rng.choice([3, 4, 7, 8, 15, 40])))
        for _ in range(200)
    ]
    times = sorted(rng.sample(range(1, 2 * DAY_MS), len(titles)))
    rows = [
        article(f"{n:03}", title, author="wire", published_date=times[n])
        for n, title in enumerate(titles)
    ]
    pairs_in_window = [
        (a, b)
        for a, b in combinations(rows, 2)
        if b["published_date"] - a["published_date"] <= DAY_MS
    ]
    actual = collect_sorted_rows(
        StoryClusters(articles(spark, *rows)).pairs(), "earlier_docid", "later_docid"
    )
    assert actual == [
        (a["id"], b["id"])
        for a, b in pairs_in_window
        if is_near_duplicate(a["title"], b["title"])
    ]
    sizes = collect_sorted_rows(tile_pairs[0].selectExpr("size(owns)", "size(others)"))
    assert max(map(max, sizes)) == 5 and sum(a * b for a, b in sizes) < len(
        pairs_in_window
    )


def test_candidate_matches_exclude_titles_below_level_threshold(spark):
    df = spark.sql(
        "SELECT array('same', 'same', 'same') AS titles, array(1, 2, 3) AS levels"
    )
    candidates_df = df.select(
        find_candidate_matches("titles", "titles", only=("levels", "levels"))
    )
    assert candidates_df.first()[0] == [[0, 1, 2], [1, 2], [2]]
