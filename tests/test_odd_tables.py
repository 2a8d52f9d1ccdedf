"""End-to-end job tests on valid tables full of edge cases, and on empty tables."""

import random
from datetime import timedelta

import pytest

from broadsheet.cli import jobs
from broadsheet.sources.schemas import ARTICLE_FIELDS
from tests.support.rows import START_TIME, article, make_delivery, write_tables

WORDS = "storm storms Flooding river bank vote voting city the of it’s <b>bold</b> café 2024 📰".split()
TITLES = [
    "two\nlines",
    "  ",
    "",
    "null",
    "📰📰📰",
    'tab\tand "quote" \\',
    "x" * 700,
    "x" * 690 + "y",
]
IDS = ["", "9", "10", "Z", "z", "📰", "￿", "a b"]


def make_edge_case_rows() -> dict[str, list]:
    """Generate rows per table with scattered nulls, one-third duplicate articles and one heavily revised article."""
    rng = random.Random(11)

    def random_text(size):
        return " ".join(
            rng.choices(WORDS, k=size)
            + [f"rare{rng.randrange(40)}" for _ in range(size)]
        )

    def make_article(docid, title):
        fields = {
            "author": "Desk",
            "source": rng.choice(["A", ""]),
            "published_date": rng.randrange(-3, 9) * 2**25,
        }
        row = article(
            docid, title, *(random_text(2) for _ in range(rng.randrange(8))), **fields
        )
        return row | {name: None for name in ARTICLE_FIELDS if rng.random() < 0.1}

    archive = [
        *map(make_article, IDS, TITLES),
        *(make_article(f"n{n}", random_text(2)) for n in range(52)),
    ]
    duplicate = article(
        "", "Storm vote", random_text(3), author="Desk", published_date=5
    )
    archive += [duplicate | {"id": f"copy {n}"} for n in range(30)]
    lines = [
        (
            duplicate | {"id": "hot"}
            if n % 3
            else make_article(rng.choice(archive)["id"], "Storm votes")
        )
        for n in range(30)
    ]
    deliveries = [
        make_delivery(n, 12 * rng.randrange(6), line)
        for n, line in enumerate([*lines, "", "[]", '{"id":"cut'])
    ]
    query_texts = [
        "",
        " ",
        "the of",
        "Storm",
        "storm  ",
        "null",
        "a/b `c` \\ %s",
        *(random_text(n % 3) for n in range(12)),
    ]
    requests = [
        (
            n,
            START_TIME + timedelta(hours=5 * n),
            rng.choice([*query_texts, None, "stomr"]),
        )
        for n in range(40)
    ]
    return {
        "articles": archive,
        "article_feed": deliveries + deliveries[-6:] * 5,
        "query_lines": list(enumerate(query_texts)),
        "stop_words": [("the",), ("the",), ("of",), ("",), ("City",)],
        "search_requests": requests + requests[:3] * 8,
        "judgments": [
            (
                n,
                rng.choice([*query_texts, "gone"]),
                rng.choice([*IDS, "copy 0", "gone"]),
                None,
                rng.choice([None, 0, 1, 3]),
            )
            for n in range(150)
        ],
    }


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.mark.parametrize(
    "name",
    [
        "link_authority",
        "approx_title_twins",
        "approx_frequent_phrases",
        "classify_sections",
        "learn_topical_shards",
        "semantic_search",
        "discover_result_subtopics",
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert jobs()[name](spark, write_tables(tmp_path, {})).isEmpty()
