"""A skewed synthetic archive: a few common terms dominate the postings, while rare names dominate the vocabulary."""

import random

from tests.support.rows import START_TIME, article, paragraph

N_ARTICLES, N_TERMS = 400, 32


def make_article(index: int) -> dict:
    words = [
        f"w{n}"
        for n in random.Random(index).sample(
            range(index % 2 * 20, 80 + index % 2 * 20), N_TERMS - 2
        )
    ]
    kicker = {"type": "kicker", "content": f"section{index % 2}"}
    return article(
        f"a{index}",
        f"name{index} place{index}",
        contents=[kicker, paragraph(" ".join(words))],
    )


ARCHIVE = [make_article(index) for index in range(N_ARTICLES)]
N_POSTINGS = N_ARTICLES * N_TERMS
# Null titles are never deduplicated, so the top hits are enough to fill a result page.
UNTITLED_ARCHIVE = [row | {"title": None} for row in ARCHIVE]
# The top 60 hits for "storm" share a title, so its result page needs a refill to reach the last hit.
DUPLICATE_ARTICLES = [
    *(
        article(f"r{n:02d}", "Coast road closed", "storm storm at sea")
        for n in range(60)
    ),
    article("other", "Quiet week ahead", "storm far out at sea"),
]
COMMON_REQUESTS = [
    (n, START_TIME, f"w{20 + n % 10} w{40 + n // 10}") for n in range(60)
]
