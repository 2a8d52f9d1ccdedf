"""Compare jobs with plain Python reference implementations (no SQL) on a small synthetic archive."""

import json
import math
import random
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from statistics import mean, stdev

import pyarrow as pa
import pytest

from broadsheet.cli import jobs
from broadsheet.functions.porter import stem
from broadsheet.operators import skipping
from tests.support.brute_force import distance, is_near_duplicate
from tests.support.oracle import assert_same_rows
from tests.support.plain_search import (
    PlainSearch,
    sort_hits,
    paragraphs,
    valid_deliveries,
)
from tests.support.rows import START_TIME, article, make_delivery, write_tables

RNG = random.Random(21)
WORDS = (
    "the of Storm storms flooding river bank votes voting city rain wind café".split()
)
WORDS += [f"w{n}" for n in range(90)]


def text(n_words: int) -> str:
    return " ".join(
        RNG.choices(WORDS, [1 / (n + 6) for n in range(len(WORDS))], k=n_words)
    )


def make_random_article(docid: str) -> dict:
    title = RNG.choice(
        [
            None,
            "",
            "Storm over the river",
            "Storms over a river",
            *(text(4) for _ in range(6)),
        ]
    )
    fields = {
        name: RNG.choice([None, "", "A", "A", "B"])
        for name in ("source", "type", "author")
    }
    row = article(
        docid,
        title,
        *(text(RNG.randrange(6)) for _ in range(RNG.randrange(8))),
        **fields,
    )
    row["contents"] += RNG.choice(
        [[], [None], [{"type": "kicker", "content": RNG.choice(["World", "Local"])}]]
    )
    return row | {"published_date": RNG.choice([None, 0, -5, 5, 3 * 10**9, 10**12])}


ARCHIVE = [make_random_article(f"d{n}") for n in range(70)]
FEED = [
    make_delivery(
        n, RNG.randrange(0, 96, 6), make_random_article(f"d{RNG.randrange(50, 85)}")
    )
    for n in range(50)
]
FEED += [
    *FEED[:5],
    make_delivery(60, 1, "[]"),
    make_delivery(61, 1, '{"title":"storm"}'),
]
QUERIES = [
    "storm",
    "Storm",
    "storm river",
    "rain rain wind",
    "voting city",
    "bank",
    "bank",
]
QUERIES += ["w80 nothing", "the", "", "w7"]
REQUESTS = [
    (
        n,
        START_TIME + timedelta(hours=n),
        RNG.choice([*QUERIES, None, "The storm!", text(2)]),
    )
    for n in range(110)
]
JUDGMENTS = [
    (
        n,
        RNG.choice([*QUERIES, "gone"]),
        f"d{RNG.randrange(75)}",
        None,
        RNG.choice([None, 0, 1, 2]),
    )
    for n in range(400)
]
VALID_DELIVERIES = valid_deliveries(FEED)


def build_reference_search(articles: list[dict], n_paragraphs: int = 5) -> PlainSearch:
    return PlainSearch(articles, QUERIES, {"the", "of"}, n_paragraphs)


REFERENCE_SEARCH = build_reference_search(ARCHIVE)
REFERENCE_IMPLEMENTATIONS = {}


def definition(rows):
    REFERENCE_IMPLEMENTATIONS[rows.__name__] = rows
    return rows


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_relevance_labels(query: str) -> dict[str, int]:
    graded = [
        (grade, docid)
        for _, judged_query, docid, _, grade in JUDGMENTS
        if judged_query == query and grade is not None
    ]
    return {
        docid: grade
        for grade, docid in sorted(graded)
        if docid in REFERENCE_SEARCH.articles
    }


JUDGED_QUERIES = [
    query
    for query in REFERENCE_SEARCH.queries
    if any(get_relevance_labels(query).values())
]


def precision_and_ndcg(query: str, page: list[tuple]) -> tuple[float, float]:
    def dcg(grades: list[int]) -> float:
        return sum(
            (2**grade - 1) / math.log2(rank + 1)
            for rank, grade in enumerate(grades[:10], 1)
        )

    labels = get_relevance_labels(query)
    grades = [labels.get(docid, 0) for _, docid, *_ in page]
    return sum(map(bool, grades)) / 10, dcg(grades) / dcg(
        sorted(labels.values(), reverse=True)
    )


@definition
def matching_articles():
    for docid, doc in REFERENCE_SEARCH.articles.items():
        if REFERENCE_SEARCH.counts[docid].keys() & REFERENCE_SEARCH.uses:
            blocks = [
                block and dict(sorted(block.items())) for block in doc["contents"]
            ]
            contents = json.dumps(blocks, separators=(",", ":"), ensure_ascii=False)
            yield docid, None, doc["title"], doc["author"], doc[
                "published_date"
            ], contents, doc["type"], doc["source"]


@definition
def term_frequencies():
    for docid, counts in REFERENCE_SEARCH.counts.items():
        yield from (
            (docid, term, tf, counts.total())
            for term, tf in counts.items()
            if term in REFERENCE_SEARCH.uses
        )


@definition
def collection_frequencies():
    return [
        (term, cf, uses, cf * uses)
        for term, cf in REFERENCE_SEARCH.cf.items()
        if (uses := REFERENCE_SEARCH.uses[term])
    ]


@definition
def query_matches():
    n_docs = len(REFERENCE_SEARCH.articles)
    for query in REFERENCE_SEARCH.queries:
        query_tf = Counter(REFERENCE_SEARCH.terms(query))
        for docid, counts in REFERENCE_SEARCH.counts.items():
            for term in query_tf.keys() & counts:
                statistics = (
                    REFERENCE_SEARCH.cf[term] * REFERENCE_SEARCH.uses[term],
                    n_docs,
                    REFERENCE_SEARCH.total_terms // n_docs,
                )
                yield query, docid, term, query_tf[term], query_tf.total(), counts[
                    term
                ], counts.total(), *statistics


@definition
def search_skipping_blocks():
    return REFERENCE_SEARCH.run("exact")


@definition
def bm25_baseline():
    return REFERENCE_SEARCH.run("bm25")


@definition
def search_all_terms():
    for query in REFERENCE_SEARCH.queries:
        hits = [
            hit
            for hit in REFERENCE_SEARCH.hits(query, "exact")
            if set(REFERENCE_SEARCH.terms(query))
            <= REFERENCE_SEARCH.counts[hit[0]].keys()
        ]
        yield from ((query, *row) for row in REFERENCE_SEARCH.walk(hits))


@definition
def fuse_rankings():
    for query in REFERENCE_SEARCH.queries:
        fused_scores = Counter()
        for mode in ("exact", "bm25"):
            for rank, (docid, _) in enumerate(
                REFERENCE_SEARCH.hits(query, mode)[:100], 1
            ):
                fused_scores[docid] += 1 / (60 + rank)
        yield from (
            (query, *row) for row in REFERENCE_SEARCH.walk(sort_hits(fused_scores))
        )


@definition
def feedback_terms():
    for query in REFERENCE_SEARCH.queries:
        feedback_tf = sum(
            (
                REFERENCE_SEARCH.counts[docid]
                for _, docid, *_ in REFERENCE_SEARCH.page(query, "exact")[:3]
            ),
            Counter(),
        )
        mean_tf = {
            term: REFERENCE_SEARCH.cf[term] / len(ARCHIVE) for term in feedback_tf
        }
        weights = {
            term: feedback_tf[term] * math.log2((1 + p) / p) + math.log2(1 + p)
            for term, p in mean_tf.items()
        }
        yield from (
            (query, rank, *entry)
            for rank, entry in enumerate(sort_hits(weights)[:10], 1)
        )


@definition
def expanded_search():
    for query, rows in group_by(feedback_terms(), lambda row: row[0]).items():
        weights = Counter()
        for raw_weights in Counter(REFERENCE_SEARCH.terms(query)), dict(
            row[2:] for row in rows
        ):
            weights.update(
                {
                    term: value / max(raw_weights.values())
                    for term, value in raw_weights.items()
                }
            )
        yield from ((query, *row) for row in REFERENCE_SEARCH.page(weights, "exact"))


@definition
def related_articles():
    for docid, counts in REFERENCE_SEARCH.counts.items():
        hits = REFERENCE_SEARCH.hits(
            {term: 1 for term in counts if 2 <= REFERENCE_SEARCH.df[term] <= 50},
            "exact",
        )
        candidates = [
            hit
            for hit in hits
            if hit[0] != docid
            and not is_near_duplicate(
                REFERENCE_SEARCH.title(hit[0]), REFERENCE_SEARCH.title(docid)
            )
        ]
        yield from ((docid, *row[:3]) for row in REFERENCE_SEARCH.walk(candidates, 5))


@definition
def rerank_for_variety():
    for query in REFERENCE_SEARCH.queries:
        hits, selected = REFERENCE_SEARCH.hits(query, "compat")[:50], []
        for rank in range(1, min(10, len(hits)) + 1):
            gains = {
                original_rank: 0.7 * score / hits[0][1]
                + 0.3
                * min(
                    (
                        distance(
                            REFERENCE_SEARCH.title(docid), REFERENCE_SEARCH.title(other)
                        )
                        for other in selected
                    ),
                    default=1,
                )
                for original_rank, (docid, score) in enumerate(hits, 1)
                if docid not in selected
            }
            original_rank, gain = sort_hits(gains)[0]
            selected.append(hits[original_rank - 1][0])
            yield query, rank, selected[-1], original_rank, gain


@definition
def search_per_source():
    for source, docs in group_by(ARCHIVE, lambda row: row["source"] or "").items():
        yield from (
            (source, *row) for row in build_reference_search(docs).run("compat")
        )


@definition
def search_facets():
    def get_facet_value(doc: dict, facet: str) -> str:
        kickers = [
            block["content"]
            for block in doc["contents"]
            if block and block.get("type") == "kicker"
        ]
        return "".join(kickers[:1]) if facet == "section" else doc[facet] or ""

    for query in REFERENCE_SEARCH.queries:
        hits = REFERENCE_SEARCH.hits(query, "exact")
        entries = [
            (facet, hit)
            for facet in ("source", "type", "author", "section")
            for hit in hits
        ]
        by_value = group_by(
            entries,
            lambda entry: (
                entry[0],
                get_facet_value(REFERENCE_SEARCH.articles[entry[1][0]], entry[0]),
            ),
        )
        for key, group in by_value.items():
            yield query, *key, len(group), *group[0][1]


@definition
def query_timeline():
    dates = {
        doc["id"]: doc["published_date"] for doc in ARCHIVE if doc["published_date"]
    }
    months = {
        docid: datetime.fromtimestamp(ms / 1000, UTC).date().replace(day=1)
        for docid, ms in dates.items()
    }
    for query in REFERENCE_SEARCH.queries:
        for month, hits in group_by(
            REFERENCE_SEARCH.hits(query, "exact"), lambda hit: months.get(hit[0])
        ).items():
            if month:
                yield query, month, len(hits), len(hits) / list(months.values()).count(
                    month
                ), hits[0][0]


@definition
def result_snippets():
    def build_snippet(doc: dict, query_terms: set[str]) -> tuple:
        lead = paragraphs(doc)[:5]
        matches = [
            [term for term in REFERENCE_SEARCH.terms(paragraph) if term in query_terms]
            for paragraph in lead
        ]
        if not any(matches):
            return None, None
        best_index = max(
            range(len(lead)), key=lambda i: (len(set(matches[i])), len(matches[i]), -i)
        )
        segments = re.split("([A-Za-z0-9]+)", lead[best_index])
        return best_index + 1, "".join(
            (
                f"[{segment}]"
                if query_terms & set(REFERENCE_SEARCH.terms(segment))
                else segment
            )
            for segment in segments
        )

    for query, rank, docid, *_ in REFERENCE_SEARCH.run("compat"):
        yield query, rank, docid, *build_snippet(
            REFERENCE_SEARCH.articles[docid], set(REFERENCE_SEARCH.terms(query))
        )


@definition
def archive_profile():
    for key, docs in group_by(
        ARCHIVE, lambda row: (row["source"] or "", row["type"] or "")
    ).items():
        paragraph_counts, lengths = [len(paragraphs(row)) for row in docs], [
            REFERENCE_SEARCH.counts[row["id"]].total() for row in docs
        ]
        n_untitled = sum(not row["title"] for row in docs)
        n_truncated = sum(count > 5 for count in paragraph_counts)
        yield *key, len(docs), n_untitled, paragraph_counts.count(
            0
        ), n_truncated, lengths.count(0), mean(lengths), max(lengths)


@definition
def overfrequent_terms():
    tokens = {
        token
        for doc in ARCHIVE
        for token in REFERENCE_SEARCH.tokens(REFERENCE_SEARCH.text(doc))
    } - REFERENCE_SEARCH.stop_words
    for term, surface_forms in group_by(sorted(tokens), stem).items():
        if (max_uses := len(ARCHIVE) // REFERENCE_SEARCH.cf[term]) < 10:
            yield term, REFERENCE_SEARCH.cf[term], REFERENCE_SEARCH.df[
                term
            ], max_uses, surface_forms


@definition
def compare_scoring_modes():
    pages = map(REFERENCE_SEARCH.run, ("compat", "exact"))
    runs = [
        {(query, docid): (rank, score) for query, rank, docid, score, _ in rows}
        for rows in pages
    ]
    return [
        (*key, *runs[0].get(key, [None] * 2), *runs[1].get(key, [None] * 2))
        for key in runs[0] | runs[1]
    ]


@definition
def evaluate_rankings():
    for query in JUDGED_QUERIES:
        labels, page = get_relevance_labels(query), REFERENCE_SEARCH.page(
            query, "compat"
        )
        reciprocal_rank = next(
            (1 / rank for rank, docid, *_ in page if labels.get(docid)), 0
        )
        precision, ndcg = precision_and_ndcg(query, page)
        yield query, sum(map(bool, labels.values())), sum(
            row[1] in labels for row in page
        ), precision, reciprocal_rank, ndcg


@definition
def sweep_search_settings():
    for n_paragraphs in (1, 5, 20):
        search = build_reference_search(ARCHIVE, n_paragraphs)
        for percent in (30, 50, 70):
            pages = [
                search.walk(search.hits(query, "exact"), threshold=percent / 100)
                for query in JUDGED_QUERIES
            ]
            yield n_paragraphs, percent, sum(map(len, pages)), *map(
                mean, zip(*map(precision_and_ndcg, JUDGED_QUERIES, pages))
            )


@definition
def compare_run_quality():
    modes = "compat", "exact", "bm25"
    metrics_by_mode = {
        mode: [
            precision_and_ndcg(query, REFERENCE_SEARCH.page(query, mode))
            for query in JUDGED_QUERIES
        ]
        for mode in modes
    }
    for mode, metrics in metrics_by_mode.items():
        deltas = [
            round(ndcg - baseline, 12)
            for (_, ndcg), (_, baseline) in zip(metrics, metrics_by_mode["compat"])
        ]
        t_statistic = (
            mean(deltas) / stdev(deltas) * math.sqrt(len(deltas))
            if any(deltas)
            else None
        )
        yield mode, len(metrics), *map(mean, zip(*metrics)), sum(
            d > 0 for d in deltas
        ), sum(d < 0 for d in deltas), t_statistic


@definition
def judging_pool():
    rows = [
        row
        for mode in ("compat", "exact", "bm25")
        for row in REFERENCE_SEARCH.run(mode)
    ]
    for (query, docid), group in group_by(rows, lambda row: (row[0], row[2])).items():
        if docid not in get_relevance_labels(query):
            yield query, docid, len(group), min(
                row[1] for row in group
            ), REFERENCE_SEARCH.title(docid)


@definition
def unanswered_requests():
    def classify_outcome(query: str | None) -> int:
        n_results = len(REFERENCE_SEARCH.page(query, "exact"))
        return bool(REFERENCE_SEARCH.terms(query)) + (n_results > 0) + (n_results == 10)

    for day, requests in group_by(REQUESTS, lambda request: request[1].date()).items():
        outcomes = Counter(classify_outcome(query) for *_, query in requests)
        yield day, len(requests), *(outcomes[kind] for kind in range(4))


@definition
def article_retrievability():
    impressions = [
        (docid, rank, query)
        for *_, query in REQUESTS
        for rank, docid, *_ in REFERENCE_SEARCH.page(query, "exact")
    ]
    by_article = group_by(impressions, lambda row: row[0])
    for docid in REFERENCE_SEARCH.articles:
        group = by_article[docid]
        yield docid, len(group), len({row[2] for row in group}), min(
            (row[1] for row in group), default=None
        )


@definition
def search_raw_feed():
    search = build_reference_search(VALID_DELIVERIES)
    return [
        (*row, search.articles[row[2]]["delivery_id"]) for row in search.run("compat")
    ]


@definition
def ranking_changes_after_feed():
    pages = REFERENCE_SEARCH.run("compat"), build_reference_search(
        ARCHIVE + VALID_DELIVERIES
    ).run("compat")
    old_ranks, new_ranks = (
        {(query, docid): rank for query, rank, docid, *_ in rows} for rows in pages
    )
    for key in old_ranks | new_ranks:
        old, new = old_ranks.get(key), new_ranks.get(key)
        yield *key, old, new, (
            "entered"
            if not old
            else (
                "left"
                if not new
                else "up" if new < old else "down" if new > old else "same"
            )
        )


@definition
def replay_daily_search():
    for day, requests in group_by(REQUESTS, lambda request: request[1].date()).items():
        search = build_reference_search(
            ARCHIVE
            + [
                version
                for version in VALID_DELIVERIES
                if version["sent_at"].date() < day
            ]
        )
        for query, n_requests in Counter(query for *_, query in requests).items():
            for row in search.page(query, "exact"):
                yield day, query, *row, search.articles[row[1]].get(
                    "delivery_id"
                ), n_requests


@definition
def suggest_query_completions():
    def has_full_match(terms: set[str]) -> bool:
        return bool(terms) and any(
            terms <= counts.keys() for counts in REFERENCE_SEARCH.counts.values()
        )

    request_counts = Counter(
        " ".join(REFERENCE_SEARCH.tokens(query))
        for *_, query in REQUESTS
        if has_full_match(set(REFERENCE_SEARCH.terms(query)))
    )
    for prefix in {
        completion[: end + 1]
        for completion in request_counts
        for end in range(len(completion))
    }:
        completions = sort_hits(
            {
                completion: n
                for completion, n in request_counts.items()
                if completion.startswith(prefix)
            }
        )
        yield from (
            (prefix, rank, *entry) for rank, entry in enumerate(completions[:10], 1)
        )


@definition
def stream_query_alerts():
    for query in REFERENCE_SEARCH.queries:
        threshold = sum(
            score
            for rank, _, score, _ in REFERENCE_SEARCH.page(query, "exact")
            if rank == 10
        )
        for version in VALID_DELIVERIES:
            if round(
                score := REFERENCE_SEARCH.score(
                    query, REFERENCE_SEARCH.count(version), "exact"
                ),
                9,
            ) > round(threshold, 9):
                yield query, version["delivery_id"], version["id"], score, version[
                    "title"
                ]


@definition
def stream_term_statistics():
    merged = build_reference_search(ARCHIVE + VALID_DELIVERIES)
    return [
        (
            term,
            merged.df[term],
            merged.cf[term],
            len(merged.articles),
            merged.cf.total(),
        )
        for term in REFERENCE_SEARCH.uses
    ]


@definition
def stream_answer_requests():
    for request_id, _, query in REQUESTS:
        page = REFERENCE_SEARCH.page(query, "exact")
        yield request_id, [row[1] for row in page], page[0][2] if page else None


@definition
def stream_trending_terms():
    windows = group_by(
        REQUESTS, lambda request: request[1].replace(hour=request[1].hour // 6 * 6)
    )
    term_counts = {
        t: Counter(
            term for row in requests for term in set(REFERENCE_SEARCH.terms(row[2]))
        )
        for t, requests in windows.items()
    }
    for start, current in term_counts.items():
        previous = term_counts.get(start - timedelta(hours=6), Counter())
        for rank, (term, _) in enumerate(sort_hits(current - previous)[:5], 1):
            yield start, rank, term, current[term], previous[term]


@pytest.fixture(scope="module")
def made_up_folder(spark, tmp_path_factory) -> str:
    tables = {
        "articles": ARCHIVE,
        "article_feed": FEED,
        "query_lines": list(enumerate(QUERIES)),
        "stop_words": list(zip(REFERENCE_SEARCH.stop_words)),
        "search_requests": REQUESTS + REQUESTS[:9],
        "judgments": JUDGMENTS,
    }
    return write_tables(tmp_path_factory.mktemp("made-up"), tables)


def assert_matches_reference(spark, data_dir: str, job_name: str) -> None:
    actual = jobs()[job_name](spark, data_dir).toArrow()
    expected = [
        dict(zip(actual.column_names, row, strict=True))
        for row in REFERENCE_IMPLEMENTATIONS[job_name]()
    ]
    assert expected
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference(spark, made_up_folder, name):
    assert_matches_reference(spark, made_up_folder, name)


@pytest.mark.parametrize(
    "name",
    [
        "unanswered_requests",
        "search_per_source",
        "evaluate_rankings",
        "stream_query_alerts",
    ],
)
def test_job_matches_reference_when_hot_keys_are_split(
    spark, made_up_folder, as_if_large, name
):
    assert_matches_reference(spark, made_up_folder, name)


@pytest.mark.parametrize(
    "name",
    [
        "replay_daily_search",
        "search_per_source",
        "fuse_rankings",
        "compare_scoring_modes",
    ],
)
def test_job_matches_reference_when_block_skipping_is_forced(
    spark, made_up_folder, configure, monkeypatch, name
):
    configure("spark.broadsheet.skippingMatches", 0)
    monkeypatch.setattr(skipping, "_CANDIDATE_COST", "0")
    assert_matches_reference(spark, made_up_folder, name)
