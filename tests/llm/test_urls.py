import random
import re

import pyarrow.parquet as pq
import pytest

from broadsheet.llm.jobs import URL_RULES_SQL, url_report
from broadsheet.llm.urls import apply_url_rules
from tests.llm.support import (
    preserves_conflicting_columns,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.plans import get_shuffle_keys

RULES_SCHEMA = "host string, path string, verdict string"


def reference_verdict(url: str | None, rules) -> tuple:
    host_and_path = (
        re.split("[?#]", url.split("://", 1)[1])[0] if url and "://" in url else ""
    )
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    matching_rules = [
        (h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    candidates = [
        (len(rule), verdict == "block", rule, verdict)
        for rule, verdict in matching_rules
    ]
    return host, path, *max(candidates, default=(0, 0, None, "allow"))[2:]


def judged(spark, urls, rules, **options) -> list[tuple]:
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = (
        apply_url_rules(pages_df, spark.createDataFrame(rules, RULES_SCHEMA), **options)
        .orderBy("page_id")
        .collect()
    )
    return [(row.host, row.path, row.rule, row.verdict) for row in rows]


def test_report_matches_reference(spark, folder):
    rules = spark.sql(URL_RULES_SQL).collect()
    report_df = url_report(spark, folder)
    pages = pq.read_table(f"{folder}/pages.parquet").sort_by("page_id").to_pylist()
    assert sorted(map(tuple, report_df.collect())) == [
        (p["page_id"], *reference_verdict(p["url"], rules)) for p in pages
    ]
    assert not uses_python_udf(report_df)


@pytest.mark.parametrize("large", [False, True])
def test_hash_prefix_collisions_and_edge_case_urls(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices("xy/😀", k=rng.randint(0, 4)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ] + [("b.b", "", "block")]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(['', '?q=/x', '#/y'])}"
        for _ in range(400)
    ] + ["http://a/x"] * 200
    urls += [None, "", "a/x", "://", "HTTP://B.B", "x://É.A?://b/", "a?b://a/"]
    urls += ["http://a:80/x", "http://.a/\nx", "http://a./"]
    assert judged(spark, urls, rules, prefix_bytes=1) == [
        reference_verdict(url, rules) for url in urls
    ]


def test_pages_matching_the_same_rules_are_not_shuffled(spark, configure):
    configure("spark.broadsheet.broadcastBytes", 1000)
    pages_df = spark.range(5000).selectExpr(
        "concat('http://site', id, '.example.org/es/page', id) AS url"
    )
    verdicts_df = apply_url_rules(pages_df, spark.sql(URL_RULES_SQL))
    assert get_shuffle_keys(verdicts_df) == []
    assert (
        verdicts_df.where(
            "verdict = 'block' AND url = concat('http://', host, path)"
        ).count()
        == 5000
    )


def test_rule_precedence_and_edge_case_rules(spark):
    rules = [
        ("ORG", "/", "allow"),
        ("a.org", "/", "allow"),
        ("org", "/xy", "block"),
        ("org", "/xy", "block"),
    ]
    rules += [("net", None, "allow"), (None, "/", "allow"), ("com", "/", None)]
    urls = [
        "http://a.org/xy",
        "http://a.org/x",
        "http://ba.org/",
        "http://a.org",
        "http://a.net",
        "http://a.com/",
    ]
    assert [row[2:] for row in judged(spark, urls, rules, default="block")] == [
        ("org/xy", "block"),
        ("a.org/", "allow"),
        ("org/", "allow"),
        (None, "block"),
        ("net", "allow"),
        (None, "block"),
    ]


def test_empty_tables_duplicate_rows_and_extra_columns(spark):
    assert judged(spark, [], [("a", "/", "block")]) == []
    assert judged(spark, ["http://a/"], []) == [("a", "/", None, "allow")]
    pages_df = spark.createDataFrame(
        [(None, "http://x.com/de/", "old")] * 2,
        "page_id long, url string, Verdict string",
    )
    rows = apply_url_rules(
        with_conflicting_columns(pages_df), spark.sql(URL_RULES_SQL)
    ).collect()
    assert [row.verdict for row in rows] == [
        "block",
        "block",
    ] and preserves_conflicting_columns(rows)


def test_very_long_urls(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/x", "block")]
    urls = [
        f"http://{'a.' * 100_000}org{'/x' * 200_000}",
        f"http://{'a' * 300_000}.org/x/x?{'q' * 300_000}",
    ]
    assert judged(spark, urls, rules) == [reference_verdict(url, rules) for url in urls]
