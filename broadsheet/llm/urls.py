"""Allow and block lists for URLs, matched through hashed host-suffix and path-prefix expressions. Built-ins only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import join_nested_rows, unnest_rows
from broadsheet.operators.skew import lookup_join
from broadsheet.staging import checkpoint_and_measure

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """The rows of ``pages`` with the ``host`` and ``path`` of their ``url``, the winning ``rule`` and a ``verdict``.

    ``rules`` has the columns ``host, path, verdict`` and may be of any size. A rule fits its host and all subdomains if
    the URL's path starts with the rule's. The longest rule wins; at equal length, blocking beats allowing. Where none
    fits, the rule is null and the verdict is ``default``.

    A URL is expanded into its host suffixes and path prefixes, but only in the shapes that some rule has. These meet
    the rules in an equi-join on the first ``prefix_bytes`` (1 to 7) of their SHA-256, and the full digest confirms.
    URLs that agree as far as any rule reaches share one decision, so a few short rules decide a whole site at once.

    The host is taken as written, with any port, and only A-Z are lower-cased. A null URL, or one without ``://``, has
    an empty host and path. Repeated pages stay. Repeated rules count once, a rule's null path is empty, and a rule
    without host or verdict is ignored. An empty table of pages gives no rows, and one of rules the default. Other
    columns pass through unless named like an output.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be from 1 to 7")
    listed = checkpoint_and_measure(_hash_rules(rules, prefix_bytes))
    shapes = listed.table.agg(F.collect_set("shape")).scalar()

    reach = listed.table.agg(F.max("shape.labels"), F.max("shape.path_chars")).first()
    key = _url_match_key(F.col("url"), *(most or 0 for most in reach))
    parsed = pages.select(key.alias("key"), shapes.alias("shapes"))
    host, path = F.col("key.host"), F.col("key.path")
    expanded = parsed.select("key", F.inline("shapes")).where(
        F.length(path) >= F.col("path_chars")
    )
    digest = _url_digest(
        F.expr("substring_index(key.host, '.', -labels)"), F.left(path, "path_chars")
    )
    expressions = expanded.where(_count_host_labels(host) >= F.col("labels")).select(
        "key", digest.alias("digest")
    )

    candidates = lookup_join(
        expressions.withColumn(
            "prefix", _digest_prefix_as_long("digest", prefix_bytes)
        ),
        listed,
        ["prefix"],
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    winners = (
        candidates.where("digest = rule_digest")
        .groupBy("key")
        .agg(F.max(precedence).alias("winner"))
    )
    judged = join_nested_rows(
        pages,
        key,
        checkpoint_and_measure(winners.select("key", "winner.rule", "winner.verdict")),
    )
    host, path = _parse_host_and_path(F.col("row.url"))
    return unnest_rows(
        judged,
        host=host,
        path=path,
        rule=F.col("rule"),
        verdict=F.coalesce("verdict", F.lit(default)),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    hashed = rules.where("host != '' AND verdict IS NOT NULL").select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.struct(
            _count_host_labels(host).alias("labels"), F.length(path).alias("path_chars")
        ).alias("shape"),
        _url_digest(host, path).alias("rule_digest"),
    )
    return hashed.distinct().withColumn(
        "prefix", _digest_prefix_as_long("rule_digest", prefix_bytes)
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host), path


def _url_match_key(url: Column, labels: int, path_chars: int) -> Column:
    """The end of the ``host`` and the start of the ``path``: all that rules of at most this reach can tell apart."""
    host, path = _parse_host_and_path(url)
    return F.struct(
        F.substring_index(host, ".", -labels).alias("host"),
        F.substring(path, 1, path_chars).alias("path"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _url_digest(host: Column, path: Column) -> Column:
    """Neither part of a URL can hold a question mark, so it separates them without ambiguity."""
    return F.unhex(F.sha2(F.concat_ws("?", host, path), 256))


def _digest_prefix_as_long(digest: str, n_bytes: int) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, n_bytes)), 16, 10).cast("long")
