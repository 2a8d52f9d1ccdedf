"""Expressions over the columns of an article.

They reference individual fields of ``contents`` rather than whole structs, so Parquet scans can prune nested columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAD_PARAGRAPHS = 5
DAY_MS = 24 * 60 * 60 * 1000

_MAX_EPOCH_DAY = 2_000_000_000
_PARAGRAPHS_SQL = """coalesce(
    array_compact(zip_with(contents.content, contents.subtype, (text, kind) -> if(kind = 'paragraph', text, NULL))),
    array())"""


def paragraphs() -> Column:
    """Return the non-null content of every block whose subtype is exactly ``paragraph``. The array is never null."""
    return F.expr(_PARAGRAPHS_SQL)


def lead(count: int = LEAD_PARAGRAPHS) -> Column:
    """Return the first ``count`` paragraphs. Empty paragraphs count towards the limit."""
    return F.expr(f"slice({_PARAGRAPHS_SQL}, 1, {count:d})")


def lead_text(count: int = LEAD_PARAGRAPHS) -> Column:
    """Return the default search text: the title and the lead paragraphs, including markup."""
    return F.concat_ws("\n", "title", lead(count))


def full_text() -> Column:
    """Concatenate the title, all paragraphs and all image captions, replacing each HTML tag with a space."""
    segments_sql = f"concat(array(title), {_PARAGRAPHS_SQL}, coalesce(contents.fullcaption, array()))"
    # The second alternative consumes and preserves an unclosed tag, which avoids rescanning the text for every "<".
    return F.concat_ws(
        "\n",
        F.expr(
            f"transform({segments_sql}, text -> regexp_replace(text, '<[^>]*+>|(<[^>]*+)', ' $1'))"
        ),
    )


def section() -> Column:
    """Return the content of the first ``kicker`` block, or null if there is none."""
    return F.expr(
        "get(contents.content, int(array_position(contents.type, 'kicker')) - 1)"
    )


def link_targets() -> Column:
    """Return the distinct URLs linked from the paragraphs, with fragments removed."""
    links_sql = """regexp_extract_all(text, 'href="([^"#]*+)[^"]*+"')"""
    return F.expr(
        f"array_distinct(flatten(transform({_PARAGRAPHS_SQL}, text -> {links_sql})))"
    )


def period_index(epoch_time: str, period_length: int = DAY_MS) -> Column:
    """Return the index of the fixed-length period containing a timestamp, from 1970-01-01 UTC (negative before it)."""
    return F.expr(
        f"{epoch_time} div {period_length:d} - if({epoch_time} % {period_length:d} < 0, 1, 0)"
    )


def utc_date(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a UTC date, regardless of the session time zone.

    Out-of-range values are clamped to ``_MAX_EPOCH_DAY`` days (over five million years) either side of the epoch.
    """
    day = period_index(epoch_ms)
    return F.date_from_unix_date(
        F.when(day > _MAX_EPOCH_DAY, _MAX_EPOCH_DAY)
        .when(day < -_MAX_EPOCH_DAY, -_MAX_EPOCH_DAY)
        .otherwise(day)
    )


def published_month() -> Column:
    """Return the first day of the UTC month of publication, or null if ``published_date`` is null or 0."""
    return F.trunc(utc_date("nullif(published_date, 0)"), "month")
