"""Explicit schemas for the input tables. Schema inference is never used."""

# Content block and article fields, in the order used by the JSON Lines news format.
BLOCK_FIELDS = (
    "content",
    "subtype",
    "type",
    "mime",
    "fullcaption",
    "imageURL",
    "imageHeight",
    "imageWidth",
    "blurb",
    "role",
    "name",
    "bio",
    "kicker",
)
BLOCK_SCHEMA = "struct<" + ", ".join(f"{name} string" for name in BLOCK_FIELDS) + ">"
ARTICLE_FIELDS = {
    "article_url": "string",
    "title": "string",
    "author": "string",
    "published_date": "bigint",
    "contents": f"array<{BLOCK_SCHEMA}>",
    "type": "string",
    "source": "string",
}
ARTICLE_BODY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ARTICLE_FIELDS.items()
)
ARTICLE_SCHEMA = f"id string, {ARTICLE_BODY_SCHEMA}"

TABLE_SCHEMAS = {
    "articles": ARTICLE_SCHEMA,
    "article_feed": "delivery_id bigint, sent_at timestamp, json_line string",
    "query_lines": "line_no bigint, query_text string",
    "stop_words": "word string",
    "search_requests": "request_id bigint, requested_at timestamp, query_text string",
    "judgments": "judgment_id bigint, query_text string, docid string, assessor string, grade int",
}
