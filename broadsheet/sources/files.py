"""Readers and parsers for query files and JSON Lines articles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.sources.schemas import ARTICLE_SCHEMA, ARTICLE_FIELDS, BLOCK_FIELDS

# Match JSON numbers that the parser reformats (floats and -0). The first pattern is a cheap pre-check; the second
# matches everything through the next such number outside a string. A published_date of -0 must stay numeric.
_ANY_FRACTION_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
_NEXT_FRACTION_PATTERN = (
    r'\G((?:"published_date"\s*+:\s*+-0(?![.eE])|"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def read_queries(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file or directory with one query per line, returning ``query, n_lines``."""
    return distinct_queries(spark.read.text(path), "value")


def distinct_queries(lines_df: DataFrame, text_col: str) -> DataFrame:
    """Count the occurrences of each distinct line, without normalisation, returning ``query, n_lines``."""
    return lines_df.groupBy(F.col(text_col).alias("query")).agg(
        F.count("*").alias("n_lines")
    )


def read_articles(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read a JSON Lines file or directory as nested articles.

    A malformed line fails the job if ``strict`` and is skipped otherwise.
    """
    return parse_articles(spark.read.text(path), "value", strict)


def parse_articles(
    lines_df: DataFrame, text_col: str, strict: bool = False
) -> DataFrame:
    """Replace the JSON in ``text_col`` with the parsed article columns. See ``read_articles`` for ``strict``."""
    parsed_df = with_parsed_article(lines_df, text_col)
    is_valid = F.col("article").isNotNull()
    if strict:
        parse_error = F.raise_error(
            F.concat(
                F.lit("malformed article line: "), F.coalesce(text_col, F.lit("null"))
            )
        )
        is_valid = F.when(is_valid, True).otherwise(parse_error)
    return parsed_df.where(is_valid).select(
        *(name for name in lines_df.columns if name != text_col), "article.*"
    )


def with_parsed_article(lines_df: DataFrame, text_col: str) -> DataFrame:
    """Add an ``article`` struct parsed from ``text_col``, or null if the line is malformed.

    A valid line is exactly one JSON object whose ``published_date`` is an integer and whose ``contents`` is an array
    of objects. All values are nullable and unknown keys are ignored. Non-string values in string fields become JSON
    text, with their original number formatting preserved. A missing date defaults to 0.
    """
    # A generator stops the optimiser from inlining the parse into every filter and projection that uses the article.
    return lines_df.select(
        "*", F.explode_outer(_parse_json_line(text_col)).alias("article")
    )


def _parse_json_line(line_col: str) -> Column:
    """Return a single-element array containing the parsed article, or a null element if the line is malformed.

    ``from_json`` stops after the first value, so it accepts trailing garbage. To detect this, the line is parsed as
    the first element of an array followed by a checksum sentinel, which is reached only if nothing lies in between.

    ``from_json`` also reformats floats and -0. In the few lines that may contain them, they are parsed as strings
    wrapped in checksum-based markers, which are stripped afterwards. A non-null sentinel ``id`` flags those lines.
    """
    checksum = f"string(xxhash64({line_col}))"
    marked_line = f"""regexp_replace({line_col}, r'{_NEXT_FRACTION_PATTERN}', concat('$1"<', {checksum}, ':$2:', {checksum}, '>"'))"""
    body = f"""if({line_col} RLIKE r'{_ANY_FRACTION_PATTERN}', concat({marked_line}, ',{{"id":"",'), concat({line_col}, ',{{'))"""
    wrapped = (
        f"""concat('{{"found":[', {body}, '"published_date":', {checksum}, '}}]}}')"""
    )
    options = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error'"
    parsed = f"from_json({wrapped}, 'found array<struct<{ARTICLE_SCHEMA}>>, error string', map({options}))"
    has_sentinel = (
        f"size(r.found) = 2 AND r.found[1].published_date = xxhash64({line_col})"
    )
    is_valid = f"r.error IS NULL AND {has_sentinel} AND r.found[0] IS NOT NULL"

    def strip_markers(value: str) -> str:
        return f"""regexp_replace({value}, concat('"?<', {checksum}, ':|:', {checksum}, '>"?'), '')"""

    def build_struct(fields: dict[str, str]) -> str:
        return f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"

    raw_fields = {name: f"r.found[0].{name}" for name in ("id", *ARTICLE_FIELDS)}
    date_field = {"published_date": f"coalesce({raw_fields['published_date']}, 0)"}
    block = build_struct(
        {name: strip_markers(f"block.{name}") for name in BLOCK_FIELDS}
    )
    restored_fields = {name: strip_markers(value) for name, value in raw_fields.items()}
    restored_fields["contents"] = (
        f"transform({raw_fields['contents']}, block -> if(block IS NULL, NULL, {block}))"
    )
    article = f"if(r.found[1].id IS NULL, {build_struct(raw_fields | date_field)}, {build_struct(restored_fields | date_field)})"
    return F.expr(f"transform(array({parsed}), r -> if({is_valid}, {article}, NULL))")


def as_json(value: Column | str) -> Column:
    """Serialise to compact JSON, omitting null fields but keeping null array elements."""
    return F.to_json(value, {"ignoreNullFields": "true"})


def flatten_contents(articles_df: DataFrame) -> DataFrame:
    """Serialise nested ``contents`` to ``contents_json`` for consumers that require a flat schema."""
    return articles_df.withColumn("contents", as_json("contents")).withColumnRenamed(
        "contents", "contents_json"
    )
