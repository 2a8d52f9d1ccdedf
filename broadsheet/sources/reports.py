"""Text reports, one per query: the query on the first line, then ``  <rank>:<docid> <score> <title>`` per hit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.operators.ranking import nest_rankings
from broadsheet.operators.skew import spread
from broadsheet.sources.filesystem import FileSystem
from broadsheet.staging import checkpoint_and_measure

# File names are limited to 255 bytes; this leaves room for the partition column prefix and a hash suffix.
_MAX_NAME_LENGTH = 200
# A title can itself look like a hit line, so field widths are stored alongside the reports for unambiguous parsing.
_HITS_LAYOUT_PATH = "_layout/hits"


def render_rankings(results_df: DataFrame) -> DataFrame:
    """Render each query's report as a string: ``query, n_hits, report``. A null title is rendered as ``null``."""
    return _format_reports(results_df).select(
        "query", F.size("fields").alias("n_hits"), "report"
    )


def write_rankings(results_df: DataFrame, path: str) -> None:
    """Write one UTF-8 file per query to ``<path>/report=<name>/``. ``path`` must not already exist.

    The name is the query with spaces replaced by underscores. Unsafe bytes are escaped as ``~XX`` and long names are
    truncated with a hash suffix, which prevents path traversal. Queries whose names collide get separate files. The
    executors write the files, and ``_SUCCESS`` appears only when all are complete.
    """
    if FileSystem(results_df.sparkSession, path).exists(path):
        raise FileExistsError(f"{path} already exists")
    formatted_df = checkpoint_and_measure(_format_reports(results_df)).table
    widths = F.expr(
        "transform(fields, hit -> transform(hit, field -> length(field))) AS widths"
    )
    formatted_df.select("query", widths).write.parquet(f"{path}/{_HITS_LAYOUT_PATH}")
    reports_df = formatted_df.select(
        _to_safe_filename(report_name(F.col("query"))).alias("report"),
        # Strip the trailing newline because the text writer appends its own.
        F.expr("left(report, length(report) - 1)").alias("text"),
    )
    spread(reports_df, "report").write.mode("append").option(
        "maxRecordsPerFile", 1
    ).partitionBy("report").text(path)


def read_report_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read the reports written to ``path`` by ``write_rankings``: ``report_name, query, report``."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True).where(
        "value != ''"
    )
    query = F.substring_index("value", "\n", 1)
    return files_df.select(
        report_name(query).alias("report_name"),
        query.alias("query"),
        F.col("value").alias("report"),
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Parse the written reports into one row per hit: ``report_name, query, rank, docid, score, title_text``."""
    layout_df = spark.read.schema("query string, widths array<array<int>>").parquet(
        f"{path}/{_HITS_LAYOUT_PATH}"
    )
    # Each hit is indented by two spaces, and each of its four fields is followed by a one-character delimiter.
    offsets_sql = """aggregate(flatten(widths), array(length(query) + 4), (starts, width) ->
        concat(starts, array(element_at(starts, -1) + width + if(size(starts) % 4 = 0, 3, 1))))"""
    reports_df = (
        read_report_texts(spark, path)
        .join(layout_df, "query")
        .withColumn("starts", F.expr(offsets_sql))
    )
    rank, docid, score, title = (
        f"substring(report, starts[4 * place + {i}], width[{i}])" for i in range(4)
    )
    return reports_df.selectExpr(
        "*", "posexplode(widths) AS (place, width)"
    ).selectExpr(
        "report_name",
        "query",
        f"int({rank}) rank",
        f"{docid} docid",
        f"double({score}) score",
        f"{title} title_text",
    )


def report_name(query: Column) -> Column:
    """Return the unescaped report name for a query."""
    return F.translate(query, " ", "_")


def _format_reports(results_df: DataFrame) -> DataFrame:
    """Return ``query``, the four ``fields`` of each hit as strings, and the rendered ``report``."""
    fields_sql = ", ".join(
        f"coalesce(string(hit.{name}), 'null')"
        for name in ("rank", "docid", "score", "title")
    )
    lines_sql = r"transform(fields, hit -> format_string('  %s:%s %s %s\n', hit[0], hit[1], hit[2], hit[3]))"
    fields_df = nest_rankings(results_df).selectExpr(
        "query", f"transform(hits, hit -> array({fields_sql})) AS fields"
    )
    return fields_df.selectExpr(
        "*", rf"concat(query, '\n', array_join({lines_sql}, '')) AS report"
    )


def _to_safe_filename(name: Column) -> Column:
    escaped = F.translate(
        F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    truncated = F.concat(
        F.substring(escaped, 1, _MAX_NAME_LENGTH), F.lit("~~"), F.md5(name)
    )
    return F.when(F.length(escaped) <= _MAX_NAME_LENGTH, escaped).otherwise(truncated)
