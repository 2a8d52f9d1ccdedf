"""Shared helpers for span deduplication: assign each text a join key, and join its removed ranges back to it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.llm.frames import join_nested_rows
from broadsheet.operators.skew import bloom_filter_join
from broadsheet.staging import checkpoint_and_measure

SPAN_SCHEMA = "doc_id long, variant long, start long, end long"


def with_variants(docs: DataFrame) -> DataFrame:
    """Return ``row, doc_id, variant``. The variant is a hash that distinguishes texts sharing an id, or 0 for a unique id."""
    duplicate_ids = checkpoint_and_measure(
        docs.groupBy(F.col("doc_id").alias("key")).count().where("count > 1")
    )
    variant = (
        F.when(F.col("count") > 1, F.xxhash64("row.text")).otherwise(0).alias("variant")
    )
    return join_nested_rows(docs, F.col("doc_id"), duplicate_ids).select(
        "row", F.col("key").cast("long").alias("doc_id"), variant
    )


def with_removed_ranges(keyed_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return ``row`` and ``removed``: the text's ``SPAN_SCHEMA`` rows merged into sorted, maximal ``start, end`` ranges."""
    joined_df = bloom_filter_join(
        keyed_df,
        checkpoint_and_measure(_merge_overlapping_spans(spans_df)),
        ["doc_id", "variant"],
        "left",
    )
    removed = F.arrays_zip(
        F.coalesce("starts", F.array()), F.coalesce("ends", F.array())
    )
    return joined_df.select(
        "row", removed.cast("array<struct<start: long, end: long>>").alias("removed")
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into ``starts`` and ``ends`` arrays.

    A span that starts after the maximum end of all preceding spans begins a new range, and that maximum is the end of
    the previous range.
    """
    preceding_window = (
        Window.partitionBy("doc_id", "variant")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max_df = spans_df.withColumn(
        "reach", F.coalesce(F.max("end").over(preceding_window), F.lit(-1))
    )
    boundaries_df = running_max_df.groupBy("doc_id", "variant").agg(
        F.expr(
            "sort_array(collect_list(if(start > reach, struct(start, reach), NULL))) AS opens"
        ),
        F.max("end").alias("last"),
    )
    ends = F.expr(
        "transform(opens, (open, i) -> int(coalesce(get(opens, i + 1).reach, last))) AS ends"
    )
    return boundaries_df.select(
        "doc_id",
        "variant",
        F.col("opens.start").cast("array<int>").alias("starts"),
        ends,
    )
