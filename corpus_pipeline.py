"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the ``documents`` columns and pass through any extra columns, regardless of name. Texts are never truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.jobs import (
    default_mix,
    default_packing,
    limit_arrow_batches,
    read_table,
)
from broadsheet.llm.language import LanguageModel
from broadsheet.llm.near_duplicates import find_near_duplicates
from broadsheet.llm.personal_data import mask_personal_data
from broadsheet.staging import stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents with a ``lang`` label and drop the documents it cannot classify.

    Texts that are null or contain no letters are dropped. IDs and sources are ignored, and duplicate rows are either
    all kept or all dropped.
    """
    limit_arrow_batches(spark)
    return LanguageModel.fit(docs).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (at least 80% Jaccard similarity on five-word shingles).

    Null IDs sort last. Duplicate rows are reduced to one, and every text without words is kept.
    """
    limit_arrow_batches(spark)
    return find_near_duplicates(docs).apply(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Nulls and duplicate rows are preserved."""
    limit_arrow_batches(spark)
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, emitting up to three copies of each with its original ID.

    Null is treated as a separate source, duplicate rows count individually, and texts without words are never sampled.
    """
    limit_arrow_batches(spark)
    return default_mix(docs).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks into sequences of 2,048 tokens.

    A null text produces only the end-of-document token, and duplicate rows are packed separately.
    """
    limit_arrow_batches(spark)
    return default_packing(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_people),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed chunks. Each stage's output is materialized as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
