"""Readers for the Parquet input tables: the article archive, feed, queries, requests and judgments."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.analyzer import Analyzer
from broadsheet.sources.files import distinct_queries
from broadsheet.sources.schemas import TABLE_SCHEMAS

STREAM_BATCH_BYTES = 16 << 30


class Tables:
    """The input tables under ``base_path``, each a Parquet file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.folder = str(base_path).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream with a bounded micro-batch size."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxBytesPerTrigger", STREAM_BATCH_BYTES
        )
        # The file source requires a directory or a glob; using a glob also supports single-file tables.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @cached_property
    def articles(self) -> DataFrame:
        return self.read("articles")

    @cached_property
    def feed(self) -> DataFrame:
        return self.read("article_feed")

    @cached_property
    def requests(self) -> DataFrame:
        return self.read("search_requests")

    @cached_property
    def judgments(self) -> DataFrame:
        return self.read("judgments")

    @cached_property
    def queries(self) -> DataFrame:
        """The distinct batch queries and their occurrence counts: ``query, n_lines``."""
        return distinct_queries(self.read("query_lines"), "query_text")

    @cached_property
    def analyzer(self) -> Analyzer:
        return Analyzer.from_table(self.read("stop_words"))
