"""The persistent article archive, updated incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.sources.commits import CommitStore
from broadsheet.sources.feed import QUARANTINE_SCHEMA, Deliveries
from broadsheet.sources.schemas import ARTICLE_BODY_SCHEMA, ARTICLE_FIELDS
from broadsheet.sources.versions import (
    VERSION_COLUMNS,
    VersionedTable,
    with_archive_version,
)


class Archive:
    """Full, nested articles stored under ``path``. Merges are atomic: an interrupted merge has no effect."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = CommitStore(spark, path)
        self._table = VersionedTable(
            self._store,
            "articles",
            f"{ARTICLE_BODY_SCHEMA}, change string",
            "change string",
        )

    @classmethod
    def open_or_create(cls, articles_df: DataFrame, path: str) -> "Archive":
        """Open the archive at ``path``, initializing it from ``articles_df`` if it does not exist."""
        archive = cls(articles_df.sparkSession, path)
        if archive._store.is_empty:
            with archive._store.commit() as commit:
                initial_df = articles_df.selectExpr(
                    "id AS docid", *ARTICLE_FIELDS, "'kept' AS change"
                )
                archive._table.write(commit, with_archive_version(initial_df))
        return archive

    def merge(self, feed_df: DataFrame) -> None:
        """Upsert the latest version of each article in the feed and quarantine invalid lines.

        Idempotent and order-independent: merging a feed twice, or in batches in any order, gives the same archive.
        """
        deliveries = Deliveries.parse(feed_df)
        upserts_df = self._table.newer(deliveries.current()).selectExpr(
            "id AS docid",
            *ARTICLE_FIELDS,
            "if(previous.change IN ('kept', 'updated'), 'updated', 'inserted') AS change",
            *VERSION_COLUMNS,
        )
        with self._store.commit() as commit:
            self._table.write(commit, upserts_df)
            deliveries.add_to_quarantine(self._store, commit)

    def compact(self, path: str) -> "Archive":
        """Copy the archive to a new ``path``, dropping superseded versions. Later merges behave the same on the copy."""
        compacted = Archive(self._store.spark, path)
        with compacted._store.commit(0) as commit:
            compacted._table.write(commit, self._table.snapshot())
            commit.write("quarantine", self.quarantined())
        return compacted

    def articles(self) -> DataFrame:
        """Return the articles with ``change`` (``kept``, ``updated`` or ``inserted``) and the source ``delivery_id``."""
        return self._table.rows().select(
            F.col("docid").alias("id"), *ARTICLE_FIELDS, "change", "delivery_id"
        )

    def quarantined(self) -> DataFrame:
        """Return the feed lines quarantined by previous merges."""
        return self._store.read("quarantine", QUARANTINE_SCHEMA)
