"""Parse the article feed, whose raw JSON deliveries may be malformed, duplicated, late or out of order.

The feed has columns ``delivery_id, sent_at, json_line``; rows sharing a ``delivery_id`` are duplicates. An article's
current version is its valid delivery with the latest ``sent_at``, with ties broken by the highest ``delivery_id``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.text import LEAD_PARAGRAPHS, lead_text
from broadsheet.operators.skew import top_n_per_group
from broadsheet.sources.commits import Commit, CommitStore
from broadsheet.sources.files import with_parsed_article
from broadsheet.sources.schemas import ARTICLE_FIELDS
from broadsheet.staging import stage

QUARANTINE_SCHEMA = (
    "delivery_id bigint, sent_at timestamp, status string, json_line string"
)


@dataclass(frozen=True)
class Deliveries:
    """A feed that has been parsed once and staged. ``rows`` is not deduplicated."""

    rows: DataFrame

    @classmethod
    def parse(
        cls, feed_df: DataFrame, fields: Sequence = tuple(ARTICLE_FIELDS)
    ) -> "Deliveries":
        """Parse and stage the feed, keeping ``id`` and ``fields`` (article columns or expressions over them)."""
        parsed_df = with_parsed_article(feed_df, "json_line").selectExpr(
            "delivery_id",
            "sent_at",
            "json_line",
            "CASE WHEN article IS NULL THEN 'malformed' WHEN coalesce(article.id, '') = '' THEN 'no_id' END AS fault",
            "article.*",
        )
        bad_line = F.when(F.col("fault").isNotNull(), F.col("json_line")).alias(
            "bad_line"
        )
        return cls(
            stage(
                parsed_df.select(
                    "delivery_id", "sent_at", "fault", bad_line, "id", *fields
                ),
                "deliveries",
            )
        )

    @classmethod
    def for_search(
        cls, feed_df: DataFrame, paragraphs: int = LEAD_PARAGRAPHS
    ) -> "Deliveries":
        """Parse the feed, keeping only the ``title`` and searchable ``text`` as article fields."""
        return cls.parse(feed_df, ["title", lead_text(paragraphs).alias("text")])

    def valid(self) -> DataFrame:
        """Return valid deliveries, including duplicates: ``delivery_id, sent_at, id`` and the selected fields."""
        return self.rows.where("fault IS NULL").drop("fault", "bad_line")

    def current(self) -> DataFrame:
        """Return the latest version of each article, with the same columns as ``valid``."""
        newest_first = [F.col("sent_at").desc(), F.col("delivery_id").desc()]
        return top_n_per_group(self.valid(), ["id"], newest_first, 1, "_age").drop(
            "_age"
        )

    def rejected(self) -> DataFrame:
        """Return distinct deliveries that are malformed or lack an id, with raw lines, in ``QUARANTINE_SCHEMA``."""
        invalid_df = self.rows.where("fault IS NOT NULL")
        return invalid_df.selectExpr(
            "delivery_id", "sent_at", "fault AS status", "bad_line AS json_line"
        ).distinct()

    def quarantine(self, path: str) -> None:
        """Write the rejected deliveries to a new directory."""
        self.rejected().write.parquet(path)

    def add_to_quarantine(self, store: CommitStore, commit: Commit) -> None:
        """Append rejected deliveries to the store's ``quarantine`` table, skipping those already present."""
        commit.write(
            "quarantine",
            store.unseen(self.rejected(), "quarantine", "delivery_id", "sent_at"),
        )

    def verdicts(self) -> DataFrame:
        """Return ``delivery_id, docid, status``; status is ``malformed``, ``no_id``, ``superseded`` or ``current``."""
        all_df = self.rows.selectExpr(
            "delivery_id",
            "if(fault IS NULL, id, NULL) AS docid",
            "fault",
            "false AS won",
        )
        current_df = self.current().selectExpr(
            "delivery_id", "id AS docid", "NULL AS fault", "true AS won"
        )
        # Group by delivery instead of joining on article id to avoid skew from articles with many versions.
        merged_df = (
            all_df.union(current_df)
            .groupBy("delivery_id", "docid", "fault")
            .agg(F.max("won").alias("won"))
        )
        return merged_df.selectExpr(
            "delivery_id",
            "docid",
            "coalesce(fault, if(won, 'current', 'superseded')) AS status",
        )
