"""Streaming jobs that ingest the article feed and detect near-duplicate titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.analyzer import Analyzer
from broadsheet.functions.text import DAY_MS
from broadsheet.operators.repeats import (
    find_similar_cell_pairs,
    expand_cell_pairs,
    assign_cells,
)
from broadsheet.operators.skew import lookup_join, spread
from broadsheet.sources.commits import Commit
from broadsheet.sources.feed import QUARANTINE_SCHEMA, Deliveries
from broadsheet.sources.versions import VERSION_COLUMNS, VersionedTable
from broadsheet.staging import Pinned, checkpoint_and_measure
from broadsheet.streaming.job import StreamJob

_DAY_US = 1000 * DAY_MS
_TITLES_SCHEMA = "id bigint, docid string, author string, title string, time bigint, period bigint, cell string"
_PAIRS_SCHEMA = "delivery_id bigint, docid string, earlier_delivery_id bigint, earlier_docid string, distance double"


class FeedIngest(StreamJob):
    """Upserts the latest version of each feed article with its analysed terms, and quarantines invalid records."""

    appended = ("articles", "quarantine")

    def __init__(self, spark: SparkSession, path: str, analyzer: Analyzer):
        super().__init__(spark, path)
        self._analyzer = analyzer
        self._articles = VersionedTable(
            self.store, "articles", "title string, terms array<string>, dl bigint"
        )

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        deliveries = Deliveries.for_search(batch_df)
        deliveries.add_to_quarantine(self.store, commit)
        terms = self._analyzer.terms("text").alias("terms")
        upserts_df = self._articles.newer(deliveries.current()).select(
            F.col("id").alias("docid"), *VERSION_COLUMNS, "title", terms
        )
        self._articles.write(
            commit, upserts_df.withColumn("dl", F.size("terms").cast("long"))
        )

    def result(self) -> DataFrame:
        return self._articles.rows().select(
            "docid", "delivery_id", "sent_at", "title", "terms", "dl"
        )

    def quarantined(self) -> DataFrame:
        return self.store.read("quarantine", QUARANTINE_SCHEMA)


class RepeatedTitleDetector(StreamJob):
    """Records pairs of deliveries of different articles with the same author and similar titles, sent within a day.

    Each pair is written once, by the micro-batch in which its second delivery arrives.
    """

    appended = ("titles", "pairs")

    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        valid_df = Deliveries.parse(batch_df, ["author", "title"]).valid()
        titles_df = valid_df.selectExpr(
            "delivery_id AS id",
            "id AS docid",
            "author",
            "title",
            "unix_micros(sent_at) AS time",
            "sent_at",
        )
        unseen_df = self.store.unseen(
            assign_cells(titles_df, _DAY_US), "titles", "id", "sent_at"
        )
        new_df = (
            commit.write("titles", unseen_df.distinct())
            .drop("sent_at")
            .withColumn("is_new", F.lit(True))
        )
        if self.store.is_empty:
            candidates_df = new_df
            cell_pairs = find_similar_cell_pairs(new_df, _DAY_US)
        else:
            candidates_df = new_df.unionByName(
                self._neighbours(new_df).withColumn("is_new", F.lit(False))
            )
            cell_pairs = find_similar_cell_pairs(candidates_df, _DAY_US, new="is_new")
        commit.write(
            "pairs",
            _build_delivery_pairs(
                new_df, expand_cell_pairs(candidates_df, cell_pairs, "docid", "is_new")
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read("pairs", _PAIRS_SCHEMA)

    def _neighbours(self, new_df: DataFrame) -> DataFrame:
        """Return stored titles that share an author with a new title from the same or an adjacent day."""
        blocking_keys = checkpoint_and_measure(
            new_df.selectExpr(
                "author", "explode(sequence(period - 1, period + 1)) AS period"
            ).distinct()
        )
        min_period, max_period = blocking_keys.table.agg(
            F.min("period"), F.max("period")
        ).collect()[0]
        stored_df = self.store.read("titles", _TITLES_SCHEMA).where(
            F.col("period").between(min_period, max_period)
        )
        return lookup_join(stored_df, blocking_keys, ["author", "period"], "left_semi")


def _build_delivery_pairs(new_df: DataFrame, candidates: Pinned) -> DataFrame:
    """Pair new deliveries with candidates, joining at article level first to avoid pairing versions of one article."""
    articles_df = spread(new_df.select("cell", "docid").distinct(), "docid")
    cross_article_df = lookup_join(articles_df, candidates, ["cell"]).where(
        "docid != other.docid"
    )
    deliveries_df = new_df.selectExpr(
        "cell", "docid", "struct(time, id, docid, is_new) AS own"
    )
    pairs_df = lookup_join(
        deliveries_df, checkpoint_and_measure(cross_article_df), ["cell", "docid"]
    ).where(
        f"abs(own.time - other.time) <= {_DAY_US} AND (other < own OR NOT other.is_new)"
    )
    return pairs_df.selectExpr(
        "greatest(own, other) AS later", "least(own, other) AS earlier", "distance"
    ).selectExpr(
        "later.id AS delivery_id",
        "later.docid",
        "earlier.id AS earlier_delivery_id",
        "earlier.docid AS earlier_docid",
        "distance",
    )
