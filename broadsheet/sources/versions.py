"""Merge-on-read upserts of article versions, with cost proportional to the number of changed rows.

A commit appends rows for new and updated articles, and each update records the commit of the row it replaces. Readers
exclude superseded rows with an anti join. Writers never scan the existing data: they look up articles in a primary
key index, which is a ``KeyedTable``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.operators.skew import lookup_join
from broadsheet.sources.commits import Commit, CommitStore
from broadsheet.sources.keyed import KeyedTable
from broadsheet.staging import Pinned, checkpoint_and_measure

VERSION_COLUMNS = ("sent_at", "delivery_id", "replaces")
_VERSION_SCHEMA = (
    "docid string, sent_at timestamp, delivery_id bigint, replaces int, commit int"
)


def with_archive_version(df: DataFrame) -> DataFrame:
    """Add null version columns to archive rows so that any feed delivery supersedes them."""
    return df.selectExpr(
        "*",
        "timestamp(NULL) AS sent_at",
        "bigint(NULL) AS delivery_id",
        "int(NULL) AS replaces",
    )


class VersionedTable:
    """A table in a commit store with one live row per ``docid``, holding ``VERSION_COLUMNS`` and ``data_schema``.

    ``remembered`` is the DDL schema of extra columns stored in the key index so updates can read their previous values.
    """

    def __init__(
        self, store: CommitStore, name: str, data_schema: str, remembered: str = ""
    ):
        self.store = store
        self.name = name
        self.schema = f"{_VERSION_SCHEMA}, {data_schema}"
        self._entry_schema = ", ".join(filter(None, [_VERSION_SCHEMA, remembered]))
        self._directory = KeyedTable(
            store, f"{name}-by-id", "docid", self._entry_schema
        )
        self._replaced: tuple[int, Pinned | None] = (0, None)

    def rows(self) -> DataFrame:
        """Return the live version of each article."""
        return self.live(self.store.read(self.name, self.schema))

    def live(self, df: DataFrame) -> DataFrame:
        """Filter out superseded versions from any DataFrame with ``docid`` and ``commit`` columns."""
        if len(self.store.parts(self.name)) < 2:
            return df
        num_commits = len(self.store.folders)
        if self._replaced[0] != num_commits:
            updates_df = self.store.read(self.name, self.schema).where(
                "replaces IS NOT NULL"
            )
            self._replaced = (
                num_commits,
                checkpoint_and_measure(
                    updates_df.selectExpr("docid", "replaces AS commit")
                ),
            )
        return lookup_join(df, self._replaced[1], ["docid", "commit"], "left_anti")

    def snapshot(self) -> DataFrame:
        """Return the live rows with their ``remembered`` columns and a null ``replaces``, to seed a new table."""
        live_df = self.rows().withColumn("replaces", F.lit(None).cast("int"))
        if missing_cols := [
            name
            for name in StructType.fromDDL(self._entry_schema).names
            if name not in live_df.columns
        ]:
            index_df = self._directory.all_rows().select(
                "docid", "commit", *missing_cols
            )
            return live_df.join(index_df.hint("merge"), ["docid", "commit"])
        return live_df

    def newer(self, incoming_df: DataFrame) -> DataFrame:
        """Filter ``incoming_df``, which has one row per ``id``, to new articles and newer versions of stored ones.

        Adds ``replaces`` and ``previous`` (the stored version with its ``remembered`` columns), both null for inserts.
        Versions are compared first, so the ``remembered`` columns are read only for articles that are actually updated.
        """
        if self._directory.is_empty:
            null_struct = f"cast(NULL AS struct<{self._entry_schema}>)"
            return incoming_df.selectExpr(
                "*", f"{null_struct} AS previous", "int(NULL) AS replaces"
            )
        incoming_keys = checkpoint_and_measure(
            incoming_df.selectExpr(
                "id AS docid", "struct(sent_at, delivery_id) AS version"
            )
        )
        shards = self._directory.shards_of(incoming_keys)
        versions_df = shards.lookup(incoming_keys).select(
            StructType.fromDDL(_VERSION_SCHEMA).names
        )
        is_superseded = F.expr(
            "sent_at IS NULL OR version > struct(sent_at, delivery_id)"
        )
        matched = checkpoint_and_measure(
            versions_df.join(incoming_keys.hinted, "docid").withColumn(
                "beaten", is_superseded
            ),
            revised="beaten",
        )
        superseded = replace(
            matched.where("beaten").select(*versions_df.columns),
            rows=matched.counts["revised"],
        )
        if self._entry_schema != _VERSION_SCHEMA:
            superseded = checkpoint_and_measure(shards.lookup(superseded))
        stale_ids = matched.where("NOT beaten").select(F.col("docid").alias("id"))
        previous = superseded.select(
            *map(F.expr, ["docid AS id", "struct(*) AS previous", "commit AS replaces"])
        )
        return incoming_df.join(stale_ids.hinted, "id", "left_anti").join(
            previous.hinted, "id", "left"
        )

    def write(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Append rows containing ``docid``, ``VERSION_COLUMNS``, the data columns and the ``remembered`` columns.

        Returns the rows as written. ``df`` is evaluated twice if a ``remembered`` column is not in the table schema.
        """
        df = df.withColumn("commit", F.lit(commit.number))
        table_cols, index_cols = (
            StructType.fromDDL(schema).names
            for schema in (self.schema, self._entry_schema)
        )
        written_df = commit.write(self.name, df.select(table_cols))
        self._directory.write(
            commit, written_df if set(index_cols) <= set(table_cols) else df
        )
        return written_df


def replaced(changes_df: DataFrame) -> DataFrame:
    """Return the versions superseded by the output of ``VersionedTable.newer``, with their ``remembered`` columns."""
    return changes_df.where("previous IS NOT NULL").select("previous.*")
