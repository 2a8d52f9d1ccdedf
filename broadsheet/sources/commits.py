"""Append-only Parquet tables with atomic commits, for jobs that may be interrupted and rerun.

Each commit is a new folder of tables and becomes visible only once its marker file exists. Nothing is overwritten or
deleted: uncommitted output from an interrupted attempt is never read, and a retry writes to a new folder. A store
supports only one writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.sources.filesystem import FileSystem

PARTS_PER_MERGE = 100

_COMMIT_MARKER = "_COMMITTED"
_MERGED_SUFFIX = ".merged"
_METADATA_FILE = "_facts.json"


@dataclass
class Commit:
    """A pending commit. ``facts`` holds a small amount of JSON metadata stored with it, such as totals and settings."""

    number: int
    folder: str
    facts: dict = field(default_factory=dict)
    tables: list[str] = field(default_factory=list)

    def write(
        self,
        table_name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: dict | None = None,
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        df.write.options(**options or {}).partitionBy(*partition_by).parquet(
            f"{self.folder}/{table_name}"
        )
        self.tables.append(table_name)
        return df.sparkSession.read.schema(df.schema).parquet(
            f"{self.folder}/{table_name}"
        )


class CommitStore:
    """A sequence of numbered commits stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystem(spark, str(path))
        self.path = self._files.qualified(str(path))
        entries = [
            entry.rsplit("/", 1) for entry in self._files.glob(f"{self.path}/*/*")
        ]
        committed_folders = {
            folder for folder, name in entries if name == _COMMIT_MARKER
        }
        self.folders = {
            int(folder.rsplit("/", 1)[1].split("-")[0]): folder
            for folder in committed_folders
        }
        self._parts = defaultdict(list)
        for folder, name in entries:
            if folder in committed_folders:
                self._parts[name].append(f"{folder}/{name}")

    @property
    def is_empty(self) -> bool:
        return not self.folders

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[Commit]:
        """Open the next commit, or commit ``number``. It becomes visible when the block exits without an error."""
        number = max(self.folders, default=-1) + 1 if number is None else number
        if number in self.folders:
            raise FileExistsError(f"{self.path} already has commit {number}")
        commit = Commit(number, f"{self.path}/{number:010d}-{uuid.uuid4().hex[:12]}")
        yield commit
        if commit.facts:
            self._files.create(
                f"{commit.folder}/{_METADATA_FILE}", json.dumps(commit.facts)
            )
        self._files.create(f"{commit.folder}/{_COMMIT_MARKER}")
        self.folders[number] = commit.folder
        for table_name in commit.tables:
            self._parts[table_name].append(f"{commit.folder}/{table_name}")

    def parts(self, table_name: str) -> list[str]:
        """Return the folders that contain a table's data, oldest first."""
        return self._parts[table_name + _MERGED_SUFFIX] + self._loose_parts(table_name)

    def read(self, table_name: str, schema: str) -> DataFrame:
        """Read a table's rows across all commits."""
        return self.read_folders(self.parts(table_name), schema)

    def read_latest(self, table_name: str, schema: str) -> DataFrame:
        """Read the latest snapshot of a table that commits write in full."""
        return self.read_folders(self.parts(table_name)[-1:], schema)

    def read_folders(self, folders: Sequence[str], schema: str) -> DataFrame:
        """Read the given part or partition folders, or return an empty DataFrame if there are none."""
        if folders:
            return self.spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=True
            )
        return self.spark.sql(
            f"SELECT inline(array(cast(NULL AS struct<{schema}>))) LIMIT 0"
        )

    def partitions(self, parts: Sequence[str]) -> list[tuple[str, str]]:
        """Return ``(value, folder)`` for each partition of ``parts``, which must be partitioned by a single column."""
        return [
            (folder.rsplit("=", 1)[1], folder)
            for part in parts
            for folder in self._files.glob(f"{part}/*=*")
        ]

    def unseen(
        self, rows: DataFrame, table_name: str, key: str, time_col: str
    ) -> DataFrame:
        """Deduplicate ``rows`` against a table, returning those whose ``key`` is not stored yet.

        Rows with the same key must have the same ``time_col`` value. This limits the scan to stored rows within the
        time range of ``rows``, so duplicates are detected however late they arrive, without any in-memory state.
        """
        if not self.parts(table_name):
            return rows
        start, end = rows.agg(
            F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
        ).collect()[0]
        if start is None:
            return rows
        stored_df = self.read(table_name, rows.select(key, time_col).schema.toDDL())
        in_range_df = stored_df.where(
            F.col(time_col).between(
                F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end))
            )
        )
        return rows.join(in_range_df.select(key), key, "left_anti").select(
            *rows.columns
        )

    def compact(self, commit: Commit, table_name: str) -> None:
        """Merge a table's uncompacted parts once there are ``PARTS_PER_MERGE``, so that readers open fewer folders."""
        uncompacted_parts = self._loose_parts(table_name)
        if len(uncompacted_parts) >= PARTS_PER_MERGE:
            commit.write(
                table_name + _MERGED_SUFFIX, self.spark.read.parquet(*uncompacted_parts)
            )

    def facts(self) -> dict:
        """Return the metadata of the latest commit."""
        if self.is_empty:
            raise FileNotFoundError(f"{self.path} holds nothing complete")
        return json.loads(
            self._files.read(f"{self.folders[max(self.folders)]}/{_METADATA_FILE}")
        )

    def _loose_parts(self, table_name: str) -> list[str]:
        """Return the parts that have not been compacted yet. Compaction covers all commits before its own."""
        cutoff = max(self._parts[table_name + _MERGED_SUFFIX], default="").removesuffix(
            table_name + _MERGED_SUFFIX
        )
        return [part for part in self._parts[table_name] if part > cutoff]
