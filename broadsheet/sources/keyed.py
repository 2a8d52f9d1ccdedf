"""A hash-partitioned table whose lookup cost scales with the number of keys requested, not the table size."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.operators.skew import top_n_per_group, lookup_join
from broadsheet.sources.commits import Commit, CommitStore
from broadsheet.staging import SLICE_ROWS_CONF, Pinned, get_int_conf

_CELLS_PER_SHARD = 256
_ROW_GROUP_BYTES = 256 << 10
# Maximum number of cells in a pushed-down IN filter. Larger lookups rely on shard pruning alone.
_MAX_CELLS = 50_000


class KeyedTable:
    """A table in a commit store with upsert semantics: for each ``key``, the row with the latest ``commit`` is current.

    Rows are hash-partitioned by key into shard directories. Each shard is sorted by cell, a finer bucket of the same
    hash, and written in small row groups, so a lookup reads only the shards and row groups that may contain its keys.
    """

    def __init__(self, store: CommitStore, name: str, key: str, schema: str):
        self._store = store
        self._name = name
        self._key = key
        self._schema = schema

    @property
    def is_empty(self) -> bool:
        return not self._store.parts(self._name)

    def all_rows(self) -> DataFrame:
        """Return the current rows plus any superseded rows not yet removed by compaction."""
        return self._store.read_folders(self._current_parts(), self._schema)

    def shards_of(self, keys: Pinned) -> "Shards":
        """Return the shards that may contain any of ``keys``."""
        shards = self._store.partitions(self._current_parts())
        shard_counts = frozenset(int(name.partition("-of-")[2]) for name, _ in shards)
        if shard_counts - {1}:
            matching_shards = _values(
                keys, (_shard_sql(self._key, num_shards) for num_shards in shard_counts)
            )
            shards = [shard for shard in shards if shard[0] in matching_shards]
        df = self._store.read_folders(
            [folder for _, folder in shards], f"{self._schema}, cell bigint"
        )
        return Shards(df, self._key, shard_counts)

    def write(self, commit: Commit, df: DataFrame) -> None:
        """Upsert the rows of ``df``, which is evaluated twice."""
        df = df.withColumn("commit", F.lit(commit.number)).select(
            StructType.fromDDL(self._schema).names
        )
        write_index = len(self._store.parts(self._name))
        retained_parts = self._parts_after(write_index & write_index - 1)
        if parts_to_compact := [
            part
            for part in self._parts_after(write_index - 1)
            if part not in retained_parts
        ]:
            df = df.union(self._store.read_folders(parts_to_compact, self._schema))
        num_shards = max(
            1, math.ceil(df.count() / get_int_conf(df.sparkSession, SLICE_ROWS_CONF))
        )
        bucket_exprs = (
            f"{_shard_sql(self._key, num_shards)} AS shard",
            f"{_cell_sql(self._key, num_shards)} AS cell",
        )
        bucketed_df = (
            _get_latest_records(df, self._key) if parts_to_compact else df
        ).selectExpr("*", *bucket_exprs)
        sorted_df = bucketed_df.repartition("shard").sortWithinPartitions(
            "shard", "cell"
        )
        commit.write(
            self._name, sorted_df, ["shard"], {"parquet.block.size": _ROW_GROUP_BYTES}
        )

    def _current_parts(self) -> Sequence[str]:
        return self._parts_after(len(self._store.parts(self._name)) - 1)

    def _parts_after(self, write_index: int) -> Sequence[str]:
        """Return the parts that were active after the write with the given zero-based index.

        Writes compact earlier parts following the carries of a binary counter, so n writes leave at most log2(n) + 1
        parts in addition to the first, which is usually the largest and is never rewritten.
        """
        parts = self._store.parts(self._name)
        return (
            [*self._parts_after(write_index & write_index - 1), parts[write_index]]
            if write_index > 0
            else parts[:1]
        )


@dataclass(frozen=True)
class Shards:
    """A subset of a ``KeyedTable``'s shards. ``counts`` holds the distinct shard counts of the table's parts."""

    rows: DataFrame
    key: str
    counts: frozenset[int]

    def lookup(self, keys: Pinned) -> DataFrame:
        """Return the latest row for each of ``keys`` found in these shards."""
        df = self.rows
        if self.counts - {1} and keys.rows * len(self.counts) <= _MAX_CELLS:
            cells = _values(
                keys, (_cell_sql(self.key, num_shards) for num_shards in self.counts)
            )
            df = df.where(
                f"cell IN ({', '.join(map(str, sorted(cells)))})" if cells else "false"
            )
        return _get_latest_records(
            lookup_join(
                df.drop("cell"), keys.select(self.key), [self.key], "left_semi"
            ),
            self.key,
        )


def _shard_sql(key: str, num_shards: int) -> str:
    return f"concat(pmod(xxhash64({key}), {num_shards:d}), '-of-{num_shards:d}')"


def _cell_sql(key: str, num_shards: int) -> str:
    """Return SQL for a key's cell id. Parts with different shard counts use disjoint id ranges."""
    return f"{num_shards << 32:d}L + pmod(xxhash64({key}), {num_shards * _CELLS_PER_SHARD:d})"


def _values(keys: Pinned, expressions: Iterable[str]) -> set:
    distinct_df = keys.table.selectExpr(
        f"explode(array({', '.join(expressions)}))"
    ).distinct()
    return {value for (value,) in distinct_df.collect()}


def _get_latest_records(df: DataFrame, key: str) -> DataFrame:
    return top_n_per_group(df, [key], [F.desc("commit")], 1, "age").drop("age")
