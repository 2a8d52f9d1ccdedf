"""Joins, row numbering and top-N for skewed data, where one key may account for a large share of all rows."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.staging import (
    BROADCAST_BYTES_CONF,
    SLICE_ROWS_CONF,
    Pinned,
    checkpoint_and_measure,
    row_size_sql,
    get_int_conf,
    stage,
)

# The target slice size is at least 1 / _MAX_HOT_KEYS of all rows, which bounds the number of keys that need salting.
_MAX_HOT_KEYS = 20_000
# ``monotonically_increasing_id`` stores the partition id above this many low bits.
_ROW_BITS = 33
# Each key sets four bits in one 64-bit Bloom filter word, and each word is broadcast with its 64-bit index. The false
# positive rate is about 0.5% at the minimum number of keys per word, and about 50% at the maximum.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_key, {shift}) & 63))" for shift in (40, 46, 52, 58)
)
_BLOOM_WORD_BYTES = 16
_FEWEST_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 28
# Hash-partitioned chunks vary in size, so each targets only this fraction of the broadcast limit.
_CHUNK_FILL_RATIO = 0.8


def lookup_join(
    facts: DataFrame, lookup: Pinned, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table to a lookup of known size; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    A small lookup is broadcast; otherwise this falls back to ``sliced_join``.
    """
    if lookup.is_small:
        return facts.join(F.broadcast(lookup.table), list(on), how)
    return sliced_join(facts, lookup.table, on, how)


def bloom_filter_join(
    facts: DataFrame, lookup: Pinned, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, optimised for wide fact rows, such as texts, of which many have no match.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, within the same size
    limit. Only fact rows that pass the filter are shuffled; ``left`` and ``left_anti`` joins recover the rest with an
    extra scan. If there are too many keys for an effective filter of that size, all fact rows are shuffled. The result
    is the same in each case.
    """
    max_words = (
        get_int_conf(facts.sparkSession, BROADCAST_BYTES_CONF) // _BLOOM_WORD_BYTES
    )
    if lookup.is_small or lookup.rows > max_words * _MOST_KEYS_PER_WORD:
        return lookup_join(facts, lookup, on, how)
    key_hash = _key_hash(facts, on)
    word_index = F.pmod(
        "_key", F.lit(min(max_words, lookup.rows // _FEWEST_KEYS_PER_WORD + 1))
    ).alias("_word")
    bloom_filter = checkpoint_and_measure(
        lookup.table.select(key_hash)
        .groupBy(word_index)
        .agg(F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits"))
    )
    probed = (
        facts.select("*", key_hash)
        .select("*", word_index)
        .join(F.broadcast(bloom_filter.table), "_word", "left")
    )
    might_match = F.expr(f"(~coalesce(_bits, 0L) & ({_BLOOM_MASK_SQL})) = 0")
    candidates, unmatched = (
        probed.where(condition).drop("_word", "_key", "_bits")
        for condition in (might_match, ~might_match)
    )
    joined = sliced_join(candidates, lookup.table, on, how)
    if how in ("inner", "left_semi"):
        return joined
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in joined.schema
        if field.name not in facts.columns
    }
    return joined.unionByName(unmatched.withColumns(null_columns))


def tiered_join(
    facts: DataFrame,
    lookup: Pinned,
    on: Sequence[str],
    frequency_sql: str,
    how: str = "inner",
) -> DataFrame:
    """Like ``lookup_join`` (``inner`` or ``left``), for lookups such as vocabularies where few keys match most facts.

    ``frequency_sql`` estimates the number of fact rows for a lookup row's key, and must be equal for all rows with
    that key. The most frequent keys are broadcast, up to the size limit, and only the fact rows of the remaining keys
    are shuffled. ``facts`` is scanned three times.
    """
    if lookup.is_small:
        return lookup_join(facts, lookup, on, how)
    tier = F.expr(f"int(4 * log2(greatest({frequency_sql}, 1)))")
    tier_sizes = (
        lookup.table.groupBy(tier)
        .agg(F.count("*"), F.expr(f"sum({row_size_sql(lookup.table)})"))
        .collect()
    )
    min_tier, total_rows, total_bytes = None, 0, 0
    for tier_id, tier_rows, tier_bytes in sorted(tier_sizes, reverse=True):
        if total_bytes + tier_bytes > get_int_conf(
            facts.sparkSession, BROADCAST_BYTES_CONF
        ):
            break
        min_tier = tier_id
        total_rows = total_rows + tier_rows
        total_bytes = total_bytes + tier_bytes
    if min_tier is None:
        return lookup_join(facts, lookup, on, how)
    hot_lookup = Pinned(lookup.table.where(tier >= min_tier), total_rows, total_bytes)
    remaining_facts = lookup_join(
        facts, hot_lookup.select(*on).distinct(), on, "left_anti"
    )
    return lookup_join(facts, hot_lookup, on).unionByName(
        sliced_join(remaining_facts, lookup.table.where(tier < min_tier), on, how)
    )


def sliced_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted shuffle join that spreads keys with many output rows across tasks. Both sides are scanned twice.

    Each hot key gets a grid of slices. Its fact rows are hashed to grid rows and its lookup rows to grid columns, and
    each side is replicated along the other axis, so the larger side is split more. Only an inner join can split the
    lookup; in a left join, all matches for a fact row are processed in one task. Hot keys that cannot produce output
    are dropped before the shuffle.
    """
    lookup_df = (
        lookup.select(*on).distinct() if how in ("left_semi", "left_anti") else lookup
    )
    key_hash = _key_hash(facts, on)
    hot_keys = _find_hot_keys(
        facts.select(key_hash), lookup_df.select(key_hash), cut_lookup=how == "inner"
    )
    n_rows = F.coalesce("_rows", F.lit(1))
    n_columns = F.coalesce("_columns", F.lit(1))

    def add_salt(
        df: DataFrame, n_buckets: Column, n_replicas: Column, slice_id: Column
    ) -> DataFrame:
        annotated = df.select("*", key_hash).join(F.broadcast(hot_keys), "_key", "left")
        if how in ("inner", "left_semi"):
            annotated = annotated.where("_matched IS NOT FALSE")
        # A retried task must assign the same salts, so exclude floating-point columns, whose sums are nondeterministic,
        # as well as unhashable types.
        hash_columns = [
            name
            for name, dtype in df.dtypes
            if not re.search("double|float|map<|variant", dtype)
        ]
        salted = annotated.withColumn(
            "_own", F.pmod(F.xxhash64(*hash_columns), n_buckets)
        )
        replicated = salted.withColumn(
            "_other", F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        return replicated.select(*df.columns, slice_id.alias("_slice"))

    left = add_salt(
        facts, n_rows, n_columns, F.col("_own") * n_columns + F.col("_other")
    )
    right = add_salt(
        lookup_df, n_columns, n_rows, F.col("_other") * n_columns + F.col("_own")
    )
    return left.join(right.hint("merge"), [*on, "_slice"], how).drop("_slice")


def _key_hash(facts: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys into ``_key``, casting to the types in ``facts`` so that both sides hash identically."""
    return F.xxhash64(
        *(F.col(name).cast(dict(facts.dtypes)[name]) for name in on)
    ).alias("_key")


def _find_hot_keys(
    fact_keys: DataFrame, lookup_keys: DataFrame, cut_lookup: bool
) -> DataFrame:
    """Return ``_key, _rows, _columns, _matched`` for the keys, at most ``_MAX_HOT_KEYS``, too large for one slice."""
    all_keys = fact_keys.selectExpr("_key", "1 AS fact").union(
        lookup_keys.selectExpr("_key", "0")
    )
    key_counts = all_keys.groupBy("_key").agg(
        F.expr("sum(fact) AS facts"), F.expr("sum(1 - fact) AS partners")
    )
    key_sizes = checkpoint_and_measure(
        key_counts.selectExpr(
            "*", "double(facts) * greatest(partners, 1) AS work"
        ).where("work > 1")
    ).table
    total_rows = key_sizes.agg(F.sum("work")).collect()[0][0] or 0
    rows_per_slice = max(
        get_int_conf(key_sizes.sparkSession, SLICE_ROWS_CONF),
        total_rows / _MAX_HOT_KEYS,
    )
    hot_keys = key_sizes.withColumn(
        "slices", F.ceil(F.col("work") / rows_per_slice)
    ).where("slices > 1")
    n_columns_sql = (
        "greatest(least(floor(sqrt(slices / facts * partners)), slices), 1)"
        if cut_lookup
        else "1L"
    )
    n_rows_sql = f"least(ceil(slices / {n_columns_sql}), facts)"
    return hot_keys.selectExpr(
        "_key",
        f"{n_rows_sql} AS _rows",
        f"{n_columns_sql} AS _columns",
        "partners > 0 AS _matched",
    )


def filter_lookup_by_keys(lookup: Pinned, keys: Pinned, on: Sequence[str]) -> Pinned:
    """Return the rows of ``lookup`` whose key is in ``keys``, remeasuring only if it was too large to broadcast."""
    filtered = lookup_join(lookup.table, keys.select(*on), on, "left_semi")
    return (
        replace(lookup, table=filtered)
        if lookup.is_small
        else checkpoint_and_measure(filtered)
    )


def split_for_broadcast(
    hash_column: str, *lookups: Pinned
) -> Iterator[Sequence[Pinned]]:
    """Co-partition the lookups by ``hash_column`` into chunks that can be broadcast one at a time.

    They are yielded unsplit if they already fit the broadcast limit, or if broadcasting is disabled.
    """
    broadcast_limit = get_int_conf(lookups[0].table.sparkSession, BROADCAST_BYTES_CONF)
    largest_bytes = max(lookup.bytes for lookup in lookups)
    if not 0 < broadcast_limit < largest_bytes:
        yield lookups
        return
    n_chunks = math.ceil(largest_bytes / broadcast_limit / _CHUNK_FILL_RATIO)
    for chunk_id in range(n_chunks):
        chunks = [
            checkpoint_and_measure(
                lookup.table.where(F.pmod(hash_column, F.lit(n_chunks)) == chunk_id)
            )
            for lookup in lookups
        ]
        if any(lookup.rows for lookup in chunks):
            yield chunks


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, without sending a whole group to one task.

    Range partitioning spreads each group over as many partitions as it needs. A row's number is its position within
    its group in that partition, plus the group's row count in earlier partitions. Keys must not be null.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = stage(
        sorted_df.withColumn("_row", F.monotonically_increasing_id()), "sorted"
    )
    indexed = indexed.withColumn("_run", F.shiftright("_row", _ROW_BITS))
    partition_stats = indexed.groupBy(*keys, "_run").agg(
        F.count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_run"))
    offsets = checkpoint_and_measure(
        partition_stats.select(
            *keys, "_run", (cumulative_rows - F.col("_last")).alias("_shift")
        )
    )
    with_offsets = lookup_join(indexed, offsets, [*keys, "_run"])
    return with_offsets.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_column)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1.

    Up to ``windowGroupLimitThreshold``, Spark limits each group before the shuffle, so a skewed group sends only
    ``count`` rows per partition. Larger limits use ``with_row_number``.
    """
    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = with_row_number(df, keys, order_by, output_column)
        return numbered.where(F.col(output_column) <= count).withColumn(
            output_column, F.col(output_column).cast("int")
        )
    numbered = df.withColumn(
        output_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered.where(F.col(output_column) <= count)


def get_parallelism(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition small but expensive-to-process rows, which adaptive query execution would coalesce into few tasks."""
    return df.repartition(get_parallelism(df), *keys)
