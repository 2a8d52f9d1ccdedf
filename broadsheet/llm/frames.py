"""Shared operator helpers for building row keys, joining results back to input rows, and reading Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.skew import bloom_filter_join
from broadsheet.staging import Pinned


def document_key(*columns: str) -> Column:
    """Return a compact, non-null join key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct("doc_id", *columns, F.xxhash64("text").alias("text_hash"))


def nest_rows(df: DataFrame, key: Column) -> DataFrame:
    """Return ``row, key``, nesting the input columns in the ``row`` struct to avoid column name collisions."""
    return df.select(F.struct("*").alias("row"), key.alias("key"))


def join_nested_rows(
    df: DataFrame, key: Column, lookup: Pinned, how: str = "left"
) -> DataFrame:
    """Nest the rows and join them to ``lookup`` on its ``key`` column, shuffling as few rows as possible."""
    return bloom_filter_join(nest_rows(df, key), lookup, ["key"], how)


def unnest_rows(nested_df: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``outputs``, replacing any nested columns of the same name."""
    passthrough_columns = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in outputs
    ]
    with_outputs_df = nested_df.select(
        "row", *(column.alias(name) for name, column in outputs.items())
    )
    return with_outputs_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns), *outputs
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Rows are exploded in two stages to avoid materializing large arrays.
    """
    last_index = F.col(count_col) - 1
    block_size = 1 << 16
    blocks_df = df.where(last_index >= 0).withColumn(
        index_col, F.explode(F.sequence(F.lit(0), last_index, F.lit(block_size)))
    )
    return blocks_df.withColumn(
        index_col,
        F.explode(
            F.sequence(
                index_col, F.least(F.col(index_col) + block_size - 1, last_index)
            )
        ),
    )


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and decoding invalid bytes as the replacement character."""
    return (text.decode(errors="replace") for text in iter_utf8_bytes(texts))


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, treating null as empty. Call ``release_memory`` once the batch is exhausted."""
    yield from (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
    release_memory()


def release_memory() -> None:
    """Return unused memory to the OS, since workers are reused across tasks and allocators retain freed memory."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()
