"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "count",
    "node",
    "size",
    "copies",
    "group",
    "x",
    "variant",
    "term",
    "_key",
    "_slice",
    "a.b",
]


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def embeddings(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Create an embeddings DataFrame from ``(vec_id, embedding[, label])`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(VECTORS_SCHEMA.names, row)) for row in rows], VECTORS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("meta"))


def preserves_conflicting_columns(rows) -> bool:
    return all(
        row[name] == "mine" and row.meta == {"k": 1}
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|InArrow|InPandas",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )


def numeric_gradient(loss_fn, array: np.ndarray, step: float = 1e-6) -> np.ndarray:
    """Estimate the gradient of ``loss_fn()`` by central differences. ``loss_fn`` must read ``array``."""
    gradient = np.zeros_like(array)
    for index, value in np.ndenumerate(array.copy()):
        for sign in (1, -1):
            array[index] = value + sign * step
            gradient[index] += sign * loss_fn() / (2 * step)
        array[index] = value
    return gradient
