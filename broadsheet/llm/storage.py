"""Save and load fixed-size models on any file system that Spark can write to."""

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, arrays: dict[str, ArrayLike]) -> None:
    """Write named arrays to a new Parquet directory."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    spark.createDataFrame(pa.table({"arrays": [buffer.getvalue()]})).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(spark.read.parquet(path).first().arrays)))
