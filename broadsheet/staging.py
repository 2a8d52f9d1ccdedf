"""Staging and checkpointing helpers that truncate lineage using shared storage, so jobs tolerate executor loss.

All staged and checkpointed data is written to the directory configured in ``spark.checkpoint.dir``.
"""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from broadsheet.sources.filesystem import FileSystem

# Session config keys and their defaults.
BROADCAST_BYTES_CONF = ("spark.broadsheet.broadcastBytes", 32 << 20)
SLICE_ROWS_CONF = ("spark.broadsheet.sliceRows", 100_000)

_MAX_SIZE_ESTIMATE = 1 << 63
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_int_conf(spark: SparkSession, conf_entry: tuple[str, int]) -> int:
    key, default = conf_entry
    return int(spark.conf.get(key, str(default)))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="broadsheet-")
    if current_dir is None or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialise a large intermediate DataFrame as Parquet so that downstream steps benefit from column pruning.

    The files are deleted when the application or the enclosing ``scratch_scope`` exits.
    """
    return _read_staged(df, new_staging_path(df.sparkSession, label))


class IterationStager:
    """Stages each iteration's result and then deletes the previous one, so at most two are stored at a time."""

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        previous_path = self._path
        path = new_staging_path(df.sparkSession, self._label)
        staged_df, self._path = _read_staged(df, path), path
        if previous_path is not None:
            FileSystem(df.sparkSession, previous_path).remove_scratch(previous_path)
        return staged_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged or checkpointed within the block on exit, so long-running jobs do not accumulate it."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


@contextmanager
def held_in_place(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` to executor-local disk for the duration of the block. Unlike staging, this keeps its partitioning.

    Lineage is not truncated, so lost partitions are recomputed.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        # Spark uses a cached DataFrame's partitioning only after the cache is materialised.
        df.count()
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *write_fns: Callable[[], object]) -> None:
    """Run independent writes concurrently to make use of idle cores, and wait for all of them to finish."""
    targets = [inheritable_thread_target(spark)(write_fn) for write_fn in write_fns]
    with ThreadPoolExecutor(len(targets)) as pool:
        for future in [pool.submit(copy_context().run, target) for target in targets]:
            future.result()


@dataclass(frozen=True)
class Pinned:
    """A checkpointed DataFrame with size statistics collected while it was written."""

    table: DataFrame
    rows: int
    bytes: int
    counts: dict[str, int] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast or collect."""
        return self.bytes <= get_int_conf(self.table.sparkSession, BROADCAST_BYTES_CONF)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a join hint that overrides Spark's estimate: broadcast if small, otherwise sort-merge."""
        return self.table.hint("broadcast" if self.is_small else "merge")

    def select(self, *columns: str | Column) -> "Pinned":
        """Select columns. The measured size remains an upper bound."""
        return Pinned(self.table.select(*columns), self.rows, self.bytes)

    def where(self, condition: str | Column) -> "Pinned":
        """Filter rows. The measured size remains an upper bound."""
        return Pinned(self.table.where(condition), self.rows, self.bytes)

    def distinct(self) -> "Pinned":
        """Deduplicate rows. The measured size remains an upper bound."""
        return Pinned(self.table.distinct(), self.rows, self.bytes)

    def union(self, other: "Pinned") -> "Pinned":
        """Union with ``other`` by column name, summing the measured sizes."""
        return Pinned(
            self.table.unionByName(other.table),
            self.rows + other.rows,
            self.bytes + other.bytes,
        )


def checkpoint_and_measure(df: DataFrame, **metric_exprs: str) -> Pinned:
    """Checkpoint ``df`` and, in the same pass, measure its size and sum each named boolean or integer expression."""
    get_shared_folder(df.sparkSession)
    observed_df = df.observe(
        "size",
        F.expr("count(1) AS rows"),
        F.expr(f"coalesce(sum({row_size_sql(df)}), 0) AS bytes"),
        *(
            F.expr(f"coalesce(sum(bigint({expr})), 0) AS {name}")
            for name, expr in metric_exprs.items()
        ),
    )
    checkpointed_df = observed_df.checkpoint()
    spark = df.sparkSession
    plan = checkpointed_df._jdf.queryExecution().logical()
    if _cleanup_stack.get():
        _register_cleanup(spark, plan.rdd().getCheckpointFile().get())
    # A checkpoint inherits its plan's size estimate, which every join multiplies. Unless it is reset, the estimate
    # compounds across checkpoints until it has millions of digits and stalls the planner.
    if plan.stats().sizeInBytes() > _MAX_SIZE_ESTIMATE:
        checkpointed_df = DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                plan.rdd(), plan.schema(), False
            ),
            spark,
        )
    # An ``Observation`` would block on a listener event, which a busy cluster may delay or drop.
    metrics = json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("size").json()
    )
    return Pinned(
        checkpointed_df,
        metrics["rows"],
        metrics["bytes"],
        {name: metrics[name] for name in metric_exprs},
    )


def row_size_sql(df: DataFrame) -> str:
    """Return SQL that estimates a row's size in bytes, as used by ``checkpoint_and_measure``."""
    return " + ".join(
        _value_size_sql(f"`{column.name}`", column.dataType) for column in df.schema
    )


def _read_staged(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    _register_cleanup(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _register_cleanup(spark: SparkSession, path: str) -> None:
    """Register a newly written directory for deletion when the enclosing scope, or else the application, exits."""
    fs = FileSystem(spark, path)
    fs.remove_at_exit(path)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(fs.remove_scratch, path)


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that estimates how many bytes a value occupies in a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_sql(f"{expr}.`{subfield.name}`", subfield.dataType)
                    for subfield in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {_value_size_sql('item', data_type.elementType)}), 8L)"
    return "8L"
