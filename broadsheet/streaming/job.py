"""Base class for streaming jobs.

Deliveries and requests may arrive days late and must still be processed, so no job uses a watermark. State is stored
in tables instead of executor memory: each micro-batch produces one commit, numbered from its batch id. A batch replayed
after a failure is skipped if its commit already exists, which gives every job exactly-once semantics.
"""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from broadsheet.sources.commits import Commit, CommitStore
from broadsheet.staging import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its tables and offsets under ``path``. Reuse the same path to resume it.

    ``appended`` lists the tables that grow with every micro-batch; their small parts are compacted periodically.
    """

    appended: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.store = CommitStore(spark, f"{self.path}/tables")

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start consuming ``stream_df``. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = stream_df.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.path}/offsets"
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all data currently available in ``stream_df``, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless it is already committed. Commit 0 is reserved for the job's initial state."""
        if batch_id + 1 not in self.store.folders:
            with scratch_scope(), self.store.commit(batch_id + 1) as commit:
                self.apply(batch_df, commit)
                for table_name in self.appended:
                    self.store.compact(commit, table_name)

    @abstractmethod
    def apply(self, batch_df: DataFrame, commit: Commit) -> None:
        """Write the micro-batch's changes to ``commit``. Reads from ``store`` still see the state before this batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed micro-batch."""
