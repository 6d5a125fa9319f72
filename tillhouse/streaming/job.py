"""Base class and shared settings for streaming jobs.

Records may arrive arbitrarily late, so watermarks cannot bound a job's state. State keyed by time is therefore kept
in tables, where old months are not read until a record affects them. State keyed by ID is kept in Spark's on-disk
state store, which looks up only the incoming IDs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import default_settings

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables are stored under one folder.

    After a stop or a crash, Spark retries the unfinished micro-batch with the same batch ID, so ``absorb``
    must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation to its input streams."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows to the job's tables (the ``foreachBatch`` handler)."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from storage."""

    def preferred_settings(self) -> Mapping[str, str]:
        """Return default Spark settings for this job's query. Values set on the session take precedence."""
        return {}

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at an interval such as ``"1 minute"`` or else with ``availableNow``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.absorb)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        # A query copies the session's settings at startup.
        with default_settings(self.spark, self.preferred_settings()):
            return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        # File sources keep reading the original session's settings, so leave them applied until the query ends.
        with default_settings(self.spark, self.preferred_settings()):
            self.start(*streams).awaitTermination()
