"""Base class and helpers for streaming jobs.

Readings can arrive days late and must still be counted, so no watermark could safely evict streaming state. Jobs keep
their state in versioned tables instead, mostly partitioned by date, and each micro-batch reads and rewrites only the
affected partitions. Each table commits the batch ID together with its data and skips batches it has already applied,
so a batch that Spark replays after a restart updates each table exactly once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.clock import to_epoch_day
from roomtide.sources.versioned import VersionedTable


class StreamJob(ABC):
    """A job that stores its tables and stream checkpoint in ``job_dir``. Restart with the same directory to resume."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current version of the job's output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running at a ``trigger_interval`` such as ``"5 minutes"``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        return writer.foreachBatch(self.apply).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def table(
        self, name: str, partition: Column | None = None, **table_kwargs: Any
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", partition, **table_kwargs
        )


def is_batch_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether this batch has yet to be committed to ``table``."""
    return table.properties.get("batch_id", -1) < batch_id


def date_partitions_since(table: VersionedTable, first_day: int) -> list[str]:
    """Return the table's date partitions on or after the epoch day ``first_day``."""
    return [date for date in table.partitions if to_epoch_day(date) >= first_day]
