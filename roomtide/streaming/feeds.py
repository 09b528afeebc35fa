"""Streaming sources for the input tables: read from a landing directory or replay a stored table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtide.functions import clock
from roomtide.sources.batches import split_into_batches
from roomtide.sources.tables import SCHEMAS, read_parquet
from roomtide.sources.workspace import unique_path


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the schema of the input table ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_as_stream(
    spark: SparkSession, path: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored input table in about ``num_batches`` micro-batches, to backfill a new job.

    A table with enough files is streamed in place. Otherwise it is first split by arrival order and staged in the
    shared directory.
    """
    if len(read_parquet(spark, path, table_name).inputFiles()) < max(num_batches, 2):
        batches = split_into_batches(
            read_parquet(spark, path, table_name),
            _arrival_order_column(table_name),
            num_batches,
        )
        path = unique_path(spark, "feed")
        for batch_df in batches:
            batch_df.write.mode("append").parquet(path)
    num_files = len(read_parquet(spark, path, table_name).inputFiles())
    return read_stream(spark, path, table_name, math.ceil(num_files / num_batches))


def _arrival_order_column(table_name: str) -> Column:
    if table_name == "device_activations":
        return clock.epoch_hour("received_at")
    return col(
        {"submitted_forecasts": "run_id", "forecast_requests": "request_id"}[table_name]
    )
