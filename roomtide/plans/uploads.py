"""Validation and ingestion of the CSV reading files uploaded by building gateways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtide.jobs import ingest
from roomtide.operators import uploads
from roomtide.sources.batches import split_into_batches
from roomtide.sources.tables import load_readings, load_table
from roomtide.sources.workspace import unique_path


def validate_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the strict forecast job could parse each file and report any validation errors."""
    return uploads.validate_files(load_table(spark, data_dir, "activation_lines"))


def ingest_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into a typed table using each file's own header, and quarantine malformed lines."""
    store = ingest.UploadStore(spark, unique_path(spark, "uploads"))
    return store.load(load_table(spark, data_dir, "activation_lines")).accepted()


def merge_uploads_into_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files into the stored hourly rollup in two batches and return the result."""
    batches = split_into_batches(
        load_table(spark, data_dir, "activation_lines"), col("file_id"), 2
    )
    return ingest.merge_uploads(
        load_readings(spark, data_dir), batches, unique_path(spark, "rollup")
    )
