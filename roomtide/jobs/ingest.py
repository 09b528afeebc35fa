"""Exactly-once ingestion of uploaded files and incremental upserts into the stored hourly rollup."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from roomtide.functions import clock
from roomtide.functions.clock import TimeLike
from roomtide.operators.panel import combine_rollups, build_timestamped_rollup
from roomtide.operators.uploads import parse_lines, extract_file_headers
from roomtide.sources.csv_files import READING_COLUMNS
from roomtide.sources.versioned import VersionedTable
from roomtide.sources.workspace import materialize


class UploadStore:
    """Stores uploads as accepted readings, quarantined lines and a manifest of ingested files.

    All three are partitions of one table, and each load appends to them in a single atomic commit. An interrupted load
    therefore commits no partial data, and a file listed in the manifest is never ingested again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, partition=concat_ws("-", "kind", "load_no")
        )

    @property
    def loads(self) -> int:
        """The sequence number of the latest load. Loads are numbered from 1."""
        return self._table.version

    def load(self, lines: DataFrame, not_before: TimeLike | None = None) -> UploadStore:
        """Ingest the new files in ``lines``. Readings before ``not_before`` are quarantined as ``stray_time``."""
        headers = extract_file_headers(lines)
        if self._table.exists:
            headers = headers.join(self.files(), "file_id", "left_anti")
        headers = materialize(headers)
        if self._table.exists and headers.isEmpty():
            return self

        parsed = parse_lines(lines, headers)
        if not_before is not None:
            too_early_reason = when(
                col("time") < clock.timestamp_ntz_lit(not_before), "stray_time"
            )
            parsed = parsed.withColumn("reason", coalesce("reason", too_early_reason))
        is_rejected = col("reason").isNotNull()
        kind = when(is_rejected, "rejected").otherwise("accepted")
        parsed = parsed.withColumns(
            {"kind": kind, "line_text": when(is_rejected, col("line_text"))}
        )
        manifest = headers.select("file_id", lit("files").alias("kind"))
        self._table.append(
            parsed.unionByName(manifest, True).withColumn(
                "load_no", lit(self.loads + 1)
            )
        )
        return self

    def accepted(self, after_load: int = 0) -> DataFrame:
        """Return the parsed readings with file id and line number from loads after ``after_load`` (default: all)."""
        return self._read("accepted", after_load).select(
            "file_id", "line_no", *READING_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their rejection reasons."""
        return self._read("rejected").select(
            "file_id", "line_no", "reason", "line_text"
        )

    def files(self) -> DataFrame:
        return self._read("files").select("file_id", "load_no")

    def _read(self, kind: str, after_load: int = 0) -> DataFrame:
        return self._table.read(
            f"{kind}-{load_no}" for load_no in range(after_load + 1, self.loads + 1)
        )


class StoredRollup:
    """The hourly rollup table, partitioned by date and upserted from uploads.

    ``merge_state`` indicates whether an hour has readings only from the initial build (``kept``), only from uploads
    (``inserted``) or from both (``updated``).
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, partition=col("hour_start").cast("date")
        )

    def build(self, readings: DataFrame) -> StoredRollup:
        """Build the rollup from ``readings`` unless the table already exists."""
        if not self._table.exists:
            self._table.replace(
                build_timestamped_rollup(readings).withColumn(
                    "merge_state", lit("kept")
                ),
                merged_loads=0,
            )
        return self

    def merge(self, uploads: UploadStore) -> StoredRollup:
        """Upsert the loads that have not been merged yet. Only the affected date partitions are read and rewritten."""
        merged_loads = self._table.properties["merged_loads"]
        if merged_loads < uploads.loads:
            changes = build_timestamped_rollup(
                uploads.accepted(merged_loads)
            ).withColumn("merge_state", lit("inserted"))
            state = when(
                F.min("merge_state") == F.max("merge_state"), F.min("merge_state")
            ).otherwise("updated")
            self._table.upsert(
                changes,
                lambda df: combine_rollups(df, state.alias("merge_state")),
                merged_loads=uploads.loads,
            )
        return self

    def read(self) -> DataFrame:
        return self._table.read()


def merge_uploads(
    readings: DataFrame, batches: Iterable[DataFrame], base_dir: str
) -> DataFrame:
    """Build the stored rollup if it is missing, then ingest and merge each batch of uploaded lines. Idempotent."""
    spark = readings.sparkSession
    uploads = UploadStore(spark, f"{base_dir}/uploads")
    rollup = StoredRollup(spark, f"{base_dir}/rollup").build(readings).merge(uploads)
    for lines in batches:
        rollup.merge(uploads.load(lines))
    return rollup.read()
