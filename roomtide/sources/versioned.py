"""Versioned tables with atomic commits.

Spark's overwrite mode clears a directory before writing, so a job that fails partway leaves nothing to read. Here
every write goes to a new version directory, and a small commit file then records which directories are current::

    <path>/_commits/00000002.json
    <path>/v00000001-4f0c2a9b/_part=2016-07-01/part-....parquet
    <path>/v00000002-91d7e3c5/_part=2016-07-02/part-....parquet

The commit also stores the writer's progress, such as the last batch ID. Committing data and progress together gives
the incremental and streaming jobs exactly-once semantics. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomtide.session import create_small_dataframe
from roomtide.sources.folders import HadoopDirectory
from roomtide.sources.workspace import materialize

COMMITS_DIR = "_commits"
UNPARTITIONED_KEY = ""


class VersionedTable:
    """A table in any Spark file format, optionally split into partitions that can be overwritten independently.

    ``partition`` is the partition expression. It must produce simple, low-cardinality values such as dates, since the
    commit file lists them all. Rows are rebalanced before writing, so a small partition gets one file and a large one
    is spread over many tasks. Pass ``rebalance=False`` to skip the shuffle when every task has many rows per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        file_format: str = "parquet",
        options: Mapping[str, Any] | None = None,
        read_options: Mapping[str, Any] | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._partition = partition
        self._format = file_format
        self._options = dict(options or {})
        self._read_options = {**self._options, **(read_options or {})}
        self._rebalance = rebalance
        commit_files = [
            name for name in self._folder.names(COMMITS_DIR) if name.endswith(".json")
        ]
        self._commit = {"version": 0, "partitions": {}, "properties": {}}
        if commit_files:
            self._commit = json.loads(
                self._folder.read_text(f"{COMMITS_DIR}/{max(commit_files)}")
            )

    @property
    def version(self) -> int:
        return self._commit["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def properties(self) -> dict[str, Any]:
        """The metadata that writers have committed along with the data."""
        return dict(self._commit["properties"])

    @property
    def partitions(self) -> list[str]:
        return sorted(self._commit["partitions"])

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data directories of the current version, for external readers."""
        partition_dirs = self._commit["partitions"]
        names = sorted(partition_dirs if partitions is None else set(partitions))
        return [
            self._folder.path_of(data_dir)
            for name in names
            for data_dir in partition_dirs.get(name, [])
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to ``partitions``."""
        if not self.exists:
            raise FileNotFoundError(
                f"nothing has been committed to {self._folder.path}"
            )
        schema = StructType.fromJson(self._commit["schema"])
        paths = self.folders(partitions)
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.options(**self._read_options).load(
            paths, self._format, schema
        )

    def replace(
        self, rows: DataFrame, split_by: Sequence[str] = (), **properties: Any
    ) -> VersionedTable:
        """Overwrite the whole table with ``rows``. The ``split_by`` columns are passed to ``partitionBy``."""
        return self._publish(rows, self._write(rows, split_by), properties)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[str], **properties: Any
    ) -> VersionedTable:
        """Overwrite ``partitions`` with ``rows``, adding any new partitions and leaving the others untouched."""
        cleared = {name: [] for name in partitions}
        written = self._write(rows)
        if unexpected_partitions := (written.keys() - cleared.keys()).intersection(
            self.partitions
        ):
            raise ValueError(
                f"rows fall outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        return self._publish(
            rows, {**self._commit["partitions"], **cleared, **written}, properties
        )

    def append(self, rows: DataFrame, **properties: Any) -> VersionedTable:
        """Append ``rows`` without rewriting existing files."""
        partition_dirs = self._commit["partitions"]
        updated_dirs = {
            name: partition_dirs.get(name, []) + new_dirs
            for name, new_dirs in self._write(rows).items()
        }
        return self._publish(rows, {**partition_dirs, **updated_dirs}, properties)

    def upsert(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        reread: bool = False,
        **properties: Any,
    ) -> VersionedTable:
        """Merge ``updates`` into the affected partitions and record those in the ``touched`` property.

        ``merge_fn`` receives the union of these partitions' existing rows and the updates, and returns their new rows.
        The updates are used twice, so they are checkpointed. Set ``reread`` to skip this for a direct file scan.
        """
        updates = updates if reread else materialize(updates)
        touched = sorted(
            name
            for (name,) in updates.select(self._partition.cast("string"))
            .distinct()
            .collect()
        )
        combined_df = (
            self.read(touched).unionByName(updates) if self.exists else updates
        )
        return self.replace_partitions(
            merge_fn(combined_df), touched, touched=touched, **properties
        )

    def superseded(self) -> list[str]:
        """List version directories with no current data. The storage owner must clean up those from earlier runs."""
        versions = {
            name
            for name in self._folder.names()
            if name.startswith("v") and name[1:9].isdigit()
        }
        return [
            self._folder.path_of(name)
            for name in sorted(versions - _referenced_versions(self._commit))
        ]

    def _write(
        self, rows: DataFrame, split_by: Sequence[str] = ()
    ) -> dict[str, list[str]]:
        version_dir = self._folder.reserve(f"v{self.version + 1:08d}")
        if self._partition is not None:
            rows = rows.withColumn("_part", self._partition.cast("string"))
            rows = rows.hint("rebalance", "_part") if self._rebalance else rows
            split_by = ["_part", *split_by]
        rows.write.options(**self._options).partitionBy(*split_by).save(
            self._folder.path_of(version_dir), self._format
        )
        if self._partition is None:
            return {UNPARTITIONED_KEY: [version_dir]}
        written_dirs = (
            name
            for name in self._folder.names(version_dir)
            if name.startswith("_part=")
        )
        return {
            name.removeprefix("_part="): [f"{version_dir}/{name}"]
            for name in written_dirs
        }

    def _publish(
        self, rows: DataFrame, partitions: dict[str, list[str]], properties: dict
    ) -> VersionedTable:
        commit = {
            "version": self.version + 1,
            "partitions": partitions,
            "properties": {**self.properties, **properties},
            "schema": rows.schema.jsonValue(),
        }
        self._folder.create_text(
            f"{COMMITS_DIR}/{commit['version']:08d}.json", json.dumps(commit, indent=1)
        )
        # Retain the previous version for in-flight readers.
        self._folder.discard_reserved(
            keep=_referenced_versions(commit) | _referenced_versions(self._commit)
        )
        self._commit = commit
        return self


def _referenced_versions(commit: dict) -> set[str]:
    return {
        data_dir.split("/")[0]
        for data_dirs in commit["partitions"].values()
        for data_dir in data_dirs
    }


def publish(rows: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the versioned Parquet table at ``path`` with ``rows`` and return a DataFrame that reads it."""
    return (
        VersionedTable(rows.sparkSession, path)
        .replace(rows, split_by)
        .read()
        .select(*rows.columns)
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the versioned Parquet table at ``path``."""
    return VersionedTable(spark, path).read()
