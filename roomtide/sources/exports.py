"""Export files for external consumers, directly in the output directory and with predictable names.

Reruns are non-destructive. New files are written to a staging directory first. The previous run's files are then
archived under ``_exports``, which readers skip, and stay there until the directory's owner deletes them. Only files
listed in a previous run's manifest are ever archived.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from roomtide.sources.folders import HadoopDirectory
from roomtide.sources.workspace import unique_name

EXPORTS_DIR = "_exports"


def export_files(
    spark: SparkSession, path: str, write_fn: Callable[[str], None], suffix: str
) -> list[str]:
    """Replace the export at ``path`` with the files that ``write_fn`` writes to the staging directory passed to it.

    Files are named ``part-00000`` and so on, or ``column_value`` for partitioned output with one file per partition.
    Returns their paths. Fails, leaving the previous export intact, if a name conflicts with a file no export wrote.
    """
    output_dir = HadoopDirectory(spark, path)
    staging_dir = f"{EXPORTS_DIR}/{unique_name('run')}"
    write_fn(output_dir.path_of(staging_dir))
    staged_files = {
        f"{name}{suffix}": source
        for name, source in _build_export_names(output_dir, staging_dir).items()
    }

    manifests = [
        name for name in output_dir.names(EXPORTS_DIR) if name.endswith(".json")
    ]
    existing_files = set(output_dir.names())
    previous_files = existing_files & set(
        json.loads(output_dir.read_text(f"{EXPORTS_DIR}/{max(manifests)}"))
        if manifests
        else ()
    )
    if conflicts := (existing_files - previous_files) & staged_files.keys():
        raise FileExistsError(
            f"{path} has files that no export wrote: {sorted(conflicts)}"
        )

    # Write an interim manifest first: a failure partway through can leave files from both runs in the directory.
    output_dir.create_text(
        f"{EXPORTS_DIR}/{len(manifests):08d}.json",
        json.dumps(sorted(previous_files | staged_files.keys())),
    )
    for name in previous_files:
        output_dir.move(name, f"{staging_dir}/{name}.superseded")
    for name, source in staged_files.items():
        output_dir.move(source, name)
    output_dir.create_text(
        f"{EXPORTS_DIR}/{len(manifests) + 1:08d}.json", json.dumps(sorted(staged_files))
    )
    return [output_dir.path_of(name) for name in sorted(staged_files)]


def _build_export_names(
    output_dir: HadoopDirectory, staging_dir: str
) -> dict[str, str]:
    def list_part_files(parent: str) -> list[str]:
        return sorted(
            f"{parent}/{name}"
            for name in output_dir.names(parent)
            if name.startswith("part-")
        )

    paths_by_name = {
        f"part-{index:05d}": part_file
        for index, part_file in enumerate(list_part_files(staging_dir))
    }
    for name in output_dir.names(staging_dir):
        if "=" in name:
            (paths_by_name[name.replace("=", "_")],) = list_part_files(
                f"{staging_dir}/{name}"
            )
    return paths_by_name
