"""Jobs that publish forecasts: serving table upserts, per-run CSV exports and daily backfills."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from roomtide.functions import clock
from roomtide.functions.clock import DAYS_PER_WEEK, TimeLike
from roomtide.models.rules import weekly_rate_forecasts
from roomtide.operators.activity import Activity
from roomtide.operators.partitioning import find_skewed_keys, repartition_by_keys
from roomtide.operators.scoring import has_valid_prediction
from roomtide.operators.submissions import (
    LATEST_FORECAST_COLUMNS,
    format_csv_lines,
    latest_forecasts,
    deduplicate_predictions,
)
from roomtide.sources.exports import export_files
from roomtide.sources.versioned import VersionedTable
from roomtide.sources.workspace import materialize

LINES_PER_CHUNK = 10_000


def get_forecast_table(
    spark: SparkSession, path: str, rebalance: bool = True
) -> VersionedTable:
    """Return the versioned forecast table at ``path``, partitioned by forecast date."""
    return VersionedTable(
        spark, path, partition=col("time").cast("date"), rebalance=rebalance
    )


def upsert_latest_forecasts(runs: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of runs into the table of each predictor's latest forecasts, and return that table.

    Each hour's forecast is selected with a max aggregation, so the upsert is idempotent and order-independent. The
    batch is merged with the existing rows for its dates in a single shuffle, and each shuffle partition writes one
    file per date.
    """
    table = get_forecast_table(runs.sparkSession, path, rebalance=False)
    updates = runs.filter(has_valid_prediction()).select(*LATEST_FORECAST_COLUMNS)
    # Checkpoint the merged rows so that no task holds the sort buffers of both the merge and the writer at once.
    return table.upsert(
        updates, lambda df: materialize(latest_forecasts(df)), reread=True
    ).read()


def export_runs(forecasts: DataFrame, path: str) -> DataFrame:
    """Overwrite the export directory ``path`` with one UTF-8 file ``run_id_<id>.csv`` per run, and return the lines.

    A small run is shuffled once, then sorted, formatted and written within a single partition. A large run is sorted,
    formatted and concatenated into chunks across the cluster, so its writer task only appends the chunks.
    """
    runs = forecasts.filter(col("run_id").isNotNull())
    is_large = col("run_id").isin(find_skewed_keys(runs, "run_id", LINES_PER_CHUNK))
    small_run_lines = materialize(
        format_csv_lines(
            deduplicate_predictions(
                repartition_by_keys(runs.filter(~is_large), "run_id")
            ),
            small_runs=True,
        )
    )
    large_run_lines = materialize(
        format_csv_lines(deduplicate_predictions(runs.filter(is_large)))
    )

    # The lines of a small run are already colocated, so each line is treated as its own chunk.
    chunks = small_run_lines.toDF("run_id", "chunk", "text").unionByName(
        repartition_by_keys(_group_lines_into_chunks(large_run_lines), "run_id")
    )
    sorted_chunks = chunks.sortWithinPartitions("run_id", "chunk").drop("chunk")
    export_files(
        forecasts.sparkSession,
        path,
        sorted_chunks.write.partitionBy("run_id").text,
        ".csv",
    )
    return small_run_lines.unionByName(large_run_lines)


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    text = array_join(
        sort_array(collect_list(struct("line_no", "line_text")))["line_text"], "\n"
    )
    return lines.groupBy(
        "run_id", clock.floor_div("line_no", LINES_PER_CHUNK).alias("chunk")
    ).agg(text.alias("text"))


def backfill_daily_forecasts(
    readings: DataFrame,
    first_day: TimeLike | None,
    last_day: TimeLike | None,
    output_dir: str,
    redo: bool = False,
    days_per_commit: int = 32,
) -> DataFrame:
    """Write each day's weekly-rate forecast to its own partition, and return the forecasts for the requested days.

    The default range is from one week after the first reading to the day after the last reading. Completed days are
    skipped unless ``redo`` is set. A day is complete only once committed, so a partially written day is reprocessed.
    """
    activity = Activity.from_readings(readings)
    start_day = (
        activity.span.first_day + DAYS_PER_WEEK
        if first_day is None
        else clock.to_epoch_day(first_day)
    )
    end_day = (
        activity.span.last_day + 1 if last_day is None else clock.to_epoch_day(last_day)
    )
    partition_names = {
        day: clock.day_name(day) for day in range(start_day, end_day + 1)
    }

    table = get_forecast_table(readings.sparkSession, output_dir)
    completed_partitions = set() if redo else set(table.partitions)
    for days in batched(
        (
            day
            for day, name in partition_names.items()
            if name not in completed_partitions
        ),
        days_per_commit,
    ):
        table.replace_partitions(
            weekly_rate_forecasts(activity, days),
            [partition_names[day] for day in days],
        )
    return (
        table.read(partition_names.values())
        if partition_names
        else weekly_rate_forecasts(activity, [end_day]).limit(0)
    )
