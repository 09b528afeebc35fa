"""Sensor health reports: data quality, fault detection and usage drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    count,
    count_if,
    inline,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zip_with,
)

from roomtide.functions import clock, masks
from roomtide.functions.clock import HOURS_PER_WEEK
from roomtide.operators.activity import Activity, active_hours
from roomtide.operators.partitioning import repartition_by_keys

STUCK_HOURS = 24
SILENT_HOURS = 96
LATE_THRESHOLD_MINUTES = 60


def compute_device_quality(
    readings_df: DataFrame, device_rooms_df: DataFrame
) -> DataFrame:
    """Count incomplete, late, early and duplicate readings for each device that has readings or is registered."""
    event_time = col("time")
    received_at = col("received_at")
    distinct_readings_df = (
        readings_df.filter(col("device").isNotNull())
        .groupBy("device", "time", "device_activated")
        .agg(
            count("*").alias("copies"),
            count_if(
                received_at > event_time + clock.minutes(LATE_THRESHOLD_MINUTES)
            ).alias("late"),
            count_if(received_at < event_time).alias("early"),
        )
    )
    copies = col("copies")
    metrics = {
        "readings": F.sum(copies),
        "null_times": F.sum(when(event_time.isNull(), copies)),
        "null_values": F.sum(when(col("device_activated").isNull(), copies)),
        "late_rows": F.sum("late"),
        "early_rows": F.sum("early"),
        "resent_rows": F.sum(when(event_time.isNotNull(), copies - 1)),
    }
    metrics_df = distinct_readings_df.groupBy("device").agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.min(event_time).alias("first_time"),
        F.max(event_time).alias("last_time"),
    )
    registered_df = device_rooms_df.select("device", lit(True).alias("is_listed"))
    return registered_df.join(metrics_df, "device", "full").fillna(
        {"is_listed": False, **dict.fromkeys(metrics, 0)}
    )


def detect_fault_intervals(
    activity: Activity, stuck_hours: int = STUCK_HOURS, silent_hours: int = SILENT_HOURS
) -> DataFrame:
    """Find long runs of active hours (``stuck``) and of inactive hours after a device's first reading (``silent``).

    Uses gaps-and-islands over the active hours only: a silent interval is the gap after an active run.
    """
    device_window = Window.partitionBy("device").orderBy("hour")
    runs_df = (
        active_hours(repartition_by_keys(activity.days, "device"))
        .withColumn("run", col("hour") - row_number().over(device_window))
        .groupBy("device", "run")
        .agg(F.min("hour").alias("hour"), (F.max("hour") + 1).alias("end"))
        .withColumn(
            "resumed", lead("hour", 1, activity.span.last_hour + 1).over(device_window)
        )
    )

    def build_interval(
        fault_type: str, start_col: str, end_col: str, min_hours: int
    ) -> Column:
        duration_hours = col(end_col) - col(start_col)
        interval = struct(
            clock.hour_start(start_col).alias("first_hour"),
            lit(fault_type).alias("fault"),
            duration_hours.alias("hours"),
            (col(end_col) > activity.span.last_hour).alias("ongoing"),
        )
        return when(duration_hours >= min_hours, interval)

    intervals = array(
        build_interval("stuck", "hour", "end", stuck_hours),
        build_interval("silent", "end", "resumed", silent_hours),
    )
    return runs_df.select("device", inline(intervals)).filter(col("fault").isNotNull())


def compute_usage_drift(
    activity: Activity, period_hours: int = 2 * HOURS_PER_WEEK
) -> DataFrame:
    """Compare each device's activation rate and hour-of-day distribution between the last two periods.

    ``shape_shift`` is the total variation distance between the two periods' hour-of-day distributions.
    """
    period_ends = {
        "earlier": activity.span.last_hour - period_hours,
        "recent": activity.span.last_hour,
    }
    period_masks_df = activity.days.withColumns(
        {
            period: col("active_mask").bitwiseAND(
                masks.hour_range_mask("day", end - period_hours + 1, end)
            )
            for period, end in period_ends.items()
        }
    )
    usage_df = period_masks_df.groupBy("device").agg(
        *(F.sum(bit_count(period)).alias(f"{period}_hours") for period in period_ends),
        *(
            masks.hour_counts(period).alias(f"{period}_counts")
            for period in period_ends
        ),
    )
    earlier_hours = col("earlier_hours")
    recent_hours = col("recent_hours")
    abs_diffs = zip_with(
        "earlier_counts",
        "recent_counts",
        lambda earlier_count, recent_count: F.abs(
            try_divide(earlier_count, earlier_hours)
            - try_divide(recent_count, recent_hours)
        ),
    )
    return usage_df.select(
        "device",
        earlier_hours,
        recent_hours,
        ((recent_hours - earlier_hours) / period_hours).alias("rate_change"),
        (aggregate(abs_diffs, lit(0.0), lambda acc, x: acc + x) / 2).alias(
            "shape_shift"
        ),
    )
