"""Approximate distinct counts and quantiles from sketches that can be merged across tasks and days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    sequence,
    unix_date,
    xxhash64,
)

from roomtide.functions import clock
from roomtide.functions.clock import DAYS_PER_WEEK, TimeLike
from roomtide.operators.activity import filter_valid_readings

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
MAX_GAP_SECONDS = 3600


def daily_summaries(readings: DataFrame) -> DataFrame:
    """Compute the reading count and HyperLogLog sketches of devices and active device-hours for each date."""
    # Hash device names first because HLL sketches ignore empty strings.
    return (
        filter_valid_readings(readings)
        .groupBy(col("time").cast("date").alias("reading_date"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(xxhash64("device"), HLL_LG_CONFIG_K).alias("device_sketch"),
            hll_sketch_agg(
                xxhash64("device", clock.epoch_hour("time")), HLL_LG_CONFIG_K
            ).alias("hour_sketch"),
        )
    )


def active_devices(summaries: DataFrame) -> DataFrame:
    """Estimate daily active devices, trailing-week active devices and active device-hours for each date."""
    week_end = date_add("reading_date", col("days_later"))
    weekly_counts = (
        summaries.withColumn(
            "days_later", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1)))
        )
        .groupBy(week_end.alias("reading_date"))
        .agg(
            _estimate_cardinality(hll_union_agg("device_sketch")).alias("week_devices")
        )
    )
    return summaries.join(weekly_counts, "reading_date").select(
        "reading_date",
        "readings",
        _estimate_cardinality(col("device_sketch")).alias("day_devices"),
        "week_devices",
        _estimate_cardinality(col("hour_sketch")).alias("active_hours"),
    )


def estimate_activity_between(
    summaries: DataFrame, first_date: TimeLike, last_date: TimeLike
) -> DataFrame:
    """Return one row with the reading count and estimated devices and active hours for an inclusive date range."""
    in_range = unix_date("reading_date").between(
        clock.to_epoch_day(first_date), clock.to_epoch_day(last_date)
    )
    return summaries.filter(in_range).agg(
        coalesce(F.sum("readings"), lit(0)).alias("readings"),
        _estimate_cardinality(hll_union_agg("device_sketch")).alias("devices"),
        _estimate_cardinality(hll_union_agg("hour_sketch")).alias("active_hours"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # Self-union first: an unmerged sketch's estimate depends on input order, a merged one's only on its registers.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def delivery_delay_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the max, p50, p95 and p99 event-to-arrival delay in seconds per date, with rank error within 0.01%."""
    percentiles = (50, 95, 99)
    return (
        readings.filter(col("time").isNotNull())
        .withColumn("delay", clock.seconds_between("time", "received_at"))
        .groupBy(col("time").cast("date").alias("reading_date"))
        .agg(
            count("*").alias("readings"),
            F.max("delay").alias("max_delay"),
            *_quantile_columns("delay", percentiles, 10_000),
        )
    )


def gap_quantiles(readings: DataFrame) -> DataFrame:
    """Compute per-device quantiles of the seconds between consecutive readings, excluding gaps over an hour.

    To avoid sorting a device's full history, gaps within an hour are computed by sorting only that hour, and gaps
    between hours from the first and last timestamp of each hour.
    """
    event_times = (
        filter_valid_readings(readings)
        .select("device", "time")
        .distinct()
        .withColumn("hour", clock.epoch_hour("time"))
    )
    previous_time = lag("time").over(
        Window.partitionBy("device", "hour").orderBy("time")
    )
    intra_hour_gaps = event_times.select(
        "device", clock.seconds_between(previous_time, "time").alias("gap")
    )

    hour_bounds = event_times.groupBy("device", "hour").agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    previous_time = lag("last").over(Window.partitionBy("device").orderBy("hour"))
    inter_hour_gaps = hour_bounds.select(
        "device", clock.seconds_between(previous_time, "first").alias("gap")
    )

    gaps = intra_hour_gaps.unionByName(inter_hour_gaps).filter(
        col("gap") <= MAX_GAP_SECONDS
    )
    return gaps.groupBy("device").agg(
        count("*").alias("gaps"), *_quantile_columns("gap", (50, 90, 99), 2_000)
    )


def _quantile_columns(
    column: str, percentiles: Sequence[int], accuracy: int
) -> list[Column]:
    values = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], accuracy
    )
    return [
        values[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
