"""Resample irregular readings into an hourly rollup and a gap-filled panel."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hour,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from roomtide.functions import clock
from roomtide.functions.clock import HOURS_PER_DAY, TimeLike, HourRange
from roomtide.operators.activity import (
    build_day_masks,
    active_hours,
    filter_valid_readings,
)
from roomtide.operators.gaps import fill_gaps, repartition_by_keys
from roomtide.sources.workspace import materialize

EXTENTS = ("observed", "whole_days", "from_midnight")
MEASURES = ("earliest_activation", "latest_activation", "total_activations")


def hourly_rollup(readings_df: DataFrame) -> DataFrame:
    """Aggregate valid readings by device and epoch ``hour`` into a count, first and last timestamp, and value sum."""
    return (
        filter_valid_readings(readings_df)
        .groupBy("device", clock.epoch_hour("time").alias("hour"))
        .agg(
            count("*").alias("readings"),
            F.min("time").alias("earliest_activation"),
            F.max("time").alias("latest_activation"),
            coalesce(F.sum("device_activated"), lit(0)).alias("total_activations"),
        )
    )


def build_timestamped_rollup(readings_df: DataFrame) -> DataFrame:
    """Build the hourly rollup in its storage schema, keyed by ``device`` and ``hour_start``."""
    return hourly_rollup(readings_df).select(
        "device", clock.hour_start("hour").alias("hour_start"), "readings", *MEASURES
    )


def combine_rollups(rollups: DataFrame, *other_aggregates: Column) -> DataFrame:
    """Merge stored partial rollups of disjoint sets of readings into a single rollup."""
    return rollups.groupBy("device", "hour_start").agg(
        F.sum("readings").alias("readings"),
        F.min("earliest_activation").alias("earliest_activation"),
        F.max("latest_activation").alias("latest_activation"),
        F.sum("total_activations").alias("total_activations"),
        *other_aggregates,
    )


def time_bounds(rollup_df: DataFrame) -> DataFrame:
    """Return one row with ``first_time`` and ``last_time``, both null if there are no readings."""
    return rollup_df.agg(
        F.min("earliest_activation").alias("first_time"),
        F.max("latest_activation").alias("last_time"),
    )


def get_reading_time_bounds(readings_df: DataFrame) -> DataFrame:
    """Like :func:`time_bounds`, but computed directly from the readings."""
    return filter_valid_readings(readings_df).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )


def count_active_devices_by_slot(
    readings_df: DataFrame, extent: str = "observed"
) -> DataFrame:
    """Count the active devices in each panel slot, aggregating only the active hours rather than the full panel."""
    span = get_grid_span(*get_reading_time_bounds(readings_df).first(), extent)
    counts_df = (
        active_hours(build_day_masks(readings_df))
        .groupBy("hour")
        .agg(count("*").alias("active_devices"))
    )
    hour_spine_df = readings_df.sparkSession.range(
        span.first_hour, span.last_hour + 1
    ).toDF("hour")
    filled_df = hour_spine_df.join(counts_df, "hour", "left").fillna(0)
    return filled_df.select(
        (col("hour") - span.origin).alias("hour_slot"), "active_devices"
    )


def get_grid_span(
    first_time: datetime | None, last_time: datetime | None, extent: str = "observed"
) -> HourRange:
    """Return the hour range that the panel covers for ``extent``.

    ``observed`` runs from the hour of the first reading to that of the last. The other two extents cover the number of
    whole days elapsed plus one, starting at the first reading's hour (``whole_days``) or at the preceding midnight
    (``from_midnight``). Either may end before the last reading.
    """
    if extent not in EXTENTS:
        raise ValueError(f"extent must be one of {EXTENTS}, got {extent!r}")
    if first_time is None:
        return HourRange()
    observed_span = HourRange(
        clock.to_epoch_hour(first_time), clock.to_epoch_hour(last_time)
    )
    if extent == "observed":
        return observed_span
    start_hour = (
        observed_span.first_hour if extent == "whole_days" else observed_span.origin
    )
    return HourRange(
        start_hour, start_hour + ((last_time - first_time).days + 1) * HOURS_PER_DAY - 1
    )


def hourly_panel(
    readings_df: DataFrame,
    origin: TimeLike | None = None,
    extent: str | HourRange = "observed",
) -> DataFrame:
    """One labelled row per device and hour; the measures are null and ``is_active`` is 0 in a silent hour.

    Slots count from ``origin``, by default midnight of the first reading's date. ``extent`` names one of the extents
    of :func:`grid_span` or gives the hours directly.
    """
    rollup_df = materialize(hourly_rollup(readings_df).drop("readings"))
    bounds = time_bounds(rollup_df).first()
    span = extent if isinstance(extent, HourRange) else get_grid_span(*bounds, extent)
    origin_hour = (
        get_grid_span(*bounds).origin
        if origin is None
        else clock.to_exact_epoch_hour(origin)
    )

    filled_df = fill_gaps(rollup_df, "device", "hour", span.first_hour, span.last_hour)
    is_active = col("hour") == col("source_step")
    return filled_df.withColumn("hour_slot", col("hour") - origin_hour).select(
        "device",
        "hour_slot",
        *(field.alias(name) for name, field in clock.slot_calendar_fields().items()),
        *(when(is_active, col(name)).alias(name) for name in MEASURES),
        is_active.cast("int").alias("is_active"),
    )


def build_hour_grid(devices_df: DataFrame, span: HourRange) -> DataFrame:
    """Explode each row of ``devices_df`` into one row per epoch ``hour`` of ``span``; ``time`` is the hour's start."""
    hours = sequence(lit(span.first_hour).cast("long"), lit(span.last_hour))
    grid_df = (
        repartition_by_keys(devices_df, "device")
        .withColumn("hour", explode(hours))
        .filter(span.contains("hour"))
    )
    return grid_df.withColumn("time", clock.hour_start("hour"))


def grid_extents(readings_df: DataFrame) -> DataFrame:
    """Compute the panel size for each extent without building it, and count the readings each extent would exclude."""
    rollup_df = materialize(hourly_rollup(readings_df).drop("total_activations"))
    first_time, last_time = time_bounds(rollup_df).first()
    origin = get_grid_span(first_time, last_time).origin
    spans = {extent: get_grid_span(first_time, last_time, extent) for extent in EXTENTS}
    extent_structs = [
        struct(
            lit(extent).alias("extent"),
            lit(span.first_hour - origin).cast("long").alias("first_slot"),
            lit(span.last_hour - origin).cast("long").alias("last_slot"),
        )
        for extent, span in spans.items()
    ]
    in_extent = (col("hour") - origin).between(col("first_slot"), col("last_slot"))
    return (
        rollup_df.select("*", inline(array(*extent_structs)))
        .groupBy("extent", "first_slot", "last_slot")
        .agg(
            F.min("earliest_activation").alias("first_time"),
            F.max("latest_activation").alias("last_time"),
            count_distinct("device").alias("devices"),
            count_if(in_extent).alias("active_rows"),
            F.sum(when(in_extent, 0).otherwise(col("readings"))).alias("lost_readings"),
        )
        .select(
            "extent",
            "first_time",
            "last_time",
            "devices",
            "first_slot",
            "last_slot",
            (col("devices") * (col("last_slot") - col("first_slot") + 1)).alias(
                "panel_rows"
            ),
            "active_rows",
            "lost_readings",
        )
    )


def with_time_fields(readings_df: DataFrame, origin: TimeLike) -> DataFrame:
    """Add the hour slot relative to ``origin`` and the calendar fields, dropping readings with a null ``time``."""
    origin_hour = clock.to_exact_epoch_hour(origin)
    slotted_df = readings_df.filter(col("time").isNotNull()).withColumn(
        "hour_slot", clock.epoch_hour("time") - origin_hour
    )
    epoch_hour = col("hour_slot") + origin_hour
    return slotted_df.withColumns(
        {
            **clock.slot_calendar_fields(),
            "reading_date": col("time").cast("date"),
            "hour_of_day": hour("time"),
            "calendar_hour_of_week": clock.calendar_hour_of_week(epoch_hour),
            "slot_start": clock.hour_start(epoch_hour),
        }
    )
