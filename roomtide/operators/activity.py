"""Compact representation of the readings that most jobs start from: one bitmask of active hours per device and day.

An hour is active if the device has any reading in it, regardless of value, so it needs only one bit. Bitwise OR is
partially aggregated before the shuffle, so even a device with a third of all readings causes no downstream skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, lit, pmod, when

from roomtide.functions import clock, masks
from roomtide.functions.clock import TimeLike, HourRange
from roomtide.operators.gaps import fill_gaps
from roomtide.sources.workspace import materialize


def filter_valid_readings(
    readings: DataFrame, cutoff: TimeLike | None = None
) -> DataFrame:
    """Return readings with a non-null time and device, excluding any after ``cutoff``."""
    valid_df = readings.filter(col("time").isNotNull() & col("device").isNotNull())
    return (
        valid_df
        if cutoff is None
        else valid_df.filter(col("time") <= clock.timestamp_ntz_lit(cutoff))
    )


def build_day_masks(readings: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return ``device, day, active_mask`` for each device and epoch day with a reading."""
    return (
        filter_valid_readings(readings)
        .withColumn("day", clock.period_start("time", "1 day"))
        .groupBy("device", "day", *extra_keys)
        .agg(bit_or(masks.hour_bit(F.hour("time"))).alias("active_mask"))
        .withColumn("day", clock.epoch_day("day"))
    )


def combine_days(days: DataFrame, *keys: str) -> DataFrame:
    """Merge day masks with bitwise OR, grouping by ``keys`` (``device`` by default) and day."""
    return days.groupBy(*(keys or ["device"]), "day").agg(
        bit_or("active_mask").alias("active_mask")
    )


def hours_to_day_masks(hours: DataFrame, active: Column | bool = True) -> DataFrame:
    """Build day masks from rows with a ``device`` and an epoch ``hour``, setting the bits where ``active`` is true."""
    mask = when(
        lit(active), masks.hour_bit(pmod("hour", clock.HOURS_PER_DAY))
    ).otherwise(0)
    return combine_days(
        hours.select(
            "device",
            clock.epoch_hour_to_day("hour").alias("day"),
            mask.alias("active_mask"),
        )
    )


def active_hour_bounds() -> list[Column]:
    """Return aggregates over day masks for the earliest (``first_hour``) and latest (``last_hour``) active epoch hour."""
    day_start = clock.day_start_hour("day")
    return [
        F.min(day_start + masks.first_active_hour("active_mask")).alias("first_hour"),
        F.max(day_start + masks.last_active_hour("active_mask")).alias("last_hour"),
    ]


def explode_hours(days: DataFrame) -> DataFrame:
    """Explode each daily row into 24 hourly rows, adding ``hour_of_day`` and the epoch ``hour``."""
    hours = days.withColumn("hour_of_day", masks.explode_hours_of_day())
    return hours.withColumn("hour", clock.day_start_hour("day") + col("hour_of_day"))


def active_hours(days: DataFrame) -> DataFrame:
    """Explode day masks into one row per active hour, with ``hour_of_day`` and the epoch ``hour``."""
    return (
        explode_hours(days)
        .filter(masks.bit_at("active_mask", "hour_of_day") == 1)
        .drop("active_mask")
    )


def fill_missing_days(days: DataFrame, horizon: HourRange | None = None) -> DataFrame:
    """Add rows with an empty mask for each device's missing days and for the days of ``horizon``.

    The columns ``first_hour`` and ``last_hour`` bound the history and may differ between devices. Days between the
    history and the horizon are not filled. ``observed_mask`` marks the hours of each day that fall within the history.
    """
    first_day = clock.epoch_hour_to_day("first_hour")
    last_day = clock.epoch_hour_to_day("last_hour")
    filled_df = fill_gaps(
        days, "device", "day", first_day, last_day, horizon.days if horizon else ()
    )
    observed_df = filled_df.withColumn(
        "observed_mask", masks.hour_range_mask("day", "first_hour", "last_hour")
    )
    source_mask = when(
        col("day") == col("source_step"),
        col("active_mask").bitwiseAND(col("observed_mask")),
    )
    return observed_df.withColumn("active_mask", source_mask.otherwise(0)).drop(
        "source_step"
    )


@dataclass(frozen=True)
class Activity:
    """Checkpointed day masks and the history range shared by all their devices."""

    days: DataFrame
    span: HourRange

    @classmethod
    def from_readings(
        cls, readings: DataFrame, cutoff: TimeLike | None = None
    ) -> Activity:
        """Build day masks in a single scan. With a cut-off, the history ends before the forecast horizon."""
        activity = cls.from_days(
            build_day_masks(filter_valid_readings(readings, cutoff))
        )
        return (
            activity
            if cutoff is None
            else activity.before(HourRange.horizon(cutoff).first_hour)
        )

    @classmethod
    def from_days(cls, days: DataFrame) -> Activity:
        days = materialize(days)
        return cls(days, cls.span_of(days))

    @staticmethod
    def span_of(days: DataFrame) -> HourRange:
        """Return the range from the earliest to the latest active hour across all devices."""
        first_hour, last_hour = days.agg(*active_hour_bounds()).first()
        return HourRange() if first_hour is None else HourRange(first_hour, last_hour)

    def before(self, hour: int) -> Activity:
        """Truncate the history to the hours before ``hour``, retaining all devices."""
        if self.span.last_hour < hour:
            return self
        span = HourRange(self.span.first_hour, hour - 1)
        truncated_mask = col("active_mask").bitwiseAND(
            masks.hour_range_mask("day", span.first_hour, span.last_hour)
        )
        return Activity(self.days.withColumn("active_mask", truncated_mask), span)

    def devices(self) -> DataFrame:
        return self.days.select("device").distinct()

    def device_totals(self, span: HourRange) -> DataFrame:
        """Count the total ``hours`` and the ``active`` hours per device in ``span``, a subrange of the history."""
        active_mask = col("active_mask").bitwiseAND(
            masks.hour_range_mask("day", span.first_hour, span.last_hour)
        )
        totals = self.days.groupBy("device").agg(
            F.sum(bit_count(active_mask)).alias("active")
        )
        return totals.withColumn("hours", lit(span.hours)).filter(col("hours") > 0)

    def calendar(self, horizon: HourRange | None = None) -> DataFrame:
        """Return one row per device and day of the history and of ``horizon``; see :func:`fill_missing_days`."""
        bounds = {
            "first_hour": lit(self.span.first_hour),
            "last_hour": lit(self.span.last_hour),
        }
        return fill_missing_days(self.days.withColumns(bounds), horizon)
