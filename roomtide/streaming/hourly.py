"""Streaming jobs at hourly grain: the rollup, the gap-filled panel, and alerts on unexpected activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit

from roomtide.functions import clock
from roomtide.functions.clock import HOURS_PER_DAY, HourRange
from roomtide.operators.gaps import fill_gaps
from roomtide.operators.panel import (
    combine_rollups,
    hourly_rollup,
    build_timestamped_rollup,
)
from roomtide.operators.partitioning import broadcast_if_small
from roomtide.sources.workspace import materialize
from roomtide.streaming.job import StreamJob, date_partitions_since, is_batch_pending


class HourlyRollup(StreamJob):
    """Aggregate readings per device and clock hour: count, first and last timestamp, and sum of values."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rollup = self.table("rollup", col("hour_start").cast("date"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.rollup, batch_id):
            self.rollup.upsert(
                build_timestamped_rollup(batch_df), combine_rollups, batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.rollup.read()


class HourlyPanel(StreamJob):
    """Maintain hourly ``is_active`` and ``idle_hours`` from each device's first reading to the fleet's latest.

    Devices in a batch are recomputed from the date of the batch's earliest reading, seeded with their ``idle_hours``
    from the preceding hour. Other devices' rows on those dates are copied unchanged and extended with any new hours.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.panel = self.table("panel", col("hour_start").cast("date"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.panel, batch_id):
            return
        active_df = materialize(hourly_rollup(batch_df).select("device", "hour"))
        min_hour, max_hour, row_count = active_df.agg(
            F.min("hour"), F.max("hour"), count("*")
        ).first()
        panel_end = self.panel.properties.get("last_hour")
        bounds = [hour for hour in (min_hour, max_hour, panel_end) if hour is not None]
        affected_range = HourRange(min(bounds), max(bounds)) if bounds else HourRange()

        if panel_end is None:
            panel_df = _build_panel_rows(
                active_df, affected_range.origin, affected_range.last_hour
            )
        else:
            hour = clock.epoch_hour("hour_start")
            devices = broadcast_if_small(
                active_df.select("device").distinct(), row_count
            )
            last_active_hour = (hour - col("idle_hours")).alias("hour")
            stored_df = self.panel.read(
                map(
                    clock.day_name, [affected_range.first_day - 1, *affected_range.days]
                )
            )
            affected_df, unaffected_df = (
                stored_df.join(devices, "device", how)
                for how in ("left_semi", "left_anti")
            )
            is_seed_or_active = (hour == affected_range.origin - 1) | (
                (hour >= affected_range.origin) & (col("is_active") == 1)
            )
            active_df = (
                affected_df.filter(is_seed_or_active)
                .select("device", last_active_hour)
                .union(active_df)
                .distinct()
            )
            panel_df = _build_panel_rows(
                active_df, affected_range.origin, affected_range.last_hour
            )
            panel_df = panel_df.union(
                unaffected_df.filter(hour >= affected_range.origin)
            )
            if affected_range.last_hour > panel_end:
                idle_devices = unaffected_df.filter(hour == panel_end).select(
                    "device", last_active_hour
                )
                panel_df = panel_df.union(
                    _build_panel_rows(
                        idle_devices, panel_end + 1, affected_range.last_hour
                    )
                )
        last_hour = max(bounds, default=None)
        self.panel.replace_partitions(
            panel_df,
            map(clock.day_name, affected_range.days),
            batch_id=batch_id,
            last_hour=last_hour,
        )

    def result(self) -> DataFrame:
        return self.panel.read()


def _build_panel_rows(active: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """Build the panel rows between two epoch hours by gap-filling each device's ``active`` hours."""
    filled_df = fill_gaps(
        active, "device", "hour", greatest("source_step", lit(first_hour)), last_hour
    )
    idle_hours = col("hour") - col("source_step")
    return filled_df.select(
        "device",
        clock.hour_start("hour").alias("hour_start"),
        (idle_hours == 0).cast("int").alias("is_active"),
        idle_hours.alias("idle_hours"),
    )


class UnexpectedActivity(HourlyRollup):
    """Alert when a device is active at an hour of day with no activity in the previous ``quiet_days`` days.

    Only devices with at least that much history (four weeks by default) are eligible. A late reading can raise or
    retract alerts from its own date onward, so its device is re-evaluated from that date.
    """

    def __init__(self, spark: SparkSession, folder: str, quiet_days: int = 28):
        super().__init__(spark, folder)
        self.quiet_days = quiet_days
        self.first_seen = self.table("first_seen")
        self.alerts = self.table("alerts", col("hour_start").cast("date"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        touched_dates = self.rollup.properties["touched"]
        if is_batch_pending(self.first_seen, batch_id):
            device_hours = self.rollup.read(touched_dates).select(
                "device", col("hour_start").alias("first_hour")
            )
            device_hours = (
                device_hours.union(self.first_seen.read())
                if self.first_seen.exists
                else device_hours
            )
            first_seen_df = device_hours.groupBy("device").agg(
                F.min("first_hour").alias("first_hour")
            )
            self.first_seen.replace(first_seen_df, batch_id=batch_id)
        if is_batch_pending(self.alerts, batch_id):
            dates = (
                date_partitions_since(self.rollup, clock.to_epoch_day(touched_dates[0]))
                if touched_dates
                else []
            )
            devices = materialize(batch_df.select("device").distinct())
            devices = broadcast_if_small(devices, devices.count())
            alerts = self._alerts_on(dates, devices)
            if self.alerts.exists:
                alerts = alerts.union(
                    self.alerts.read(dates).join(devices, "device", "left_anti")
                )
            self.alerts.replace_partitions(alerts, dates, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _alerts_on(self, dates: list[str], devices: DataFrame) -> DataFrame:
        first_day = clock.to_epoch_day(dates[0]) if dates else 0
        dates_to_read = (
            date_partitions_since(self.rollup, first_day - self.quiet_days)
            if dates
            else []
        )
        lookback_start = col("hour_start") - clock.minutes(
            self.quiet_days * HOURS_PER_DAY * 60
        )
        hour_of_day_window = Window.partitionBy("device", F.hour("hour_start")).orderBy(
            "hour_start"
        )
        return (
            self.rollup.read(dates_to_read)
            .join(devices, "device", "left_semi")
            .withColumn("previous", lag("hour_start").over(hour_of_day_window))
            .filter(col("previous").isNull() | (col("previous") < lookback_start))
            .filter(clock.epoch_day("hour_start") >= first_day)
            .join(self.first_seen.read(), "device")
            .filter(col("first_hour") <= lookback_start)
            .select("device", "hour_start", "earliest_activation", "readings")
        )
