"""Streaming jobs for live monitoring: occupancy sessions, device status, and occupied rooms per building."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence, struct, when

from roomtide.functions import clock
from roomtide.functions.clock import QUARTERS_PER_HOUR
from roomtide.operators.activity import filter_valid_readings
from roomtide.operators.health import SILENT_HOURS
from roomtide.operators.partitioning import broadcast_if_small
from roomtide.operators.visits import (
    session_gap,
    merge_bursts,
    aggregate_by_quarter_hour,
)
from roomtide.sources.workspace import materialize
from roomtide.streaming.job import StreamJob, date_partitions_since, is_batch_pending


class OccupancySessions(StreamJob):
    """Sessionize each device's readings. A late reading may extend a session or merge two, replacing the old rows.

    Sessions are partitioned by end date: a batch can only affect those that end no more than one session gap before
    its earliest reading, regardless of when they started. Of these, only sessions within one gap of their device's
    time range in the batch are merged again; the rest are copied unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sessions = self.table("sessions", col("session_end").cast("date"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.sessions, batch_id):
            return
        bursts = materialize(aggregate_by_quarter_hour(batch_df).drop("quarter"))
        first_day, row_count = bursts.agg(
            clock.epoch_day(F.min("start") - session_gap()), count("*")
        ).first()
        dates = (
            [] if first_day is None else date_partitions_since(self.sessions, first_day)
        )
        stored_df = (
            self.sessions.read(dates).toDF(*bursts.columns)
            if dates
            else bursts.limit(0)
        )
        device_bounds = bursts.groupBy("device").agg(
            (F.min("start") - session_gap()).alias("since"),
            (F.max("end") + session_gap()).alias("until"),
        )
        stored_df = stored_df.join(
            broadcast_if_small(device_bounds, row_count), "device", "left"
        )
        is_affected = (
            (col("end") >= col("since")) & (col("start") <= col("until"))
        ).eqNullSafe(True)
        affected_df, unaffected_df = (
            stored_df.filter(condition).select(*bursts.columns)
            for condition in (is_affected, ~is_affected)
        )
        sessions = merge_bursts(affected_df.union(bursts), ["device"]).union(
            unaffected_df
        )
        output_df = sessions.toDF("device", "session_start", "session_end", "readings")
        self.sessions.replace_partitions(output_df, dates, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()


class DeviceStatus(StreamJob):
    """Track each device's latest reading and whether its room is ``occupied`` or ``free`` or the device is ``offline``.

    Status is relative to the latest event time across all devices, so every batch recomputes it for every device.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.board = self.table("status")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.board, batch_id):
            return
        columns = ["last_time", "last_received_at", "last_activated"]
        readings = filter_valid_readings(batch_df).select(
            "device", "time", "received_at", "device_activated"
        )
        readings = readings.toDF("device", *columns)
        if self.board.exists:
            readings = self.board.read().drop("status").union(readings)
        latest_reading = F.max(struct(*columns)).alias("last")
        latest_df = materialize(
            readings.groupBy("device").agg(latest_reading).select("device", "last.*")
        )

        max_event_time = latest_df.agg(F.max("last_time")).first()[0] or clock.EPOCH
        idle_time = clock.timestamp_ntz_lit(max_event_time) - col("last_time")
        status = (
            when(idle_time < session_gap(), "occupied")
            .when(idle_time >= clock.minutes(SILENT_HOURS * 60), "offline")
            .otherwise("free")
        )
        self.board.replace(latest_df.withColumn("status", status), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.board.read()


class BuildingOccupancy(StreamJob):
    """Maintain exact counts of occupied rooms and readings per building, in one-hour windows sliding by 15 minutes."""

    def __init__(self, spark: SparkSession, folder: str, places: DataFrame):
        super().__init__(spark, folder)
        self.places = places.select("device", "building_id", "room_id")
        self.quarters = self.table(
            "room_quarters", clock.quarter_hour_start("quarter").cast("date")
        )
        self.windows = self.table("windows", col("window_start").cast("date"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.quarters, batch_id):
            batch_counts = _sum_readings_by_period(
                aggregate_by_quarter_hour(batch_df).join(self.places, "device"),
                "quarter",
            )
            self.quarters.upsert(
                batch_counts,
                lambda rows: _sum_readings_by_period(rows, "quarter"),
                batch_id=batch_id,
            )
        if is_batch_pending(self.windows, batch_id):
            # Windows span midnight, so also recompute the day before each touched day, and read one day ahead.
            touched_days = [
                clock.to_epoch_day(date) for date in self.quarters.properties["touched"]
            ]
            affected_days = sorted(
                {day - offset for day in touched_days for offset in (0, 1)}
            )
            quarter_hour_counts = self.quarters.read(
                clock.day_name(day + offset)
                for day in affected_days
                for offset in (0, 1)
            )
            windows = _windows(quarter_hour_counts).filter(
                clock.epoch_day("window_start").isin(affected_days)
            )
            self.windows.replace_partitions(
                windows, map(clock.day_name, affected_days), batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.windows.read()


def _sum_readings_by_period(rows: DataFrame, period_col: str) -> DataFrame:
    return rows.groupBy("building_id", "room_id", period_col).agg(
        F.sum("readings").alias("readings")
    )


def _windows(quarter_hour_counts: DataFrame) -> DataFrame:
    window_starts = explode(
        sequence(col("quarter") - (QUARTERS_PER_HOUR - 1), "quarter")
    )
    return (
        _sum_readings_by_period(
            quarter_hour_counts.withColumn("window", window_starts), "window"
        )
        .groupBy(
            "building_id", clock.quarter_hour_start("window").alias("window_start")
        )
        .agg(count("*").alias("occupied_rooms"), F.sum("readings").alias("readings"))
    )
