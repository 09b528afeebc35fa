"""Sessionize readings into visits: periods of motion with no gap longer than 15 minutes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence, when

from roomtide.functions import clock
from roomtide.functions.clock import MINUTES_PER_QUARTER
from roomtide.operators.activity import filter_valid_readings


def session_gap() -> Column:
    return clock.minutes(MINUTES_PER_QUARTER)


def aggregate_by_quarter_hour(readings: DataFrame) -> DataFrame:
    """Aggregate readings into one burst per device and ``quarter`` hour, with ``start``, ``end`` and ``readings``.

    Readings in the same quarter hour are always within the session gap, so their first time, last time and count are
    enough for sessionization. This caps each device at 96 rows per day, regardless of its event rate.
    """
    return (
        filter_valid_readings(readings)
        .withColumn(
            "quarter", clock.period_start("time", f"{MINUTES_PER_QUARTER} minutes")
        )
        .groupBy("device", "quarter")
        .agg(
            F.min("time").alias("start"),
            F.max("time").alias("end"),
            count("*").alias("readings"),
        )
        .withColumn("quarter", clock.epoch_quarter_hour("quarter"))
    )


def merge_bursts(bursts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's bursts or existing visits that overlap or are at most the session gap apart."""
    key_window = Window.partitionBy(*keys).orderBy("start")
    session_expiry = (
        F.max("end").over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        + session_gap()
    )
    session_start = when(col("start") <= session_expiry, None).otherwise(col("start"))
    sessionized = bursts.withColumn("opening", session_start).withColumn(
        "visit", F.max("opening").over(key_window)
    )
    return _merge_intervals(sessionized, *keys, "visit").drop("visit")


def sessionize_room_visits(
    bursts: DataFrame, device_locations: DataFrame, by_hour: bool = False
) -> DataFrame:
    """Merge bursts from all of a room's sensors into visits: ``building_id, room_id, start, end, readings``.

    ``by_hour`` sessionizes each epoch ``hour`` independently, using the bursts in that hour or within the session gap
    before it. The result is partitioned by hour and building, so comparing a building's rooms needs no extra shuffle.
    """
    room_keys = ["building_id", "room_id"]
    room_bursts = bursts.join(device_locations, "device")
    if not by_hour:
        return merge_bursts(
            _merge_intervals(room_bursts, *room_keys, "quarter"), room_keys
        )
    hours = sequence(
        clock.epoch_hour("start"), clock.epoch_hour(col("end") + session_gap())
    )
    # A task that both merges and compares visits holds two sort buffers, so halve the usual partition size.
    num_partitions = 2 * int(
        bursts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hourly_bursts = room_bursts.withColumn("hour", explode(hours)).repartition(
        num_partitions, "hour", "building_id"
    )
    return merge_bursts(hourly_bursts, ["hour", *room_keys])


def _merge_intervals(bursts: DataFrame, *keys: str) -> DataFrame:
    return bursts.groupBy(*keys).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("readings").alias("readings"),
    )
