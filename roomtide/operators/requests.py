"""Point-in-time features for forecast requests, computed as of each request's cutoff."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from roomtide.functions import clock
from roomtide.functions.clock import HOURS_PER_DAY, HOURS_PER_WEEK, HourRange
from roomtide.operators.activity import (
    Activity,
    hours_to_day_masks,
    filter_valid_readings,
)
from roomtide.operators.partitioning import broadcast_if_small, repartition_by_keys
from roomtide.sources.workspace import materialize


def explode_requested_devices(requests: DataFrame) -> DataFrame:
    """Return one ``request_id, cutoff, device`` row per requested device, deduplicating retried requests."""
    exploded = requests.select(
        "request_id", "cutoff", explode("devices").alias("device")
    )
    return exploded.filter(col("device").isNotNull()).distinct()


@dataclass(frozen=True)
class PointInTimeActivity:
    """Active hours per device, each with a ``known_at`` timestamp marking when it became available to requests.

    This lets a single scan of the readings serve any number of cutoffs.
    """

    hours: DataFrame
    span: HourRange

    @classmethod
    def from_readings(
        cls, readings: DataFrame, known_at: Column
    ) -> PointInTimeActivity:
        hours = materialize(
            filter_valid_readings(readings)
            .groupBy("device", clock.epoch_hour("time").alias("hour"))
            .agg(F.min(known_at).alias("known_at"))
        )
        first_hour, last_hour = hours.agg(F.min("hour"), F.max("hour")).first()
        return cls(
            hours,
            HourRange() if first_hour is None else HourRange(first_hour, last_hour),
        )

    def activity(self, cutoff: clock.TimeLike) -> Activity:
        """Return the activity history as of ``cutoff``, without rescanning the readings."""
        known_hours = self.hours.filter(
            col("known_at") <= clock.timestamp_ntz_lit(cutoff)
        )
        return Activity.from_days(hours_to_day_masks(known_hours)).before(
            HourRange.horizon(cutoff).first_hour
        )

    def devices(self) -> DataFrame:
        """Return each ``device`` with its earliest ``known_at`` as ``first_known_at``."""
        return materialize(
            self.hours.groupBy("device").agg(F.min("known_at").alias("first_known_at"))
        )

    def by_hour_of_day(self) -> DataFrame:
        """Collect active hours into a ``seen`` array per device and hour of day, with at most one element per day."""
        active_hours = collect_list(struct("hour", "known_at")).alias("seen")
        return materialize(
            self.hours.groupBy("device", _hour_of_day().alias("hour_of_day")).agg(
                active_hours
            )
        )

    def with_history_end(self, requests: DataFrame) -> DataFrame:
        """Add ``last_hour``, the end of the history as of each cutoff. Requires ``known_at`` to be the event time."""
        fleet_hours = self.hours.groupBy("hour").agg(
            F.min("known_at").alias("known_at")
        )
        # The unpartitioned window is safe: there is one row per calendar hour, regardless of the number of devices.
        hour_window = Window.orderBy("hour")
        valid_until = lead("hour", 1, self.span.last_hour + 1).over(hour_window) - 1
        timeline = fleet_hours.withColumns(
            {"previous": lag("hour").over(hour_window), "until": valid_until}
        )
        timeline = timeline.withColumn("eve", explode(sequence("hour", "until")))

        lookup_hour = least(
            clock.ceil_epoch_hour("cutoff") - 1, lit(self.span.last_hour)
        )
        last_hour = when(col("known_at") <= col("cutoff"), col("hour")).otherwise(
            col("previous")
        )
        joined = requests.withColumn("eve", lookup_hour).join(
            broadcast_if_small(timeline, self.span.hours), "eve", "left"
        )
        return joined.select(
            *requests.columns,
            coalesce(last_hour, lit(self.span.first_hour - 1)).alias("last_hour"),
        )


def compute_horizon_rates(
    requests: DataFrame,
    history: DataFrame,
    first_hour: int,
    last_hour: clock.ColumnLike,
) -> DataFrame:
    """Expand each ``(device, cutoff)`` row of ``requests`` to 24 horizon hours with daily and weekly activation rates.

    ``history`` comes from :meth:`PointInTimeActivity.by_hour_of_day`. It spans ``first_hour`` to ``last_hour``, and
    only hours before the horizon count. A hot device is spread over 24 join keys, which Spark can split further.
    """
    hours = repartition_by_keys(requests, *requests.columns).withColumn(
        "hour", explode(clock.horizon_hours("cutoff"))
    )
    hours = hours.withColumn("hour_of_day", _hour_of_day()).join(
        history, ["device", "hour_of_day"], "left"
    )

    def activation_rate(period: int) -> Column:
        def is_known_seasonal_lag(entry: Column) -> Column:
            lag_hours = col("hour") - entry["hour"]
            return (
                (lag_hours > 0)
                & (lag_hours % period == 0)
                & (entry["known_at"] <= col("cutoff"))
            )

        active_count = coalesce(
            array_size(F.filter("seen", is_known_seasonal_lag)), lit(0)
        )
        return try_divide(
            active_count,
            clock.count_prior_seasonal_hours("hour", period, first_hour, last_hour),
        )

    return hours.select(
        *requests.columns,
        "hour",
        clock.hour_start("hour").alias("time"),
        activation_rate(HOURS_PER_DAY).alias("daily_activation_rate"),
        activation_rate(HOURS_PER_WEEK).alias("weekly_activation_rate"),
    )


def build_request_features(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute activation rates for each request's 24 hours from readings that occurred and arrived by its cutoff."""
    activity = PointInTimeActivity.from_readings(
        readings, known_at=greatest("time", "received_at")
    )
    device_requests = explode_requested_devices(requests).join(
        activity.devices(), "device"
    )
    known_device_requests = device_requests.filter(
        col("first_known_at") <= col("cutoff")
    )
    span = activity.span
    rates = compute_horizon_rates(
        known_device_requests,
        activity.by_hour_of_day(),
        span.first_hour,
        span.last_hour,
    )
    return rates.select(
        "request_id",
        "device",
        "time",
        "daily_activation_rate",
        "weekly_activation_rate",
    )


def forecast_entry_struct() -> Column:
    """Build the struct for one entry of a JSON response. Entries sort by time, then device."""
    return struct(
        clock.format_hour("time").alias("time"), "device", "activation_predicted"
    )


def _hour_of_day() -> Column:
    return pmod("hour", HOURS_PER_DAY)
