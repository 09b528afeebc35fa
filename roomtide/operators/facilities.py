"""Occupancy-based facility management: ventilation, heating, lighting and room utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    pmod,
    sequence,
    struct,
    trim,
    try_divide,
)

from roomtide.functions import clock, masks
from roomtide.functions.clock import (
    DAYS_PER_WEEK,
    EPOCH_DAY_OF_WEEK,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    TimeLike,
)
from roomtide.operators.activity import (
    Activity,
    build_day_masks,
    combine_days,
    explode_hours,
)
from roomtide.operators.visits import (
    session_gap,
    aggregate_by_quarter_hour,
    sessionize_room_visits,
)
from roomtide.sources.workspace import materialize

# Office hours are the hourly slots starting at 08:00 through 17:00, Monday to Friday.
OFFICE_HOURS = range(8, 18)
OFFICE_WEEKDAYS = 5
# A zone is ventilated in an hour of the week if its occupancy rate for that hour is at least 1 / this value.
VENTILATION_RATE_DENOMINATOR = 5


def aggregate_activity_by_place(
    readings: DataFrame, places: DataFrame, *keys: str
) -> Activity:
    """Aggregate day masks by place ``keys``, such as room or zone. An hour is occupied if any device there fired."""
    return Activity.from_days(
        combine_days(build_day_masks(readings).join(places, "device"), *keys)
    )


def ventilation_schedule(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Return occupancy counts and a ventilation flag for each zone and hour of the calendar week."""
    zone_keys = ["building_id", "zone_id"]
    activity = aggregate_activity_by_place(readings, places, *zone_keys)
    zone_days = activity.days.filter(col("zone_id").isNotNull())
    # Pad with an empty mask for each day of the week so that every zone gets a complete schedule.
    empty_week = (
        zone_days.select(*zone_keys).distinct().withColumn("active_mask", lit(0))
    )
    empty_week = empty_week.withColumn(
        "day", explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1)))
    )
    weekday_counts = (
        zone_days.unionByName(empty_week)
        .groupBy(*zone_keys, pmod("day", DAYS_PER_WEEK).alias("day"))
        .agg(masks.hour_counts("active_mask").alias("counts"))
    )
    n_observed = clock.count_seasonal_hours(
        "hour", HOURS_PER_WEEK, activity.span.first_hour, activity.span.last_hour
    )
    n_occupied = col("counts")[col("hour_of_day")]
    return explode_hours(weekday_counts).select(
        *zone_keys,
        clock.calendar_hour_of_week("hour").alias("calendar_hour_of_week"),
        n_observed.alias("observed_hours"),
        n_occupied.alias("occupied_hours"),
        (n_occupied * VENTILATION_RATE_DENOMINATOR >= n_observed).alias("ventilate"),
    )


def heating_windows(
    readings: DataFrame, places: DataFrame, date: TimeLike
) -> DataFrame:
    """Return each room's heating periods on ``date``, covering its expected hours plus one hour of preheating.

    An hour is expected if the room was occupied at that hour of the week in at least half of the earlier weeks.
    """
    activity = aggregate_activity_by_place(readings, places, "room_id")
    day = clock.to_epoch_day(date)
    same_weekday = (col("day") < day) & (pmod(col("day") - day, DAYS_PER_WEEK) == 0)
    rooms = (
        activity.days.filter(same_weekday)
        .groupBy("room_id")
        .agg(masks.hour_counts("active_mask").alias("counts"))
    )
    n_occupied = col("counts")[col("hour_of_day")]
    n_observed = clock.count_prior_seasonal_hours(
        "hour", HOURS_PER_WEEK, activity.span.first_hour, "hour"
    )
    expected_df = explode_hours(rooms.withColumn("day", lit(day))).filter(
        (n_occupied > 0) & (n_occupied * 2 >= n_observed)
    )

    # Merge expected hours separated by a one-hour gap, because the gap is the preheating hour of the second.
    room_window = Window.partitionBy("room_id").orderBy("hour")
    is_new_period = col("hour") - lag("hour").over(room_window) > 2
    return (
        expected_df.withColumn("after_break", is_new_period)
        .withColumn("period", count_if("after_break").over(room_window))
        .groupBy("room_id", "period")
        .agg(
            clock.hour_start(F.min("hour") - 1).alias("heat_from"),
            clock.hour_start(F.max("hour") + 1).alias("heat_until"),
            count("*").cast("int").alias("expected_hours"),
        )
        .drop("period")
    )


def lighting_hours(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Compute lighting duration and switch-on count per room and date, assuming a 15-minute motion timeout."""
    bursts = aggregate_by_quarter_hour(readings).withColumns(
        {name: clock.truncate_to_second(name) for name in ("start", "end")}
    )
    usage_periods = _daily_usage_periods(bursts, places)
    return usage_periods.groupBy(
        "room_id", clock.epoch_day_to_date("day").alias("lit_date")
    ).agg(
        F.sum(clock.seconds_between("from", "until").cast("long")).alias("lit_seconds"),
        count_if(col("from") == col("start")).alias("switch_ons"),
    )


def peak_concurrent_rooms(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Return the peak number of rooms in concurrent use per building and date, and the earliest time of that peak.

    Visits are merged and a sweep line is run over their start and end events within each hour, then the daily maximum
    is taken. Partitioning by hour avoids processing a large building in a single task.
    """
    hour_start = clock.hour_start("hour")
    hour_end = clock.hour_start(col("hour") + 1)
    boundary_events = array(
        struct(greatest("from", hour_start).alias("moment"), lit(1).alias("change")),
        struct(col("until").alias("moment"), lit(-1).alias("change")),
    )
    group_keys = ["building_id", "day"]
    changes = (
        _daily_usage_periods(aggregate_by_quarter_hour(readings), places, by_hour=True)
        .filter(col("until") > hour_start)
        .select(*group_keys, "hour", inline(boundary_events))
        .filter(col("moment") < hour_end)
    )
    # The default RANGE frame includes all events with the same timestamp, so back-to-back periods do not overlap.
    hour_window = Window.partitionBy(*group_keys, "hour").orderBy("moment")
    return (
        changes.withColumn("rooms", F.sum("change").over(hour_window))
        .groupBy(*group_keys)
        .agg(
            F.max("rooms").alias("peak_rooms"),
            F.min(struct(-col("rooms"), "moment"))["moment"].alias("peak_time"),
        )
        .select(
            "building_id",
            clock.epoch_day_to_date("day").alias("use_date"),
            "peak_rooms",
            "peak_time",
        )
    )


def _daily_usage_periods(
    bursts: DataFrame, places: DataFrame, by_hour: bool = False
) -> DataFrame:
    """Return each room's usage periods, from a visit's ``start`` to 15 minutes after its end, split at midnight."""
    periods = sessionize_room_visits(bursts, places, by_hour).withColumn(
        "end", col("end") + session_gap()
    )
    daily_periods = periods.withColumn(
        "day", explode(sequence(clock.epoch_day("start"), clock.epoch_day("end")))
    )
    return daily_periods.withColumns(
        {
            "from": greatest("start", clock.hour_start(clock.day_start_hour("day"))),
            "until": least(
                "end", clock.hour_start(clock.day_start_hour("day") + HOURS_PER_DAY)
            ),
        }
    ).filter(col("from") < col("until"))


def meeting_room_utilisation(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Compute office-hour utilisation of meeting rooms that have a sensor, by floor, by building and overall."""
    activity = Activity.from_readings(readings)
    room_keys = ["building_id", "floor_no", "room_id"]
    sensors = places.filter(lower(trim("room_kind")) == "meeting room")
    workdays = activity.days.filter(clock.weekday("day") < OFFICE_WEEKDAYS)
    office_mask = sum(1 << hour for hour in OFFICE_HOURS)
    # Union in the sensor rows with a null day to retain rooms that were never used.
    days = workdays.join(sensors, "device").unionByName(
        sensors, allowMissingColumns=True
    )
    floor_totals = materialize(
        combine_days(days, *room_keys)
        .groupBy("building_id", "floor_no")
        .agg(
            count_if(col("day").isNull()).alias("meeting_rooms"),
            F.sum(bit_count(col("active_mask").bitwiseAND(office_mask))).alias(
                "occupied_hours"
            ),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("meeting_rooms", "occupied_hours")
    ]
    # Unlike a rollup, a global aggregate returns the overall row even when there are no meeting rooms.
    totals_by_grain = (
        floor_totals.withColumn("grain", lit("floor"))
        .unionByName(
            floor_totals.groupBy("building_id").agg(
                *sum_exprs, lit("building").alias("grain")
            ),
            True,
        )
        .unionByName(floor_totals.agg(*sum_exprs, lit("all").alias("grain")), True)
        .fillna(0, ["meeting_rooms", "occupied_hours"])
    )
    room_hours = col("meeting_rooms") * _count_office_hours(activity.span)
    return totals_by_grain.select(
        "grain",
        "building_id",
        "floor_no",
        "meeting_rooms",
        room_hours.alias("room_hours"),
        "occupied_hours",
        try_divide("occupied_hours", room_hours).alias("utilisation"),
    )


def _count_office_hours(span: clock.HourRange) -> int:
    workdays = (
        day
        for day in span.days
        if (day + EPOCH_DAY_OF_WEEK) % DAYS_PER_WEEK < OFFICE_WEEKDAYS
    )
    hours = (day * HOURS_PER_DAY + hour for day in workdays for hour in OFFICE_HOURS)
    return sum(span.first_hour <= hour <= span.last_hour for hour in hours)
