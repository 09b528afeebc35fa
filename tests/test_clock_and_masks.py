from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, when

from roomtide.functions import clock, masks
from roomtide.functions.clock import EPOCH, HourRange
from roomtide.session import create_small_dataframe
from tests.support import HOUR, at, collect_sorted_rows

EDGE_CASE_TIMESTAMPS = [
    at("1969-12-31 23:59:59.999999"),
    at("2016-03-27 02:30:00"),
    at("2016-10-30 02:00:00"),
    at("2016-08-31 23:59:59"),
    at("2016-08-31 14:00:00.000001"),
]


def test_epoch_hour_conversions_are_time_zone_independent(spark):
    times_df = create_small_dataframe(
        spark,
        [(timestamp,) for timestamp in EDGE_CASE_TIMESTAMPS],
        "time timestamp_ntz",
    )
    hour_col = clock.epoch_hour("time")
    columns = [
        hour_col,
        clock.hour_start(hour_col),
        clock.ceil_epoch_hour("time"),
        clock.truncate_to_second("time"),
    ]
    for (
        time,
        epoch_hour,
        hour_start,
        ceil_hour,
        truncated_time,
        hour_of_week,
    ) in collect_sorted_rows(
        times_df.select("time", *columns, clock.calendar_hour_of_week(hour_col))
    ):
        assert epoch_hour == clock.to_epoch_hour(time)
        assert hour_start == time.replace(minute=0, second=0, microsecond=0)
        assert ceil_hour == HourRange.horizon(time).first_hour
        assert truncated_time == time.replace(microsecond=0)
        assert hour_of_week == time.weekday() * 24 + time.hour


@pytest.mark.parametrize(
    "cutoff, first",
    [
        ("2016-08-31 23:59:59", "2016-09-01 00:00"),
        ("2016-08-31 14:00:00", "2016-08-31 14:00"),
        ("2018-12-02 14:30:00", "2018-12-02 15:00"),
    ],
)
def test_horizon_starts_at_cutoff_rounded_up(cutoff, first):
    horizon = HourRange.horizon(cutoff)
    assert (EPOCH + horizon.first_hour * HOUR, horizon.hours) == (at(first), 24)


def test_rejects_tz_aware_cutoff_and_origin_not_aligned_to_hour():
    with pytest.raises(ValueError, match="without a zone"):
        HourRange.horizon("2016-08-31 23:59:59+02:00")
    with pytest.raises(ValueError, match="full hour"):
        clock.to_exact_epoch_hour(EPOCH + timedelta(minutes=1))


@pytest.mark.parametrize("first, last", [(-30, 400), (10, 10), (5, 4), (100, 130)])
def test_count_prior_seasonal_hours_matches_brute_force(spark, first, last):
    count_cols = [
        clock.count_prior_seasonal_hours("id", period, first, last)
        for period in (24, 168)
    ]
    for hour, *actual in collect_sorted_rows(
        spark.range(-200, 700, 7).select("id", *count_cols)
    ):
        prior_hours = range(first, min(last + 1, hour))
        assert actual == [
            sum((hour - prior_hour) % period == 0 for prior_hour in prior_hours)
            for period in (24, 168)
        ]


def test_hour_range_mask_sets_bits_for_hours_in_range(spark):
    actual = collect_sorted_rows(
        spark.range(-2, 3).select("id", masks.hour_range_mask("id", -3, 25))
    )
    assert dict(actual) == {-2: 0, -1: 0b111 << 21, 0: 2**24 - 1, 1: 0b11, 2: 0}


def test_packed_counters_do_not_overflow_into_adjacent_counters(spark):
    days_df = spark.range(70_000).withColumn(
        "mask", when(col("id") % 2 == 0, 2**24 - 1).otherwise(0b101)
    )
    cumulative_window = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    last_day_df = days_df.withColumn(
        "counts", masks.running_hour_counts("mask", cumulative_window)
    ).filter("id = 69999")
    counts_df = last_day_df.withColumn("hour", masks.explode_hours_of_day()).select(
        "hour", masks.hour_count_at("counts", "hour")
    )
    assert dict(collect_sorted_rows(counts_df)) == {
        hour: 70_000 if hour in (0, 2) else 35_000 for hour in range(24)
    }
