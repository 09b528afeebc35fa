"""Test peak concurrent room usage per building at hour and day boundaries, using synthetic readings."""

import random
from datetime import timedelta

from tests.support import (
    QUERIES,
    assert_same_rows,
    at,
    make_reading,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
    write_tables,
)

QUERY = "peak_concurrent_rooms"


def test_usage_spans_hour_and_day_boundaries_and_ignores_invalid_readings(
    spark, tmp_path
):
    activations = [
        # Two sensors in one room, a duplicate reading, and a usage interval that starts exactly when theirs ends.
        ("2016-07-01 10:40", "a"),
        ("2016-07-01 10:45", "b"),
        ("2016-07-01 10:45", "b"),
        ("2016-07-01 11:00", "c"),
        # One interval that ends at midnight, and two that extend past it.
        ("2016-07-02 23:45", "a"),
        ("2016-07-04 23:45:00.000001", "a"),
        ("2016-07-04 23:59", "c"),
        # An overlap with an interval that started in the previous hour.
        ("2016-07-06 09:50", "a"),
        ("2016-07-06 10:04", "c"),
        (None, "a"),
        *(
            ("2016-07-06 10:04", device)
            for device in (None, "unregistered", "no room", "unknown room")
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        device_activations=[make_reading(*row) for row in activations],
        device_rooms=[
            ("a", 1),
            ("b", 1),
            ("c", 2),
            ("no room", None),
            ("unknown room", 3),
        ],
        rooms=[(room_id, 7, None, None, None) for room_id in (1, 2)],
    )
    peaks = {
        "07-01 10:40": 1,
        "07-02 23:45": 1,
        "07-04 23:59": 2,
        "07-05 00:00": 2,
        "07-06 10:04": 2,
    }
    expected = [
        (7, at(f"2016-{time}").date(), room_count, at(f"2016-{time}"))
        for time, room_count in peaks.items()
    ]
    assert collect_sorted_rows(QUERIES[QUERY](spark, data_dir)) == expected


def test_peaks_match_reference_sql_when_interval_boundaries_coincide(spark, tmp_path):
    rng = random.Random(3)
    # These time ranges cross the Unix epoch and both daylight saving time transitions.
    start_times = [
        at("1969-12-31 22:00"),
        at("2016-03-26 23:00"),
        at("2016-10-29 23:00"),
    ]

    def make_random_timestamp():
        offset = timedelta(
            minutes=5 * rng.randrange(60), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return rng.choice(start_times) + offset

    data_dir = write_tables(
        tmp_path,
        device_activations=[
            make_reading(make_random_timestamp(), f"device_{rng.randrange(400)}")
            for _ in range(4000)
        ],
        device_rooms=[
            (f"device_{i}", rng.randrange(200) if i % 5 else 0) for i in range(400)
        ],
        rooms=[(room_id, room_id % 40, None, None, None) for room_id in range(200)],
    )
    assert_same_rows(
        QUERIES[QUERY](spark, data_dir), run_sql(data_dir, get_reference_sql(QUERY))
    )
