"""Small input tables. All rows, including the corrupted ones, are synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from tests.support import DAY, HOUR, at, make_reading

CUTOFF = "2016-08-31 23:59:59"
HEADER = "time,device,device_activated"
# The last two names sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_DEVICE_NAMES = ["", " Device_1", 'hall, "east"\\wall', "ｄevice", "🚪"]
ROOMS = [
    (1, 1, 0, 10, "meeting room"),
    (2, 1, 0, 10, " Meeting Room "),
    (3, 1, None, None, "MEETING ROOM"),
    (4, 2, -1, 10, "\tmeeting room"),
    (5, 2, -1, 11, "meeting room"),
    (6, 3, 2, 12, "meeting room"),
    (7, 3, 2, 12, None),
]
DEVICE_ROOMS = [
    *[
        ("desk", 1),
        ("twin", 1),
        ("near", 2),
        ("far", 3),
        ("stuck", 4),
        ("🚪", 4),
        ("", 7),
    ],
    *[("never_fired", 5), ("ｄevice", None), ("newcomer", 99)],
]


def make_weekly_readings(last_day: str = "2016-08-31") -> list[tuple]:
    """Generate readings from 1 July 2016: ``device_k`` activates hourly for k hours from 09:00 on weekdays."""
    days = [
        at("2016-07-01") + n * DAY
        for n in range((at(last_day) - at("2016-07-01")).days + 1)
    ]
    return [
        make_reading(day + timedelta(hours=9 + hour, minutes=15), f"device_{k}")
        for day in days
        if day.weekday() < 5
        for k in range(1, 8)
        for hour in range(k)
    ]


def is_scheduled(time: datetime, device: str) -> int:
    return int(time.weekday() < 5 and 9 <= time.hour <= 8 + int(device[-1]))


def make_edge_case_readings() -> list[tuple]:
    """Generate two months of edge-case readings that start mid-week and mid-day, with a gap before the cutoff."""
    rng = random.Random(1)
    rows = []
    hours = [at("2016-07-05 13:00") + n * HOUR for n in range(1430)]
    for hour in (
        hour for hour in hours if not at("2016-08-31 16:00") <= hour < at("2016-09-01")
    ):
        is_business_hour = hour.weekday() < 5 and 8 <= hour.hour < 18
        random_value = rng.random()
        # "near" shares most active hours with "desk" and "far", but those two overlap too little to match directly.
        activation_ranges = {
            "desk": (0, 0.5),
            "twin": (0, 0.5),
            "near": (0.07, 0.57),
            "far": (0.14, 0.64),
        }
        active_devices = [
            device
            for device, (low, high) in activation_ranges.items()
            if is_business_hour and low <= random_value < high
        ]
        active_devices += [
            device
            for device in EDGE_CASE_DEVICE_NAMES
            if rng.random() < (0.1 if is_business_hour else 0.01)
        ]
        active_devices += ["stuck"] * (
            at("2016-07-20 05:00") <= hour < at("2016-07-21 05:00")
            or hour > at("2016-09-01 20:00")
        )
        for device in active_devices:
            for _ in range(rng.randint(1, 4)):
                time = hour + rng.choice(
                    [timedelta(minutes=15 * rng.randrange(4)), rng.random() * HOUR]
                )
                delay = rng.choice([0, 0, 0.5, -30, 3600, 3601, 9 * 86400]) * timedelta(
                    seconds=1
                )
                rows += [
                    (time, device, rng.choice([1, 1, 0, None, 255]), time + delay)
                ] * rng.choice([1, 1, 1, 2])
    rows += [
        make_reading(None, "desk"),
        make_reading(None, "timeless", None),
        make_reading("2016-06-01 00:00:00", None),
        make_reading("2016-08-31 23:59:59.5", "just_too_late"),
        make_reading("2016-08-20 23:45:00", "newcomer", received="2016-09-02 08:00:00"),
        make_reading("2016-07-04 23:59:59", "far", received="2016-09-02 08:00:00"),
        make_reading("2016-08-06 23:45:00", "far"),
        make_reading("2016-08-13 23:50:00", "near"),
        make_reading("2016-08-14 00:05:00", "far"),
        make_reading("2016-08-14 00:20:00.25", "far"),
    ]
    rng.shuffle(rows)
    return rows


def make_forecasts(cutoffs: list[datetime], devices: list[str | None]) -> list[tuple]:
    """Generate overlapping forecast runs with missing, duplicate, conflicting and invalid rows."""
    rng = random.Random(2)
    score_generators = {
        "fine": lambda: rng.choice(
            [rng.random()] * 20 + [0.0, 1.0, math.nan, -0.1, 1.5, None]
        ),
        "Fine ": lambda: rng.choice([0.1, 0.3, 0.5, 0.7, 1.0]),
        "coin": lambda: None,
    }
    rows = [(0, "unusable", cutoffs[0], None, None, None, None)]
    for run_id, (cutoff, predictor) in enumerate(
        [(cutoff, name) for cutoff in cutoffs for name in score_generators], start=1
    ):
        first_hour = (cutoff - timedelta(microseconds=1)).replace(
            minute=0, second=0, microsecond=0
        ) + HOUR
        for device in devices:
            for lead in range(-1, 25):
                time = rng.choice(
                    [first_hour + lead * HOUR] * 30
                    + [first_hour + timedelta(microseconds=1), None]
                )
                for _ in range(rng.choice([1] * 8 + [0, 2])):
                    predicted = rng.choice([0, 1] * 9 + [2, -1, None])
                    rows.append(
                        (
                            run_id,
                            predictor,
                            cutoff,
                            time,
                            device,
                            predicted,
                            score_generators[predictor](),
                        )
                    )
    return rows + [
        (99, "tidy", first_hour, first_hour + lead * HOUR, "unheard_of", 0, 0.25)
        for lead in range(24)
    ]


def make_upload_lines() -> list[tuple]:
    valid_line = "2016-09-04 10:00:00,desk,1"
    files = [
        [
            HEADER,
            valid_line,
            valid_line,
            None,
            "",
            "2016-07-20T05:30:00,stuck,-7",
            "2016-03-27 02:30:00,desk,1",
            ",,",
            HEADER,
        ],
        [
            "device,device_activated,time",
            '"hall, ""east""\\wall",007,"2016-09-05 09:00:00"',
            '"","",""',
            " x ,,",
        ],
        [
            HEADER,
            valid_line + ",more",
            valid_line[:12],
            valid_line.replace("de", '"de'),
            valid_line.replace("de", 'de"'),
            '"' + "x" * 50_000,
        ],
        [
            HEADER,
            *(
                f"{time},desk,1"
                for time in (
                    "2016-02-30 00:00:00",
                    "2016-09-04 24:00:00",
                    "2016-09-04 10:00:60",
                )
            ),
        ],
        [
            HEADER,
            *(
                f"{time},desk,on"
                for time in (
                    "2016-9-4 10:00:00",
                    " 2016-09-04 10:00:00",
                    "2016-09-04",
                    "now",
                )
            ),
        ],
        [
            HEADER,
            *(
                valid_line[:-1] + value
                for value in (
                    "2147483648",
                    "-2147483648",
                    "+1",
                    "1.0",
                    " 1",
                    "-",
                    "١",
                    "1\n",
                )
            ),
        ],
        [
            HEADER,
            "1970-01-01 00:00:09,reset_clock,1",
            "2016-09-05 14:00:00,only_uploaded,",
            f',"{"y" * 50_000}",1',
        ],
        [HEADER],
        [HEADER.upper(), valid_line],
        ['"time",device,device_activated', valid_line],
        [valid_line, valid_line],
        [None],
    ]
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files, 1)
        for line_no, text in enumerate(lines, 1)
    ]
    return rows + [row for row in rows if row[0] == 1] + [(50, 2, valid_line)]


def make_requests(cutoffs: list[str | None]) -> list[tuple]:
    device_lists = [
        ["desk", "far", "desk", None, "unheard_of", "newcomer"],
        EDGE_CASE_DEVICE_NAMES,
        [],
        None,
    ]
    pairs = [
        (cutoff and at(cutoff), devices)
        for cutoff in cutoffs
        for devices in device_lists
    ]
    rows = [(request_id, *pair) for request_id, pair in enumerate(pairs)]
    return rows + rows[::3]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    cutoffs = [at("2016-08-07 23:59:59")] * 2 + [
        at("2016-08-08 14:00:00"),
        at("2016-08-09 09:30:00"),
    ]
    forecast_devices = [
        "desk",
        "far",
        "two\nlines",
        "line\rend",
        "#1",
        "a ",
        "\t",
        None,
        *EDGE_CASE_DEVICE_NAMES,
    ]
    early_cutoffs = [None, "2016-06-01", "2016-07-06 09:10"]
    rate_features = ["daily_activation_rate", "weekly_activation_rate"]
    return {
        "device_activations": make_edge_case_readings(),
        "activation_lines": make_upload_lines(),
        "rooms": ROOMS,
        "device_rooms": DEVICE_ROOMS,
        "submitted_forecasts": make_forecasts(cutoffs, forecast_devices),
        "forecast_requests": make_requests(
            [
                *early_cutoffs,
                "2016-08-09 10:00",
                "2016-08-22 10:20:30",
                "2016-08-31 20:00:01",
                "2018-12-02 14:30",
            ]
        ),
        "split_configs": [
            ("all", None, None, None, None, None),
            ("early", 0.2, 168, 1000, None, "train"),
            ("late", math.nan, 1001, None, None, None),
            ("first_week", 0.1, -5, 167, None, None),
            ("listed", 1.0, None, None, ["desk", "desk", None, "DESK", "🚪"], None),
            ("tiny_share", 1e-9, 5, 500, None, None),
            ("too_much", 1.5, None, None, [""], "predict"),
            ("nobody", 0.5, None, None, [], None),
            ("misspelled", 0.5, None, None, None, "Train"),
        ],
        "model_configs": [
            (
                "forest",
                "random_forest",
                ["device", "hour_of_day", *rate_features, *rate_features],
                "early",
                "late",
                (10, 6),
            ),
            (
                "tree",
                "decision_tree",
                ["hour_slot", "hour_of_week", *rate_features],
                "early",
                "late",
                (None, 5),
            ),
            ("boosted", "gradient_boosting", rate_features, "early", "nobody", (3, 3)),
            (
                "linear",
                "logistic_regression",
                [*rate_features, "yesterdays_all_device_activation_rate"],
                "early",
                "late",
                None,
            ),
            (
                "all_held_out",
                "logistic_regression",
                rate_features,
                "listed",
                "late",
                None,
            ),
            (
                "too_early",
                "logistic_regression",
                rate_features,
                "first_week",
                "late",
                None,
            ),
            ("no_rows", "random_forest", rate_features, "misspelled", "late", None),
            ("leaky", "decision_tree", ["is_active"], "early", "late", None),
            ("null_feature", "decision_tree", [None], "early", "late", None),
            ("no_features", "decision_tree", None, "early", "late", None),
            ("no_class", None, rate_features, "early", "late", None),
            ("lost_split", "decision_tree", rate_features, "Early", None, None),
        ],
    }


def make_dst_gap_tables() -> dict[str, list[tuple]]:
    """Generate tables covering a few hours around Berlin's DST gap at 02:00 on 27 March 2016."""
    times = ["01:10:00", "01:59:59", "02:00:00", "02:30:00", "03:05:00", "05:00:00"]
    return {
        **make_edge_case_tables(),
        "device_activations": [
            make_reading(f"2016-03-27 {time}", device)
            for time, device in zip(times, ["desk", "far"] * 3)
        ],
        "submitted_forecasts": make_forecasts(
            [at("2016-03-27 01:30:00")], ["desk", "far"]
        ),
        "forecast_requests": make_requests(
            ["2016-03-27 01:30", "2016-03-27 02:00", "2016-04-03 00:00"]
        ),
    }
