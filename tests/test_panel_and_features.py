"""Test the hourly panel and history features against hand-computed values and invariants."""

import pytest
from pyspark.sql import functions as F

from roomtide.functions.clock import HourRange, to_exact_epoch_hour
from roomtide.operators import panel, profile
from roomtide.operators.features import (
    HISTORY_FEATURES,
    KEY_COLUMNS,
    SEASONAL_RATES,
    modelling_table,
)
from tests.samples import CUTOFF, make_edge_case_readings, make_weekly_readings
from tests.support import (
    QUERIES,
    assert_same_rows,
    frame,
    readings,
    collect_sorted_rows,
    run_sql,
    shuffle_readings,
    get_reference_sql,
)

FOUR_READINGS = [
    ("2016-07-01 10:50:00", "device_1", 1),
    ("2016-07-01 10:55:00", "device_1", 1),
    ("2016-07-01 12:00:00", "device_2", 0),
    ("2016-07-02 10:10:00", "device_1", None),
]


@pytest.mark.parametrize(
    "extent, slots, active",
    [
        ("observed", range(10, 35), 3),
        ("whole_days", range(10, 34), 2),
        ("from_midnight", range(24), 2),
        (
            HourRange(
                to_exact_epoch_hour("2016-07-02 09:00"),
                to_exact_epoch_hour("2016-07-02 11:00"),
            ),
            range(33, 36),
            1,
        ),
    ],
)
def test_panel_has_one_row_per_device_and_hour_in_extent(spark, extent, slots, active):
    result = frame(panel.hourly_panel(readings(spark, FOUR_READINGS), extent=extent))
    assert sorted(zip(result.device, result.hour_slot)) == [
        (f"device_{k}", slot) for k in (1, 2) for slot in slots
    ]
    assert result.is_active.sum() == active


def test_any_reading_marks_hour_as_active(spark):
    active_hours = panel.hourly_panel(readings(spark, FOUR_READINGS)).filter(
        "is_active = 1"
    )
    assert collect_sorted_rows(
        active_hours.select(*KEY_COLUMNS, "total_activations")
    ) == [
        ("device_1", 10, 2),
        ("device_1", 34, 0),
        ("device_2", 12, 0),
    ]


def test_hours_before_origin_have_negative_slots(spark):
    first_row = (
        panel.hourly_panel(readings(spark, FOUR_READINGS), origin="2016-07-02")
        .orderBy("hour_slot")
        .first()
    )
    assert first_row[1:8] == (-14, 10, 154, -1, -1, 6, 22)


def test_weekly_schedule_features_match_expected_values(spark):
    features = frame(
        modelling_table(readings(spark, make_weekly_readings()), CUTOFF)
    ).set_index(list(KEY_COLUMNS))
    horizon = features[features.type == "predict"]
    assert (len(features) - len(horizon), len(horizon)) == (10_297, 168)
    assert horizon.weekly_activation_rate.value_counts().to_dict() == {
        0.0: 140,
        1.0: 28,
    }
    # The history ends at 15:00, so the one-day lag is null for the last eight hours of the horizon.
    assert horizon.is_active_yesterday.isna().sum() == 56
    morning_row = features.loc[("device_1", 1497)]
    assert morning_row.daily_activation_rate == 44 / 62
    assert morning_row.last_weeks_device_activation_rate == pytest.approx(
        (4 / 24 + 1 / 16) / 7
    )


def test_only_seasonal_rates_are_non_null_after_multi_year_gap(spark):
    features = modelling_table(
        readings(spark, make_weekly_readings()), "2018-12-02 14:30:00"
    )
    non_null_counts = frame(features.filter("type = 'predict'"))[
        list(HISTORY_FEATURES)
    ].count()
    assert non_null_counts.to_dict() == {
        name: 168 * (name in SEASONAL_RATES) for name in HISTORY_FEATURES
    }


def test_reading_at_hour_aligned_cutoff_includes_device_without_positive_label(spark):
    rows = frame(
        modelling_table(
            readings(spark, [*FOUR_READINGS, ("2016-07-03", "late")]),
            "2016-07-03 00:00:00",
        )
    )
    assert not rows.duplicated(list(KEY_COLUMNS)).any()
    assert rows[rows.type == "predict"].device.value_counts().to_dict() == {
        "device_1": 24,
        "device_2": 24,
        "late": 24,
    }
    assert rows[rows.device == "late"].is_active.sum() == 0


def test_features_do_not_leak_current_or_future_labels(spark):
    before = modelling_table(readings(spark, make_weekly_readings()), CUTOFF)
    after = modelling_table(
        readings(spark, [*make_weekly_readings(), ("2016-08-01 20:30", "device_3")]),
        CUTOFF,
    )
    changed = after.select(*KEY_COLUMNS, *HISTORY_FEATURES).exceptAll(
        before.select(*KEY_COLUMNS, *HISTORY_FEATURES)
    )
    assert changed.agg(F.min("hour_slot")).first()[0] == 32 * 24


def test_features_are_identical_regardless_of_row_order_and_partitioning(spark):
    rows = make_edge_case_readings()
    expected = collect_sorted_rows(modelling_table(readings(spark, rows), CUTOFF))
    assert (
        collect_sorted_rows(modelling_table(shuffle_readings(spark, rows), CUTOFF))
        == expected
    )


@pytest.mark.parametrize(
    "name, source, count",
    [
        ("sample_modelling_rows", "modelling_table", 10),
        ("sample_rows", "hourly_panel", 5),
    ],
)
def test_samples_are_distinct_rows_from_source_table(
    spark, awkward_dir, name, source, count
):
    sample_df = QUERIES[name](spark, awkward_dir)
    rows = collect_sorted_rows(sample_df)
    assert sorted(row[0] for row in rows) == list(range(1, count + 1))
    population = set(
        collect_sorted_rows(
            run_sql(awkward_dir, get_reference_sql(source)).select(
                sample_df.columns[1:]
            )
        )
    )
    assert len({row[1:] for row in rows} & population) == count


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000)
    assert_same_rows(
        profile.sample(df, ["id"]), profile.sample(df.repartition(5), ["id"])
    )
    assert collect_sorted_rows(profile.sample(df, ["id"])) != collect_sorted_rows(
        profile.sample(df, ["id"], seed=1)
    )
    assert profile.sample(spark.range(3), ["id"]).count() == 3
