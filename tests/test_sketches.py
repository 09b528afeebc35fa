"""Check that sketch estimates stay within their stated error bounds of the exact results."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from roomtide.functions import clock
from roomtide.jobs import reports
from roomtide.operators import sketches
from roomtide.plans.shared_sql import VALID_READINGS_CTE
from roomtide.sources.versioned import read_published
from tests.support import QUERIES, frame, collect_sorted_rows, run_sql_to_pandas


@pytest.fixture(params=["medium_dir", "awkward_dir", "short_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, values, percentiles, rank_error):
    for percentile in percentiles:
        estimate = estimates[f"p{percentile}"]
        assert estimate in set(values)
        assert (values < estimate).mean() <= percentile / 100 + rank_error
        assert (values <= estimate).mean() >= percentile / 100 - rank_error


def test_gap_quantiles(spark, data_dir):
    reading_times = run_sql_to_pandas(
        data_dir,
        f"WITH {VALID_READINGS_CTE} SELECT DISTINCT device, time FROM kept ORDER BY time",
    )
    reading_times["gap"] = (
        reading_times.groupby("device").time.diff().dt.total_seconds().round(6)
    )
    gaps = reading_times[reading_times.gap <= 3600].groupby("device").gap
    result = frame(QUERIES["approx_gap_quantiles"](spark, data_dir)).set_index("device")
    assert result.gaps.to_dict() == gaps.size().to_dict()
    for device, values in gaps:
        assert_quantiles(result.loc[device], values, (50, 90, 99), 0.001)


def test_delivery_delays(spark, data_dir):
    delay_expr = "(epoch_us(received_at) - epoch_us(time)) / 1e6 AS delay"
    delays = (
        run_sql_to_pandas(
            data_dir, f"SELECT time::DATE AS date, {delay_expr} FROM device_activations"
        )
        .groupby("date")
        .delay
    )
    result = frame(QUERIES["approx_delivery_delays"](spark, data_dir)).set_index(
        "reading_date"
    )
    assert (result.readings.to_dict(), result.max_delay.to_dict()) == (
        delays.size().to_dict(),
        delays.max().to_dict(),
    )
    for date, values in delays:
        assert_quantiles(result.loc[date], values, (50, 95, 99), 0.0005)


def test_active_devices(spark, data_dir):
    valid_readings = run_sql_to_pandas(
        data_dir,
        f"WITH {VALID_READINGS_CTE} SELECT device, time::DATE AS date, hour(time) AS hour FROM kept",
    )
    result = frame(QUERIES["approx_active_devices"](spark, data_dir)).set_index(
        "reading_date"
    )
    assert result.readings.to_dict() == valid_readings.groupby("date").size().to_dict()
    for date, day_readings in valid_readings.groupby("date"):
        week_readings = valid_readings[
            valid_readings.date.between(date - timedelta(days=6), date)
        ]
        exact_counts = [
            day_readings.device.nunique(),
            week_readings.device.nunique(),
            len(day_readings.drop_duplicates()),
        ]
        assert result.loc[date].tolist()[1:] == pytest.approx(exact_counts, rel=0.03)


def test_stored_sketches_of_large_fleet_support_date_ranges_and_ignore_duplicates(
    spark, tmp_path
):
    # Ten days with 20,000 devices each, half of which were also active the previous day.
    day = clock.floor_div("id", 20_000)
    readings_df = spark.range(0, 200_000, 1, 1).select(
        clock.hour_start(day * 24 + 9).alias("time"),
        (col("id") - day * 10_000).cast("string").alias("device"),
    )
    estimates = collect_sorted_rows(
        reports.active_devices(readings_df, f"{tmp_path}/summaries").drop("readings")
    )
    duplicated_df = readings_df.union(readings_df.sample(0.3, seed=1)).repartition(5)
    assert (
        collect_sorted_rows(
            sketches.active_devices(sketches.daily_summaries(duplicated_df)).drop(
                "readings"
            )
        )
        == estimates
    )

    summaries_df = read_published(spark, f"{tmp_path}/summaries")
    three_day_estimate = sketches.estimate_activity_between(
        summaries_df, "1970-01-03", "1970-01-05"
    ).first()
    assert tuple(three_day_estimate) == pytest.approx(
        (60_000, 40_000, 60_000), rel=0.03
    )
