"""Tests for the physical plan properties that determine whether a job scales."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    md5,
    spark_partition_id,
    xxhash64,
)

from roomtide.functions import clock
from roomtide.jobs.serving import export_runs, upsert_latest_forecasts
from roomtide.models import forecaster
from roomtide.models.classifier import TrainingSet, make_classifier
from roomtide.operators import panel, partitioning, scoring, uploads
from roomtide.operators.activity import build_day_masks, filter_valid_readings
from roomtide.operators.features import FLEET_RATES, HISTORY_FEATURES, modelling_table
from roomtide.operators.ranking import with_row_number
from roomtide.sources.tables import load_readings, load_table
from roomtide.sources.workspace import materialize
from tests.samples import CUTOFF, HEADER
from tests.support import QUERIES, assert_same_rows, settings

# Lower the broadcast and AQE thresholds so Spark plans a few thousand rows as it would terabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def capture_materialized_plans(spark, job, capsys):
    """Return the physical plan of each non-empty DataFrame that ``job`` checkpoints or writes."""
    dataframe_cls = type(spark.range(0))

    def with_explain(method):
        def wrapper(df):
            if not df.isEmpty():
                df.explain()
            return method(df)

        return wrapper

    with patch.multiple(
        dataframe_cls,
        checkpoint=with_explain(dataframe_cls.checkpoint),
        write=property(with_explain(dataframe_cls.write.fget)),
    ):
        job()
    return capsys.readouterr().out.split("== Physical Plan ==")[1:]


def test_day_masks_use_column_pruning_pushdown_and_partial_aggregation(
    spark, small_dir, capsys
):
    plan = get_final_plan(
        build_day_masks(filter_valid_readings(load_readings(spark, small_dir), CUTOFF)),
        capsys,
    )
    assert "ReadSchema: struct<time:timestamp_ntz,device:string>" in plan
    assert "LessThanOrEqual(time," in plan
    assert "partial_bit_or" in plan


def test_device_features_share_one_shuffle_of_daily_rows(spark, small_dir, capsys):
    features = [name for name in HISTORY_FEATURES if name not in FLEET_RATES]
    plan = get_final_plan(
        modelling_table(load_readings(spark, small_dir), CUTOFF, features), capsys
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert re.findall(r" (Generate|Sort|Window|Exchange) ", plan)[0] == "Generate"


def test_hourly_panel_is_built_without_a_join(spark, small_dir, capsys):
    plan = get_final_plan(panel.hourly_panel(load_readings(spark, small_dir)), capsys)
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_training_and_scoring_reuse_calendar_and_derive_device_totals_from_masks(
    spark, small_dir, capsys
):
    with patch.object(
        TrainingSet, "from_rows", wraps=TrainingSet.from_rows
    ) as from_rows_spy:
        forecast_df = forecaster.forecast(
            load_readings(spark, small_dir), CUTOFF, make_classifier("decision_tree")
        )
    train_df = from_rows_spy.call_args.args[0]
    totals_df = from_rows_spy.call_args.kwargs["device_totals"]
    expected_df = train_df.groupBy("device").agg(
        F.sum("is_active").alias("active"), count("*").cast("int").alias("hours")
    )
    assert "Window" not in get_final_plan(forecast_df, capsys) + get_final_plan(
        expected_df, capsys
    )
    assert_same_rows(totals_df, expected_df)


def test_time_bounds_shuffle_one_row_per_task(spark, small_dir, capsys):
    plan = get_final_plan(QUERIES["time_bounds"](spark, small_dir), capsys)
    assert re.findall(r"Exchange (\w+)", plan) == ["SinglePartition"]


@pytest.mark.parametrize("name", ["slot_range", "forecast_horizon"])
def test_hour_range_queries_do_not_build_the_panel(spark, small_dir, capsys, name):
    plan = get_final_plan(QUERIES[name](spark, small_dir), capsys)
    assert "Window" not in plan and plan.count("Generate") <= 1


def test_approx_roc_curve_broadcasts_quantiles(spark, small_dir, capsys):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(QUERIES["approx_roc_curve"](spark, small_dir), capsys)
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}


def test_large_run_export_is_sorted_across_multiple_partitions(spark, tmp_path):
    forecasts_df = spark.range(0, 30_000, 1, 8).select(
        lit(1).cast("long").alias("run_id"),
        clock.timestamp_ntz_lit("2016-08-08 10:00").alias("time"),
        md5(col("id").cast("string")).alias("device"),
        lit(1).alias("activation_predicted"),
    )
    with settings(
        spark,
        {
            **LARGE_DATA_CONF,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    ):
        lines_df = export_runs(forecasts_df, str(tmp_path))
    assert (
        lines_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 10_000
    )
    _, *data_lines = (tmp_path / "run_id_1.csv").read_text().splitlines()
    assert len(data_lines) == 30_000 and data_lines == sorted(data_lines)


def test_small_runs_are_exported_with_one_shuffle(spark, small_dir, capsys):
    lines_plan, write_plan = capture_materialized_plans(
        spark, lambda: QUERIES["export_forecast_csv"](spark, small_dir), capsys
    )
    assert re.findall(r" (Sort|Exchange|\w+Aggregate|\w+Join)\b", lines_plan) == [
        "Sort",
        "Exchange",
    ]
    assert "Exchange" not in write_plan.split("Scan ExistingRDD")[0]


def test_skewed_key_requires_high_row_count_and_large_share(spark):
    df = spark.range(10_000).selectExpr("if(id < 2000, -1, id % 400) AS run_id")
    assert partitioning.find_skewed_keys(df, "run_id", harmless_rows=1) == [-1]
    assert partitioning.find_skewed_keys(df, "run_id", harmless_rows=2_000) == []
    assert partitioning.find_skewed_keys(df.limit(0), "run_id", harmless_rows=1) == []


def test_row_numbering_stays_distributed_when_aqe_broadcasts_offsets(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id % 50 AS run_id", "md5(string(id)) AS device"
    )
    runtime_broadcast_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.autoBroadcastJoinThreshold": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "150k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, runtime_broadcast_conf):
        numbered_df = materialize(with_row_number(df, ["run_id"], ["device"], "row_no"))
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 10_000
    )
    assert (
        numbered_df.filter("row_no BETWEEN 1 AND 600")
        .select("run_id", "row_no")
        .distinct()
        .count()
        == 30_000
    )


def test_batch_of_runs_is_upserted_with_one_shuffle(spark, small_dir, tmp_path, capsys):
    runs_df = load_table(spark, small_dir, "submitted_forecasts")
    for _ in range(2):
        merge_plan, write_plan = capture_materialized_plans(
            spark, lambda: upsert_latest_forecasts(runs_df, str(tmp_path)), capsys
        )
        assert re.findall(r"Exchange|partial_max", merge_plan) == [
            "Exchange",
            "partial_max",
        ]
        assert "Exchange" not in write_plan and "Aggregate" not in write_plan


def test_sessionization_and_sweep_line_share_one_shuffle_without_broadcast(
    spark, small_dir, capsys
):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(
            QUERIES["peak_concurrent_rooms"](spark, small_dir), capsys
        )
    post_join_plan = plan.split("Join")[0]
    shuffle_keys = [
        re.findall(r"(\w+)#", exchange)
        for exchange in re.findall(r"Exchange (.*)", post_join_plan)
    ]
    assert shuffle_keys == [["building_id", "day"], ["hour", "building_id"]]
    assert post_join_plan.count(" Sort ") == 3 and "Broadcast" not in plan


def test_top_n_limit_is_applied_before_the_shuffle(spark, small_dir, capsys):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(QUERIES["hardest_devices"](spark, small_dir), capsys),
    )


def test_actuals_join_splits_skewed_device_partition(spark, small_dir, capsys):
    forecasts_df = spark.range(0, 30_000, 1, 8).select(
        expr("concat('device_', if(id % 3 = 0, 0, id))").alias("device"),
        clock.timestamp_ntz_lit("2016-08-08 10:00").alias("time"),
        xxhash64("id").alias("run_id"),
    )
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(
            scoring.with_actuals(forecasts_df, load_readings(spark, small_dir)), capsys
        )


def test_header_join_splits_skewed_file_partition(spark, capsys):
    lines_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS file_id",
        "id + 1 AS line_no",
        f"if(id = 0, '{HEADER}', md5(string(id))) AS line_text",
    )
    with settings(
        spark,
        {**LARGE_DATA_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assert "skew=true" in get_final_plan(
            uploads.parse_lines(
                lines_df, materialize(uploads.extract_file_headers(lines_df))
            ),
            capsys,
        )


def test_fleet_rates_fall_back_to_shuffle_join_above_broadcast_limit(
    spark, small_dir, capsys, monkeypatch
):
    def build_features():
        return modelling_table(load_readings(spark, small_dir), CUTOFF, FLEET_RATES)

    with settings(spark, LARGE_DATA_CONF):
        broadcast_df = build_features()
        assert "BroadcastHashJoin" in get_final_plan(broadcast_df, capsys)
        monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 10)
        shuffled_df = build_features()
        assert "Broadcast" not in get_final_plan(shuffled_df, capsys)
        assert_same_rows(shuffled_df, broadcast_df)
