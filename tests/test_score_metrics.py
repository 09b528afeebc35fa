"""Check ROC curves, calibration and confidence intervals against hand-computed and brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, desc, lit

from roomtide.operators import isotonic, roc
from roomtide.operators.ranking import with_running_totals
from roomtide.plans.shared_sql import FORECAST_ACTUALS_CTE
from roomtide.session import create_small_dataframe
from tests.support import (
    QUERIES,
    assert_same_rows,
    auc,
    frame,
    collect_sorted_rows,
    settings,
    run_sql_to_pandas,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def load_evaluation_rows(data_dir, cte_name):
    return run_sql_to_pandas(
        data_dir, f"WITH {FORECAST_ACTUALS_CTE} SELECT * FROM {cte_name}"
    )


@pytest.fixture(scope="module")
def noisy_scores():
    """Return scores for three predictors: uniform, compressed into a narrow range, and tied on a third of the rows."""
    rng = np.random.default_rng(3)
    base_score = rng.random(6000)
    actual = (rng.random(6000) < base_score**2).astype("int32")
    scores = {
        "fine": base_score,
        "crowded": 0.5 + base_score * 1e-9,
        "tied": np.where(abs(base_score - 0.5) < 0.17, 0.5, base_score),
    }
    return pd.DataFrame({**scores, "actual": actual}).melt(
        "actual", var_name="predictor", value_name="score"
    )


def test_roc_with_tied_scores(spark):
    df = create_small_dataframe(
        spark,
        [(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 1), (0.1, 0)],
        "score double, actual int",
    )
    points = (
        roc.roc_curve(roc.count_labels_by_score(df, []))
        .orderBy("point_no")
        .select("fpr", "tpr")
        .collect()
    )
    assert points == [(0, 0), (0, 1 / 3), (1 / 2, 2 / 3), (1 / 2, 1), (1, 1)]
    assert roc.roc_auc(roc.count_labels_by_score(df, [])).first().auc == 0.75
    assert (
        roc.roc_auc(roc.count_labels_by_score(df.where("actual = 1"), [])).first().auc
        is None
    )


def test_auc_across_range_partitions_matches_mllib(spark, noisy_scores):
    df = spark.createDataFrame(noisy_scores)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="actual", numBins=0
    )
    with settings(spark, NO_COALESCE_CONF):
        assert roc.roc_auc(
            roc.count_labels_by_score(df, [])
        ).first().auc == pytest.approx(evaluator.evaluate(df))


def test_running_totals_continue_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', concat('group_', id % 50)) AS key"
    )
    with settings(spark, NO_COALESCE_CONF):
        result = frame(
            with_running_totals(df, ["key"], [desc("id")], {"sum": col("id")})
        ).sort_values("id")[::-1]
    assert (result["sum"] == result.groupby("key").id.cumsum()).all()
    assert (result.sum_total == result.groupby("key").id.transform("sum")).all()


def test_small_group_running_totals_match_range_partitioned_totals(spark):
    df = spark.range(3000).selectExpr("id", "id % 50 AS key")
    args = df, ["key"], [desc("id")], {"sum": col("id"), "count": lit(1)}
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            with_running_totals(*args, small_groups=True), with_running_totals(*args)
        )


def assert_close_to_true_curves(result, scored):
    scored = scored[scored.groupby("predictor").actual.transform("nunique") == 2]
    assert len(result) == 101 * scored.predictor.nunique()
    for predictor, group in scored.groupby("predictor"):
        curve = result[result.predictor == predictor].sort_values("fpr_percent")
        cum_counts = group.groupby("score").actual.agg(["sum", "count"])[::-1].cumsum()
        tpr, fpr = (
            np.append(0, count / count.iloc[-1])
            for count in (cum_counts["sum"], cum_counts["count"] - cum_counts["sum"])
        )
        min_tpr, max_tpr = (
            np.interp(curve.fpr_percent / 100 + shift, fpr, tpr)
            for shift in (-0.003, 0.003)
        )
        assert ((min_tpr - 1e-9 <= curve.tpr) & (curve.tpr <= max_tpr + 1e-9)).all()
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        assert curve.auc.nunique() == 1 and curve.auc.iloc[0] == pytest.approx(
            auc(group.score, group.actual), abs=0.0012
        )


def test_binned_roc_curve_handles_narrow_range_and_tied_scores(spark, noisy_scores):
    result = frame(
        roc.binned_roc_curve(spark.createDataFrame(noisy_scores), "predictor")
    )
    assert_close_to_true_curves(result, noisy_scores)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_roc_curves_of_submitted_forecasts_are_within_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    assert_close_to_true_curves(
        frame(QUERIES["approx_roc_curve"](spark, data_dir)),
        load_evaluation_rows(data_dir, "scored"),
    )


def assert_isotonic_fit(result, scored):
    """Check against the isotonic max-min formula: fit[i] = max over start <= i of min over end >= i of mean(start..end)."""
    assert len(result) == len(scored.groupby(["predictor", "score"]))
    for predictor, group in scored.groupby("predictor"):
        fit = result[result.predictor == predictor].sort_values("score")
        counts = group.groupby("score").actual.agg(["count", "sum"])
        assert (
            fit[["score", "forecasts", "positives"]].to_numpy().tolist()
            == counts.reset_index().to_numpy().tolist()
        )
        cum_counts, cum_positives = (
            np.append(0, counts[name].cumsum()) for name in ("count", "sum")
        )
        expected = np.zeros(len(counts))
        for start in range(len(counts)):
            means = (cum_positives[start + 1 :] - cum_positives[start]) / (
                cum_counts[start + 1 :] - cum_counts[start]
            )
            expected[start:] = np.maximum(
                expected[start:], np.minimum.accumulate(means[::-1])[::-1]
            )
        assert fit.calibrated.to_numpy() == pytest.approx(expected, abs=1e-12)


def test_isotonic_fit_merged_across_blocks_is_exact(spark, noisy_scores):
    counts_df = roc.count_labels_by_score(
        spark.createDataFrame(noisy_scores), ["predictor"]
    )
    assert_isotonic_fit(
        frame(isotonic.fit_isotonic_regression(counts_df, "predictor", block_size=50)),
        noisy_scores,
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_calibration_of_submitted_forecasts_matches_isotonic_fit(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    assert_isotonic_fit(
        frame(QUERIES["calibrate_scores"](spark, data_dir)),
        load_evaluation_rows(data_dir, "scored"),
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_accuracy_intervals_match_device_level_bootstrap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    intervals_df = QUERIES["accuracy_intervals"](spark, data_dir)
    assert collect_sorted_rows(intervals_df) == collect_sorted_rows(
        QUERIES["accuracy_intervals"](spark, data_dir)
    )
    result = frame(intervals_df).set_index("predictor")
    predictions = load_evaluation_rows(data_dir, "predictions")
    assert set(result.index) == set(predictions.predictor)
    for predictor, group in predictions.groupby("predictor"):
        device_counts = (
            (group.predicted == group.actual)
            .groupby(group.device)
            .agg(["sum", "count"])
            .to_numpy()
        )
        interval = result.loc[predictor]
        assert (interval.devices, interval.accuracy) == (
            len(device_counts),
            device_counts[:, 0].sum() / len(group),
        )
        assert interval.low <= interval.high
        if len(device_counts) >= 30:
            bootstrap_totals = (
                np.random.default_rng(0)
                .choice(device_counts, (20_000, len(device_counts)))
                .sum(axis=1)
            )
            bounds = np.percentile(
                bootstrap_totals[:, 0] / bootstrap_totals[:, 1], [0.5, 6, 94, 99.5]
            )
            assert (
                bounds[0] <= interval.low <= bounds[1]
                and bounds[2] <= interval.high <= bounds[3]
            )
