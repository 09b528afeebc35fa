"""Tests that bulk scoring returns the same probabilities as MLlib with less computation."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from roomtide.models import importance
from roomtide.models.classifier import (
    DEFAULT_FEATURES,
    OccupancyModel,
    TrainingSet,
    make_classifier,
    filter_training_rows,
)
from roomtide.operators.features import modelling_table
from roomtide.sources.workspace import materialize
from tests.samples import CUTOFF, make_edge_case_readings
from tests.support import auc, frame, readings, collect_sorted_rows, squared_error


@pytest.fixture(scope="module")
def fitted(spark):
    train_df = materialize(
        filter_training_rows(
            modelling_table(
                readings(spark, make_edge_case_readings()), CUTOFF, DEFAULT_FEATURES
            )
        )
    )
    model = TrainingSet.from_rows(train_df).fit(make_classifier(n_estimators=7))
    return model, materialize(model.encoding.transform(train_df))


def test_random_forest_bulk_scoring_matches_row_by_row_scoring(fitted):
    model, encoded_df = fitted
    assert collect_sorted_rows(
        model.score_inputs(encoded_df, in_bulk=True)
    ) == collect_sorted_rows(model.score_inputs(encoded_df))


def test_duplicate_permuted_rows_are_scored_once_and_weighted_by_count(fitted):
    model, encoded_df = fitted
    with patch.object(
        OccupancyModel,
        "score_inputs",
        autospec=True,
        side_effect=OccupancyModel.score_inputs,
    ) as score_spy:
        metrics = importance._compute_permutation_metrics(model, encoded_df, repeats=3)
    scored = frame(score_spy.call_args.args[1])
    baseline = frame(model.score_inputs(encoded_df))
    assert not scored.duplicated(["shuffled", "block", *model.encoding.inputs]).any()
    assert (
        len(scored)
        < (scored.positives + scored.negatives).sum()
        == 7 * 3 * len(baseline)
    )
    expected = squared_error(baseline.probability, baseline.is_active), auc(
        baseline.probability, baseline.is_active
    )
    assert metrics[importance.UNSHUFFLED] == pytest.approx(expected)


def test_skewed_hour_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(importance, "ROWS_PER_TASK", 500)
    skewed_df = spark.range(10_000).selectExpr(
        "200L AS hour_slot", "id / 10000 AS device_input"
    )
    partition_sizes = frame(
        importance._partition_by_block(skewed_df).groupBy(spark_partition_id()).count()
    )["count"]
    assert partition_sizes.sum() == 10_000 and partition_sizes.max() < 750
