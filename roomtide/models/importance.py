"""Impurity-based and permutation feature importance for the random forest."""

from __future__ import annotations

import math

from pyspark.ml import Predictor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from roomtide.functions.clock import HOURS_PER_WEEK, HourRange
from roomtide.functions.draws import DEFAULT_SEED, random_long
from roomtide.models.classifier import (
    DEFAULT_FEATURES,
    OccupancyModel,
    TrainingSet,
    count_labels_by_group,
    filter_training_rows,
)
from roomtide.models.experiments import split_by_time
from roomtide.operators.activity import Activity
from roomtide.operators.features import KEY_COLUMNS, LABEL, build_checkpointed_features
from roomtide.operators.roc import merge_score_counts, roc_auc
from roomtide.session import create_small_dataframe
from roomtide.sources.workspace import materialize

QUANTILES = 1024
UNSHUFFLED = ""
# Approximate number of input rows that one task explodes into permutation trials, aggregates and sorts.
ROWS_PER_TASK = 50_000


def feature_importance(
    activity: Activity, classifier: Predictor | None = None, repeats: int = 3
) -> DataFrame:
    """Fit the forest with the last week held out and compute each feature's impurity and permutation importance.

    ``impurity_share`` is the feature's share of the total split gain, which favours high-cardinality features.
    ``brier_increase`` and ``auc_drop`` measure how much the holdout metrics degrade when the feature is permuted.
    ``place`` ranks by ``brier_increase``. With under three weeks of history, half the training rows are held out
    instead.
    """
    span = activity.span
    holdout_hours = min(HOURS_PER_WEEK, (span.hours - HOURS_PER_WEEK) // 2)
    df = filter_training_rows(
        build_checkpointed_features(activity, None, DEFAULT_FEATURES)
    )
    train_range = HourRange(
        span.first_hour + HOURS_PER_WEEK, span.last_hour - max(holdout_hours, 1)
    )
    train_df, holdout_df = split_by_time(df, train_range.last_hour - span.origin)
    model = TrainingSet.from_rows(
        train_df, device_totals=activity.device_totals(train_range)
    ).fit(classifier)
    # The filter on ``day`` is pushed down, so it applies before days are exploded into hours.
    holdout_df = holdout_df.filter(col("day") >= train_range.last_day)
    encoded_df = model.encoding.transform(holdout_df).select(
        *KEY_COLUMNS, LABEL, *model.encoding.inputs
    )
    metrics = _compute_permutation_metrics(model, materialize(encoded_df), repeats)

    base_brier, base_auc = metrics[UNSHUFFLED]
    results = []
    importances = model.classifier.featureImportances.toArray()
    for feature, input_col, importance in zip(
        model.encoding.features, model.encoding.inputs, importances
    ):
        brier, auc = metrics[input_col]
        results.append(
            (
                feature,
                float(importance),
                brier - base_brier,
                None if auc is None else base_auc - auc,
            )
        )
    ranked = sorted(results, key=lambda result: (-result[2], result[0]))
    return create_small_dataframe(
        df.sparkSession,
        [(rank, *result) for rank, result in enumerate(ranked, start=1)],
        "place int, feature string, impurity_share double, brier_increase double, auc_drop double",
    )


def _compute_permutation_metrics(
    model: OccupancyModel, rows: DataFrame, repeats: int
) -> dict[str, tuple[float, float | None]]:
    """Return the Brier score and ROC AUC with each feature permuted in turn, and for the unpermuted baseline.

    Permuting a column over many rows amounts to sampling each row's value from the column's distribution, which can be
    done in place from a list of its quantiles.

    Identical trials are scored once and weighted by their count.
    """
    inputs = model.encoding.inputs
    quantile_levels = f"array({', '.join(f'{(step + 0.5) / QUANTILES}D' for step in range(QUANTILES))})"
    percentile_exprs = (f"percentile({name}, {quantile_levels})" for name in inputs)
    quantiles = rows.selectExpr(*percentile_exprs).first()

    trials = (
        _partition_by_block(rows)
        .withColumn("shuffled", explode(lit([UNSHUFFLED, *inputs])))
        .withColumn("repeat", explode(sequence(lit(1), lit(repeats))))
        .withColumn(
            "draw",
            pmod(random_long(DEFAULT_SEED, "repeat", *KEY_COLUMNS), QUANTILES).cast(
                "int"
            ),
        )
    )
    sampled_values = {
        name: expr(f"array({', '.join(f'{value!r}D' for value in values)})[draw]")
        for name, values in zip(inputs, quantiles)
    }
    trials = trials.withColumns(
        {
            name: when(col("shuffled") == name, sampled_values[name]).otherwise(
                col(name)
            )
            for name in inputs
        }
    )
    label_counts = count_labels_by_group(trials, ["block", "shuffled", *inputs])
    score_counts = materialize(
        merge_score_counts(
            model.score_inputs(label_counts, in_bulk=True), ["shuffled"], "probability"
        )
    )

    score = col("score")
    positives = col("positives")
    negatives = col("negatives")
    brier = F.sum(
        positives * F.pow(1 - score, 2) + negatives * F.pow(score, 2)
    ) / F.sum(positives + negatives)
    metrics = (
        score_counts.groupBy("shuffled")
        .agg(brier.alias("brier"))
        .join(roc_auc(score_counts, ["shuffled"]), "shuffled")
    )
    return {row.shuffled: (row.brier, row.auc) for row in metrics.collect()}


def _partition_by_block(rows: DataFrame) -> DataFrame:
    """Repartition by ``block``: the hour slot, further bucketed by device encoding if an hour has many rows.

    This co-locates rows that can yield identical trials before they are exploded, so the trials need no shuffle.
    """
    num_rows, num_hours = rows.agg(count("*"), count_distinct("hour_slot")).first()
    min_partitions = max(math.ceil(num_rows / ROWS_PER_TASK), 1)
    blocks_per_hour = math.ceil(min_partitions / max(num_hours, 1))
    block = col("hour_slot") * blocks_per_hour + pmod(
        F.hash("device_input"), blocks_per_hour
    )
    num_partitions = max(
        min_partitions, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.withColumn("block", block.cast("int")).repartitionById(
        num_partitions, "block"
    )
