"""ROC curves and AUC that scale to any number of groups and distinct scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from roomtide.functions.clock import ColumnLike, as_column
from roomtide.functions.confusion import accuracy
from roomtide.operators.partitioning import broadcast_if_small
from roomtide.operators.ranking import with_running_totals
from roomtide.sources.workspace import materialize

# The binned ROC curve uses 2 ** BINARY_SEARCH_STEPS - 1 score quantiles as bin boundaries.
BINARY_SEARCH_STEPS = 9


def count_labels_by_score(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    label: str = "actual",
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``, which is all a ROC curve needs."""
    return merge_score_counts(
        df.withColumns({"positives": col(label), "negatives": 1 - col(label)}),
        group_cols,
        score,
    )


def merge_score_counts(
    counts: DataFrame, group_cols: Sequence[str], score: ColumnLike
) -> DataFrame:
    """Like :func:`count_labels_by_score`, but sum existing ``positives`` and ``negatives`` columns."""
    totals = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    return counts.groupBy(*group_cols, as_column(score).alias("score")).agg(*totals)


def _cumulative_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    increments = {
        "point_no": lit(1),
        "true_pos": col("positives"),
        "false_pos": col("negatives"),
    }
    return with_running_totals(counts, group_cols, [desc("score")], increments)


def _auc_expr() -> Column:
    """Compute AUC as the fraction of positive-negative pairs that are ranked correctly, counting ties as half."""
    concordant_pairs = F.sum(
        col("negatives") * (col("true_pos") - col("positives") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def roc_curve(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the origin, with a null threshold, followed by one ROC point per distinct score in descending order."""
    return _curve_from_points(_cumulative_counts(counts, group_cols), group_cols)


def roc_curve_and_auc(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Compute both :func:`roc_curve` and :func:`roc_auc` with a single sort."""
    points = _cumulative_counts(counts, group_cols)
    return _curve_from_points(points, group_cols), _auc_from_points(points, group_cols)


def _curve_from_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Emit the first point twice, scaling the first copy by 0 to produce the origin.
    scaled = points.withColumn(
        "scale", explode(sequence((col("point_no") > 1).cast("int"), lit(1)))
    )
    true_pos = col("true_pos") * col("scale")
    false_pos = col("false_pos") * col("scale")
    return scaled.select(
        *group_cols,
        (col("point_no") * col("scale")).alias("point_no"),
        when(col("scale") == 1, col("score")).alias("threshold"),
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        try_divide(true_pos, "true_pos_total").alias("tpr"),
        try_divide(false_pos, "false_pos_total").alias("fpr"),
    )


def roc_auc(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``positives``, ``negatives`` and the exact ``auc`` per group; AUC is null unless both classes occur."""
    return _auc_from_points(_cumulative_counts(counts, group_cols), group_cols)


def _auc_from_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return points.groupBy(*group_cols).agg(
        coalesce(F.sum("positives"), lit(0)).alias("positives"),
        coalesce(F.sum("negatives"), lit(0)).alias("negatives"),
        _auc_expr().alias("auc"),
    )


def find_best_thresholds(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find each group's most accurate decision threshold (the highest on ties), and report the accuracy at 0.5."""
    true_neg = col("false_pos_total") - col("false_pos")
    candidate = struct(
        (col("true_pos") + true_neg).alias("correct"),
        col("score").alias("threshold"),
        "true_pos",
        "false_pos",
        true_neg.alias("true_neg"),
        (col("true_pos_total") - col("true_pos")).alias("false_neg"),
    )
    correct_at_half = when(col("score") >= 0.5, col("positives")).otherwise(
        col("negatives")
    )
    accuracy_at_half = F.sum(correct_at_half) / F.sum(
        col("positives") + col("negatives")
    )
    best = (
        _cumulative_counts(counts, group_cols)
        .groupBy(*group_cols)
        .agg(F.max(candidate).alias("best"), accuracy_at_half.alias("at_half"))
    )
    return (
        best.select(*group_cols, "best.*", "at_half")
        .withColumns({"accuracy": accuracy(), "accuracy_at_half": col("at_half")})
        .drop("correct", "at_half")
    )


def binned_roc_curve(df: DataFrame, group_col: str) -> DataFrame:
    """Approximate the TPR at each whole percent of FPR, and the AUC, without sorting the scores.

    ``df`` needs ``score`` and ``actual`` columns. Scores are binned at quantiles of the negatives, and a score equal to
    a quantile gets its own bin. A bin with multiple scores therefore holds at most about 0.2% of the negatives, which
    bounds the curve error by that amount and the AUC error by half of it.
    """
    bins = count_labels_by_score(
        _with_quantile_bin(
            materialize(df.select(group_col, "score", "actual")), group_col
        ),
        [group_col],
        "bin",
    )
    group_window = Window.partitionBy(group_col)
    cumulative_window = group_window.orderBy(desc("score"))
    segments = bins.withColumns(
        {
            "true_pos": F.sum("positives").over(cumulative_window),
            "false_pos": F.sum("negatives").over(cumulative_window),
            "all_positives": F.sum("positives").over(group_window),
            "all_negatives": F.sum("negatives").over(group_window),
        }
    ).filter((col("all_positives") > 0) & (col("all_negatives") > 0))

    # Interpolate the TPR by summing the portion of each segment that lies to the left of the target FPR.
    target_false_pos = col("fpr_percent") * col("all_negatives") / 100
    segment_start = col("false_pos") - col("negatives")
    segment_fraction = (
        when(target_false_pos >= col("false_pos"), 1.0)
        .when(
            target_false_pos > segment_start,
            (target_false_pos - segment_start) / col("negatives"),
        )
        .otherwise(0.0)
    )
    return (
        segments.withColumn("fpr_percent", explode(sequence(lit(0), lit(100))))
        .groupBy(group_col, "fpr_percent")
        .agg(
            (F.sum(segment_fraction * col("positives")) / F.sum("positives")).alias(
                "tpr"
            ),
            _auc_expr().alias("auc"),
        )
    )


def _with_quantile_bin(df: DataFrame, group_col: str) -> DataFrame:
    levels = expr(
        f"array({', '.join(f'{level / 2**BINARY_SEARCH_STEPS}D' for level in range(1, 2**BINARY_SEARCH_STEPS))})"
    )
    boundaries = (
        df.filter(col("actual") == 0)
        .groupBy(group_col)
        .agg(percentile_approx("score", levels).alias("cuts"))
    )
    boundaries = materialize(boundaries)
    # For the broadcast size estimate, count each boundary in the array as one narrow row.
    joined = df.join(
        broadcast_if_small(boundaries, boundaries.count() * 2**BINARY_SEARCH_STEPS),
        group_col,
    ).withColumn("below", lit(0))
    # Binary search for the number of boundaries below the score.
    for step in (2**power for power in reversed(range(BINARY_SEARCH_STEPS))):
        should_advance = col("cuts")[col("below") + (step - 1)] < col("score")
        joined = joined.withColumn(
            "below", col("below") + should_advance.cast("int") * step
        )
    is_on_boundary = get("cuts", "below").eqNullSafe(col("score"))
    return joined.select(
        group_col,
        "actual",
        (col("below") * 2 + is_on_boundary.cast("int")).alias("bin"),
    )
