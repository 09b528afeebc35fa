"""Univariate predictive power and pairwise correlation of the history features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from roomtide.operators.roc import merge_score_counts, roc_auc
from roomtide.sources.workspace import materialize

# Values that differ only by floating-point noise count as equal.
TIE_DECIMALS = 9
MIN_VALUE_RANGE = 1e-12


def feature_auc(df: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """Compute the ROC AUC of each feature used as the score, excluding rows where it is null."""
    values_df = df.select(label_col, *(col(name).cast("double") for name in features))
    value_counts = materialize(
        values_df.unpivot(label_col, list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            count("*").alias("rows"),
            F.sum(label_col).alias("positives"),
            F.sum(1 - col(label_col)).alias("negatives"),
        )
    )
    score_counts = merge_score_counts(
        value_counts.filter(col("value").isNotNull()),
        ["feature"],
        F.round("value", TIE_DECIMALS),
    )
    names_df = df.sparkSession.range(1).select(
        explode(lit(list(features))).alias("feature")
    )
    return (
        names_df.join(
            value_counts.filter(col("value").isNull()).selectExpr(
                "feature", "rows AS null_rows"
            ),
            "feature",
            "left",
        )
        .join(roc_auc(score_counts, ["feature"]), "feature", "left")
        .select(
            "feature",
            "null_rows",
            (col("positives") + col("negatives")).alias("used_rows"),
            "auc",
        )
        .fillna(0, ["null_rows", "used_rows"])
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of columns over the rows where both are non-null.

    Rows are pre-aggregated by null pattern. There are few such patterns, and each pair sums those in which both its
    columns are non-null. Values are shifted by those of one complete row to avoid catastrophic cancellation when the
    variance is small.
    """
    columns = sorted(columns)
    offsets = df.select(*columns).dropna().first() or [0] * len(columns)
    shifted_df = df.select(
        *(
            (col(name) - float(value)).alias(name)
            for name, value in zip(columns, offsets)
        )
    )
    null_mask_sql = " + ".join(
        f"if({name} IS NULL, {1 << index}, 0)" for index, name in enumerate(columns)
    )
    moments = shifted_df.groupBy(expr(null_mask_sql)).agg(
        count("*").alias("n"),
        *(
            expr(f"{func}({name}) AS {func}_{name}")
            for name in columns
            for func in ("sum", "min", "max")
        ),
        *(
            expr(f"sum({a} * {b}) AS {a}_times_{b}")
            for a, b in combinations_with_replacement(columns, 2)
        ),
    )

    def build_stats_sql(name: str) -> str:
        return f"struct(sum_{name} AS total, {name}_times_{name} AS squares, min_{name} AS low, max_{name} AS high)"

    pairs = list(combinations(columns, 2))
    name_exprs = [f"'{a}' AS column_a, '{b}' AS column_b" for a, b in pairs]
    pair_structs = [
        f"struct({name}, {build_stats_sql(a)} AS a, {build_stats_sql(b)} AS b, {a}_times_{b} AS ab)"
        for name, (a, b) in zip(name_exprs, pairs)
    ]
    n = F.sum("n")
    co_moment = F.sum("ab") - F.sum("a.total") * F.sum("b.total") / n
    sum_sq_dev_a, sum_sq_dev_b = (
        F.sum(f"{x}.squares") - F.pow(F.sum(f"{x}.total"), 2) / n for x in "ab"
    )
    has_variance = (
        least(*(F.max(f"{x}.high") - F.min(f"{x}.low") for x in "ab"))
        >= MIN_VALUE_RANGE
    )
    correlation = when(
        has_variance, try_divide(co_moment, sqrt(sum_sq_dev_a * sum_sq_dev_b))
    )
    correlations_df = (
        moments.selectExpr("n", f"inline(array({', '.join(pair_structs)}))")
        .filter(col("ab").isNotNull())
        .groupBy("column_a", "column_b")
        .agg(n.alias("used_rows"), correlation.alias("correlation"))
    )
    all_pairs_df = df.sparkSession.range(1).selectExpr(
        f"inline(array({', '.join(f'struct({n})' for n in name_exprs)}))"
    )
    return all_pairs_df.join(correlations_df, ["column_a", "column_b"], "left").fillna(
        0, ["used_rows"]
    )
