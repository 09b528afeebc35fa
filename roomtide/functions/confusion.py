"""Confusion matrix counts for binary forecasts, with 1 (occupied) as the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from roomtide.functions.clock import ColumnLike, as_column

# Maps each count column to its (predicted, actual) label pair.
CONFUSION_OUTCOMES = {
    "true_pos": (1, 1),
    "false_pos": (1, 0),
    "true_neg": (0, 0),
    "false_neg": (0, 1),
}


def confusion_counts(
    predicted: ColumnLike, actual: ColumnLike, weight: ColumnLike = 1
) -> list[Column]:
    """Return the four confusion matrix aggregates. Rows with a null prediction or label are not counted."""
    predicted, actual = as_column(predicted), as_column(actual)
    return [
        F.sum(
            when(
                (predicted == prediction) & (actual == label), as_column(weight)
            ).otherwise(0)
        ).alias(name)
        for name, (prediction, label) in CONFUSION_OUTCOMES.items()
    ]


def accuracy() -> Column:
    """Compute accuracy from the four confusion count columns, or null if they are all 0."""
    return try_divide(
        col("true_pos") + col("true_neg"), sum(map(col, CONFUSION_OUTCOMES))
    )


def binarize_rate(rate: ColumnLike) -> Column:
    """Return 1 if the rate is at least 0.5, and 0 if it is lower or null."""
    return when(as_column(rate) >= 0.5, 1).otherwise(0)
