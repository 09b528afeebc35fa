"""Fill gaps in sparse time series without joining to a dense grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from roomtide.functions.clock import ColumnLike, as_column
from roomtide.operators.partitioning import repartition_by_keys


def fill_gaps(
    sparse_df: DataFrame,
    key_col: str,
    step_col: str,
    first_step: ColumnLike,
    last_step: ColumnLike,
    extra_steps: Sequence[int] = (),
) -> DataFrame:
    """Return one row per key for each step from ``first_step`` to ``last_step`` and each of ``extra_steps``.

    ``sparse_df`` must be unique by key and step. Each row is forward-filled up to the next one, and a key's first row
    is also backfilled to ``first_step``. Only the sparse rows are shuffled, and the result stays partitioned by
    ``key_col``. The ``source_step`` column identifies the row that was copied; it equals ``step_col`` on original rows.

    A key has at most one row per step, so window partition size is bounded by the time range, not the reading count.
    """
    key_window = Window.partitionBy(key_col).orderBy("source_step")
    step_type = sparse_df.schema[step_col].dataType
    first_step = as_column(first_step).cast(step_type)
    last_step = as_column(last_step).cast(step_type)
    lag_lead_df = repartition_by_keys(
        sparse_df.withColumnRenamed(step_col, "source_step"), key_col
    ).withColumns(
        {
            "_previous": lag("source_step").over(key_window),
            "_next": lead("source_step").over(key_window),
        }
    )
    start = when(col("_previous").isNull(), first_step).otherwise(
        greatest("source_step", first_step)
    )
    end = least(col("_next") - 1, last_step)
    steps = when(start <= end, sequence(start, end)).otherwise(array())
    if extra_steps:
        steps = when(
            col("_next").isNull(), array_union(steps, lit(list(extra_steps)))
        ).otherwise(steps)
    return lag_lead_df.withColumn(step_col, explode(steps)).drop("_previous", "_next")
