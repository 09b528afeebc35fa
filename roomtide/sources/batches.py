"""Split a stored table into batches to simulate incremental arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` similarly sized batches by ascending numeric ``order_col``.

    Rows with equal values stay in the same batch, and rows with a null value go in the first batch.
    """
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    boundaries = sorted(set(boundaries or []))
    batch_index = sum(
        (when(order_col > boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )
    return [df.filter(batch_index == i) for i in range(len(boundaries) + 1)]
