"""Exact isotonic calibration of scores, for groups of any size."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from roomtide.functions.clock import floor_div
from roomtide.operators.ranking import with_row_number
from roomtide.session import register_pickle_by_value
from roomtide.sources.workspace import materialize

POOL_COLUMNS = ["first_rank", "last_rank", "forecasts", "positives"]
BLOCKS_PER_MERGE = 64
PAGE_SIZE = 1024

register_pickle_by_value(__name__)


def fit_isotonic_regression(
    counts_df: DataFrame, group_col: str, block_size: int = 65_536
) -> DataFrame:
    """Fit, per group, the non-decreasing mapping from scores to probabilities that minimises squared error.

    ``counts_df`` has ``positives`` and ``negatives`` per group and ``score``. Adjacent scores whose positive rates do
    not increase are pooled, and the fit does not depend on the pooling order. Blocks of adjacent scores are therefore
    pooled in parallel, and the few remaining pools are merged in a tree reduction.
    """
    scores_df = counts_df.withColumn("forecasts", col("positives") + col("negatives"))
    ranked_df = materialize(with_row_number(scores_df, [group_col], ["score"], "rank"))
    max_rank = ranked_df.agg(F.max("rank")).first()[0] or 0

    pools_df = ranked_df.withColumns(
        {"first_rank": col("rank"), "last_rank": col("rank")}
    ).select(group_col, *POOL_COLUMNS)
    block_widths = [block_size]
    while block_widths[-1] < max_rank:
        block_widths.append(block_widths[-1] * BLOCKS_PER_MERGE)
    for width in block_widths:
        block = floor_div(col("first_rank") - 1, width)
        pools_df = pools_df.groupBy(group_col, block).applyInPandas(
            _pool_adjacent_violators, pools_df.schema
        )

    lookup_df = pools_df.select(
        group_col,
        "first_rank",
        "last_rank",
        (col("positives") / col("forecasts")).alias("calibrated"),
        explode(
            sequence(
                floor_div("first_rank", PAGE_SIZE), floor_div("last_rank", PAGE_SIZE)
            )
        ).alias("page"),
    )
    return (
        ranked_df.withColumn("page", floor_div("rank", PAGE_SIZE))
        .join(lookup_df, [group_col, "page"])
        .where(col("rank").between(col("first_rank"), col("last_rank")))
        .select(group_col, "score", "forecasts", "positives", "calibrated")
    )


def _pool_adjacent_violators(block: pd.DataFrame) -> pd.DataFrame:
    """Run the pool adjacent violators algorithm (PAVA) on one block, cross-multiplying to compare rates exactly."""
    pools: list[tuple[int, int, int, int]] = []
    for first_rank, last_rank, forecasts, positives in (
        block.sort_values("first_rank")[POOL_COLUMNS].to_numpy().tolist()
    ):
        while pools and pools[-1][3] * forecasts >= positives * pools[-1][2]:
            first_rank, _, prev_forecasts, prev_positives = pools.pop()
            forecasts += prev_forecasts
            positives += prev_positives
        pools.append((first_rank, last_rank, forecasts, positives))
    group_col = block.columns[0]
    return pd.DataFrame(pools, columns=POOL_COLUMNS).assign(
        **{group_col: block[group_col].iloc[0]}
    )
