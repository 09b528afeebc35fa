"""Approximate nearest-neighbour search for each device's most similar devices across the fleet.

Devices are sorted so that similar ones are adjacent, then split into fixed-size blocks, and each block emits only the
top matches per device. The cost is linear in the number of devices, and a large group of identical devices just fills
more blocks instead of causing skew.

The initial orderings sort by MinHash signature. Later iterations sort by each device's current neighbourhood, since a
neighbour of a neighbour is likely to be a neighbour (NN-Descent; Dong et al., "Efficient K-Nearest Neighbor Graph
Construction for Generic Similarity Measures", 2011), and repeat until the matches converge.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from roomtide.functions.clock import floor_div
from roomtide.operators.activity import build_day_masks, active_hours
from roomtide.operators.partitioning import repartition_by_keys
from roomtide.operators.ranking import with_row_number
from roomtide.session import register_pickle_by_value
from roomtide.sources.workspace import materialize

MINHASH_COLUMNS = [f"hash_{i}" for i in range(6)]
# Convergence threshold: stop when an iteration improves the total similarity of all matches by at most this fraction.
MIN_IMPROVEMENT = 0.005

register_pickle_by_value(__name__)


def find_similar_devices(
    readings_df: DataFrame, k: int = 5, num_signatures: int = 8, block_size: int = 512
) -> DataFrame:
    """Return up to ``k`` neighbours per device that share active hours with it, with exact Jaccard similarities."""
    devices_df = materialize(
        active_hours(repartition_by_keys(build_day_masks(readings_df), "device"))
        .groupBy("device")
        .agg(collect_list(col("hour").cast("int")).alias("hours"))
    )
    # Keep more than k matches as candidates for the next iteration.
    num_candidates = 2 * k

    def find_block_matches(
        candidates_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        ranked_df = with_row_number(
            candidates_df, [], [*order_by, "device"], "position"
        )
        blocks_df = ranked_df.select(
            floor_div(col("position") - 1, block_size).alias("block"), "device"
        )
        return (
            repartition_by_keys(blocks_df.join(devices_df, "device"), "block")
            .groupBy("block")
            .applyInPandas(
                lambda block: _top_k_matches_in_block(block, num_candidates),
                "device string, other string, similarity double",
            )
        )

    matches_df = materialize(
        _top_k_matches(
            find_block_matches(
                _compute_minhashes(devices_df, num_signatures),
                ["line", *MINHASH_COLUMNS],
            ),
            num_candidates,
        )
    )
    prev_total = 0.0
    while (
        total := matches_df.agg(F.sum("similarity")).first()[0] or 0.0
    ) > prev_total * (1 + MIN_IMPROVEMENT):
        matches_df = materialize(
            _top_k_matches(
                matches_df.union(
                    find_block_matches(_build_neighbourhoods(matches_df), ["centre"])
                ),
                num_candidates,
            )
        )
        prev_total = total

    sorted_matches = sort_array(
        collect_list(struct(-col("similarity"), "other", "similarity"))
    ).alias("best")
    return devices_df.join(
        _top_k_matches(matches_df, k).groupBy("device").agg(sorted_matches),
        "device",
        "left",
    ).select(
        "device",
        size("hours").cast("long").alias("active_hours"),
        coalesce("best.other", array()).alias("neighbours"),
        coalesce("best.similarity", array()).alias("similarities"),
    )


def _compute_minhashes(devices_df: DataFrame, num_signatures: int) -> DataFrame:
    return (
        devices_df.select("device", explode("hours").alias("hour"))
        .withColumn("line", explode(sequence(lit(1), lit(num_signatures))))
        .groupBy("line", "device")
        .agg(
            *(
                F.min(xxhash64(lit(name), "line", "hour")).alias(name)
                for name in MINHASH_COLUMNS
            )
        )
    )


def _build_neighbourhoods(matches_df: DataFrame) -> DataFrame:
    """Pair each device, as ``centre``, with its neighbours and reverse neighbours."""
    return (
        matches_df.selectExpr("device AS centre", "other AS device")
        .union(matches_df.select("other", "device"))
        .distinct()
    )


def _top_k_matches(matches_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("device").orderBy(desc("similarity"), "other")
    )
    distinct_df = matches_df.repartition("device").distinct()
    return distinct_df.withColumn("place", rank).where(col("place") <= k).drop("place")


def _top_k_matches_in_block(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return each device's top ``k`` matches in the block, breaking ties by device name.

    All pairwise intersections come from a single multiplication of the device-by-hour matrix with its transpose.
    """
    block = block.drop_duplicates("device").sort_values("device")
    device_names = block["device"].to_numpy()
    set_sizes = block["hours"].map(len).to_numpy()
    hour_indices, unique_hours = pd.factorize(np.concatenate(block["hours"].to_numpy()))
    activity_matrix = np.zeros((len(device_names), len(unique_hours)), np.float32)
    activity_matrix[
        np.repeat(np.arange(len(device_names)), set_sizes), hour_indices
    ] = 1

    intersections = (activity_matrix @ activity_matrix.T).astype(np.float64)
    similarity = intersections / (set_sizes[:, None] + set_sizes - intersections)
    np.fill_diagonal(similarity, 0)
    top_k_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    matches_pdf = pd.DataFrame(
        {
            "device": np.repeat(device_names, top_k_indices.shape[1]),
            "other": device_names[top_k_indices].ravel(),
            "similarity": np.take_along_axis(similarity, top_k_indices, axis=1).ravel(),
        }
    )
    return matches_pdf[matches_pdf["similarity"] > 0]
