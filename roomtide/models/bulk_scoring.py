"""Vectorized batch inference for a fitted MLlib random forest.

MLlib traverses every tree once per row. This module traverses each tree once per batch, using the same comparisons and
summation order, so the predictions are bit-for-bit identical.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import get, pandas_udf, struct

from roomtide.session import register_pickle_by_value
from roomtide.sources.workspace import unique_path

register_pickle_by_value(__name__)

# Buffer this many Arrow batches to amortize the fixed cost of visiting a node.
MAX_BUFFERED_BATCHES = 24


def forest_scores(
    spark: SparkSession,
    forest: RandomForestRegressionModel,
    feature_cols: Sequence[str],
) -> Column:
    """Return the forest's prediction from ``feature_cols``. It must have been trained on continuous features only."""
    broadcast_trees = spark.sparkContext.broadcast(_load_trees(spark, forest))

    @pandas_udf("double")
    def predict_udf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for buffered_batches in batched(batches, MAX_BUFFERED_BATCHES):
            yield pd.Series(
                _predict_forest(broadcast_trees.value, pd.concat(buffered_batches))
            )

    return predict_udf(struct(*feature_cols))


def _load_trees(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> list[list[tuple]]:
    """Collect each tree's nodes, ordered by id, from the saved model. The training sample size bounds the node count."""
    model_path = unique_path(spark, "forest")
    forest.save(model_path)
    model_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    threshold = get("split.leftCategoriesOrThreshold", 0)
    nodes_df = model_df.select(
        "treeID",
        "id",
        "split.featureIndex",
        threshold,
        "leftChild",
        "rightChild",
        "prediction",
    )
    sorted_nodes = (
        nodes_df.toArrow().to_pandas().set_index(["treeID", "id"]).sort_index()
    )
    return [
        list(tree.itertuples(index=False, name=None))
        for _, tree in sorted_nodes.groupby("treeID")
    ]


def _predict_forest(
    trees: Sequence[Sequence[tuple]], batch: pd.DataFrame
) -> np.ndarray:
    """Average the trees' predictions. Row sets are bitmasks, and each distinct split is evaluated once and cached."""
    columns = np.ascontiguousarray(batch.to_numpy().T)
    get_split_mask = cache(
        lambda feature, threshold: np.packbits(columns[feature] <= threshold)
    )
    return sum(_predict_tree(tree, get_split_mask, len(batch)) for tree in trees) / len(
        trees
    )


def _predict_tree(
    tree: Sequence[tuple],
    get_split_mask: Callable[[int, float], np.ndarray],
    n_rows: int,
) -> np.ndarray:
    """Return each row's leaf value. ``bit_planes[k]`` is the bitmask of rows whose leaf index has bit ``k`` set."""
    root_mask = np.packbits(np.ones(n_rows, bool))
    bit_planes = [
        np.zeros_like(root_mask) for _ in range((len(tree) // 2).bit_length())
    ]
    leaf_values, stack = [], [(0, root_mask)]
    while stack:
        node_id, row_mask = stack.pop()
        feature, threshold, left, right, value = tree[node_id]
        if left >= 0:
            left_mask = row_mask & get_split_mask(feature, threshold)
            stack += (left, left_mask), (right, row_mask ^ left_mask)
            continue
        for bit, plane in enumerate(bit_planes):
            if len(leaf_values) >> bit & 1:
                plane |= row_mask
        leaf_values.append(value)
    leaf_indices = np.zeros(n_rows, np.min_scalar_type(len(leaf_values)))
    for plane in reversed(bit_planes):
        leaf_indices += leaf_indices
        leaf_indices += np.unpackbits(plane, count=n_rows)
    return np.take(leaf_values, leaf_indices)
