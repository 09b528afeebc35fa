"""Group near duplicates into connected components from their pairwise links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, isnull, lit, pmod, xxhash64

from roomtide.operators.components import find_component_roots
from roomtide.sources.workspace import materialize

LINKS_SCHEMA = "node long, root long"
LINKS_PER_TASK = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in place. ``roots`` maps each index to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for every node that is not the smallest in its connected component.

    ``links`` holds undirected ``node, root`` edges. They are hashed into buckets of bounded size, and each bucket is
    first contracted to star graphs in memory to reduce the number of join iterations.
    """
    links = materialize(links)
    bucket = pmod(
        xxhash64(greatest("node", "root")), lit(links.count() // links_per_task + 1)
    )
    star_links = (
        links.withColumn("share", bucket)
        .groupBy("share")
        .applyInArrow(_contract_links, LINKS_SCHEMA)
    )
    return find_component_roots(star_links, "node", "root")


def with_components(df: DataFrame, key: str, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` columns. A row with a null ``key`` has no component and is kept."""
    joined = df.join(roots.withColumnRenamed("node", key), key, "left")
    return joined.select(
        *df.columns,
        coalesce("root", key).alias("component_id"),
        isnull("root").alias("kept"),
    )


def _contract_links(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "root": nodes[roots]})
