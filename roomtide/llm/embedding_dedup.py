"""Exact near-duplicate detection for embeddings, using a dual-tree traversal of one cover tree per label.

The upper levels of the trees are DataFrames. At each level, Spark splits the nodes that are too large for one task and
expands each undecided node pair into its child pairs. A pair is pruned if its covering balls are too far apart. If the
balls lie entirely within the threshold, the pair is counted without comparing its vectors, so a large group of
duplicates has linear cost. The remaining pairs are small cells, whose local trees are traversed inside tasks. Each task
caches a block of neighbouring cells, and any other cell is sent to that block once for all of its candidates there.
Vectors are shuffled in their stored precision and only upcast to double inside tasks.

Pruning is ineffective for vectors spread evenly across many dimensions. As with any exact method, the cost then
approaches an all-pairs comparison of the cells in each label, but task size remains bounded.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    floor,
    forall,
    inline,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    to_json,
    when,
    zip_with,
)

from roomtide.functions.draws import random_long, random_uniform
from roomtide.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    pairwise_distances,
    find_linked_node_pairs,
)
from roomtide.llm.frames import arrow_schema, as_matrix, join_to_documents
from roomtide.llm.linking import find_connected_components, union_sets, with_components
from roomtide.operators.ranking import with_running_totals
from roomtide.sources.workspace import materialize

# Schema for a row's partial link count and the id of a vector in the same connected component.
FINDINGS = "row_no long, node long, root long, links long"
ROUTED = "parent string, cell string, row_no long, vec_id long, vector {vector}, centre array<double>, reach double"
MAX_FAN_OUT = 16

# A cell's cover tree, and the row numbers and ids of its points.
Cell = tuple[CoverTree, np.ndarray]


@dataclass(frozen=True)
class CoverTreeSearchConfig:
    """Search settings. Vectors are linked if their cosine similarity is at least ``min_cosine``.

    A cell holds at most ``cell_vectors`` vectors. The cells cached by one task take about ``block_bytes`` when
    serialized, and up to twice that in memory.

    The centres of a large node are chosen from a sample of about ``centre_sample`` vectors. Sampling affects the tree
    structure but not the result: every vector is indexed, and every radius is computed over all of a node's vectors.
    """

    min_cosine: float = 0.98
    cell_vectors: int = 2_048
    centre_sample: int = 256
    block_bytes: int = 32 << 20


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: CoverTreeSearchConfig = CoverTreeSearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each input row of ``vec_id, embedding, label``.

    ``component_id`` is the smallest id in the row's connected component. Only vectors with the same label and dimension
    are compared, in double precision. A row has no links if its id or label is null, or if its vector is null, empty,
    all zeros, or has a null or non-finite element. A row with a null id has no component and is kept. Duplicate rows
    are treated as separate vectors and link to each other. Other columns are ignored, and empty input gives an empty
    result.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors_df = embeddings.select(
        col("vec_id").cast("long"), "label", vector.alias("vector")
    )
    has_keys = isnotnull("vec_id") & isnotnull("label")
    is_valid_vector = forall("vector", lambda x: F.abs(x) < math.inf) & exists(
        "vector", lambda x: x != 0
    )
    root_cell = when(
        has_keys & is_valid_vector,
        to_json(struct("label", F.size("vector").alias("length"))),
    )
    vectors_df = vectors_df.select(
        root_cell.alias("cell"),
        monotonically_increasing_id().alias("row_no"),
        "vec_id",
        "vector",
    )
    vectors_df = materialize(vectors_df)

    matches = materialize(
        _traverse_cover_tree(vectors_df.dropna(subset="cell"), search)
    )
    degrees = matches.groupBy("row_no").agg(F.sum("links").alias("n_links"))
    link_counts = vectors_df.join(degrees, "row_no", "left").select(
        "vec_id", coalesce("n_links", lit(0)).alias("n_links")
    )
    return with_components(
        link_counts, "vec_id", find_connected_components(matches.select("node", "root"))
    )


def _traverse_cover_tree(points: DataFrame, search: CoverTreeSearchConfig) -> DataFrame:
    """Traverse the upper tree levels with DataFrame operations, then compare the undecided cell pairs inside tasks."""
    max_distance = cosine_to_distance(search.min_cosine)
    matches_by_level = []
    cells = materialize(points.groupBy("cell").agg(count("*").alias("size")))
    undecided = cells.select(col("cell").alias("left"), col("cell").alias("right"))
    while not cells.filter(col("size") > search.cell_vectors).isEmpty():
        points = materialize(
            _split_cells(points, cells, search, level=len(matches_by_level))
        )
        cells = materialize(
            points.groupBy("parent", "cell").agg(
                count("*").alias("size"),
                F.min("vec_id").alias("first_id"),
                first("centre", ignorenulls=True).alias("centre"),
                F.max("reach").alias("radius"),
            )
        )
        candidate_pairs = materialize(
            _candidate_child_pairs(undecided, cells, max_distance)
        )
        matches_by_level.append(
            _link_fully_matched_cells(
                points, cells, candidate_pairs.filter("is_linked")
            )
        )
        undecided = candidate_pairs.filter("NOT is_linked").select("left", "right")

    result = _cell_findings(points, undecided, search)
    for level_matches in matches_by_level:
        result = result.unionByName(level_matches)
    return result


def _split_cells(
    points: DataFrame, cells: DataFrame, search: CoverTreeSearchConfig, level: int
) -> DataFrame:
    """Assign every point to a child of its cell. Large cells are sharded, with the same sample sent to every shard."""
    schema_ddl = ROUTED.format(vector=dict(points.dtypes)["vector"])
    schema = arrow_schema(schema_ddl)
    cell_sizes = cells.select(col("cell").alias("sized"), "size")
    points = points.select("cell", "row_no", "vec_id", "vector")
    points_with_size = join_to_documents(
        points, {"sized": points["cell"]}, cell_sizes, "inner"
    ).drop("sized")
    points_with_size = points_with_size.withColumn(
        "jitter", random_uniform(level, "row_no", "cell") * DISTANCE_TOLERANCE
    )
    num_shards = ceil(col("size") / search.cell_vectors)
    sharded_df = points_with_size.withColumn(
        "shard", pmod(random_long(level, "cell", "row_no"), num_shards)
    )
    sample_df = points_with_size.filter(
        random_uniform(level, "row_no") * col("size") < search.centre_sample
    )
    sample_df = sample_df.select(
        *(col(name).alias(f"sample_{name}") for name in ("cell", "vector", "jitter")),
        explode(sequence(lit(0), num_shards - 1)).alias("sample_shard"),
    )

    def route_shard(shard: pa.Table, sample: pa.Table) -> pa.Table:
        if not len(shard):
            return schema.empty_table()
        parent = shard["cell"][0].as_py()
        size = shard["size"][0].as_py()
        unit_vectors = _to_unit_vectors(shard["vector"])
        fan_out = (
            1
            if size <= search.cell_vectors
            else min(MAX_FAN_OUT, math.ceil(1.5 * size / search.cell_vectors))
        )
        sample = sample.sort_by("sample_jitter")
        partitioner = _CellPartitioner(
            _to_unit_vectors(sample["sample_vector"]),
            sample["sample_jitter"].to_numpy(),
            fan_out,
        )
        nearest, bands, distances = partitioner.route(
            unit_vectors, shard["jitter"].to_numpy()
        )
        centres = [None] * len(shard)
        for first_index in np.unique(nearest * MAX_FAN_OUT + bands, return_index=True)[
            1
        ]:
            centres[first_index] = partitioner.centres[nearest[first_index]]
        child_cells = [
            f"{parent}/{centre}.{band}" for centre, band in zip(nearest, bands)
        ]
        output_columns = [
            shard["cell"],
            child_cells,
            shard["row_no"],
            shard["vec_id"],
            shard["vector"],
            centres,
            distances,
        ]
        return pa.table(output_columns, schema=schema)

    return (
        sharded_df.groupBy("cell", "shard")
        .cogroup(sample_df.groupBy("sample_cell", "sample_shard"))
        .applyInArrow(route_shard, schema_ddl)
    )


class _CellPartitioner:
    """Partition a cell around centres chosen from a sample by farthest-first traversal.

    Centres are added until they cover the sample at half its radius or there are ``fan_out`` of them. If one centre is
    nearest to most of the sample, its cluster is split into distance bands, with jitter breaking ties. This ensures that
    nodes shrink at every level, and separates a large group of duplicates from the outliers around it.
    """

    def __init__(self, sample: np.ndarray, jitter: np.ndarray, fan_out: int):
        centre_indices = [0]
        min_distances = pairwise_distances(sample, sample[0])
        target_radius = max(min_distances.max() / 2, DISTANCE_TOLERANCE)
        while len(centre_indices) < fan_out and min_distances.max() > target_radius:
            centre_indices.append(min_distances.argmax())
            min_distances = np.minimum(
                min_distances, pairwise_distances(sample, sample[centre_indices[-1]])
            )
        self.centres = sample[centre_indices]

        nearest = pairwise_distances(sample, self.centres).argmin(axis=1)
        self._crowded = np.bincount(nearest).argmax()
        in_largest_cluster = nearest == self._crowded
        num_bands = (
            math.ceil(fan_out * in_largest_cluster.mean())
            if in_largest_cluster.mean() > 0.5
            else 1
        )
        self._cuts = np.quantile(
            (min_distances + jitter)[in_largest_cluster],
            np.arange(1, num_bands) / num_bands,
        )

    def route(
        self, unit_vectors: np.ndarray, jitter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest centre index, band and distance to that centre."""
        distances = pairwise_distances(unit_vectors, self.centres)
        nearest = distances.argmin(axis=1)
        min_distances = distances.min(axis=1)
        return (
            nearest,
            np.where(
                nearest == self._crowded,
                np.searchsorted(self._cuts, min_distances + jitter),
                0,
            ),
            min_distances,
        )


def _candidate_child_pairs(
    undecided: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Return the child pairs that cannot be pruned by their covering radii, flagging those that are fully linked."""

    def select_children(side: str) -> DataFrame:
        return cells.select(
            col("parent").alias(side),
            struct("cell", "centre", "radius").alias(f"{side}_child"),
        )

    left = col("left_child")
    right = col("right_child")
    squared_diffs = zip_with(
        left["centre"], right["centre"], lambda a, b: (a - b) * (a - b)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    radius_sum = left["radius"] + right["radius"]
    return (
        undecided.join(select_children("left"), "left")
        .join(select_children("right"), "right")
        .filter(
            ((col("left") != col("right")) | (left["cell"] <= right["cell"]))
            & (distance - radius_sum <= max_distance + DISTANCE_TOLERANCE)
        )
        .select(
            left["cell"].alias("left"),
            right["cell"].alias("right"),
            (distance + radius_sum <= max_distance - DISTANCE_TOLERANCE).alias(
                "is_linked"
            ),
        )
    )


def _link_fully_matched_cells(
    points: DataFrame, cells: DataFrame, linked_pairs: DataFrame
) -> DataFrame:
    """Derive link counts for points in fully linked cells from the cell sizes, and add edges connecting those cells."""

    def directed_edge(src_col: str, dst_col: str) -> Column:
        return struct(col(src_col).alias("own"), col(dst_col).alias("cell"))

    edges = linked_pairs.select(
        inline(
            array_distinct(
                array(directed_edge("left", "right"), directed_edge("right", "left"))
            )
        )
    )
    neighbours = edges.join(
        cells.select("cell", "size", col("first_id").alias("root")), "cell"
    )
    neighbours = materialize(
        neighbours.join(
            cells.select(col("cell").alias("own"), col("first_id").alias("node")), "own"
        )
    )
    size_excluding_self = col("size") - (col("own") == col("cell")).cast("long")
    cell_totals = materialize(
        neighbours.groupBy("own").agg(
            F.sum(size_excluding_self).alias("links"), F.min("node").alias("root")
        )
    )
    point_matches = join_to_documents(
        points, {"own": points["cell"]}, cell_totals, "inner"
    )
    point_matches = point_matches.select(
        "row_no", col("vec_id").alias("node"), "root", "links"
    )
    return point_matches.unionByName(
        neighbours.select("node", "root"), allowMissingColumns=True
    )


def _cell_findings(
    points: DataFrame, undecided: DataFrame, search: CoverTreeSearchConfig
) -> DataFrame:
    """Build each cell's cover tree once, then run a dual-tree traversal for each undecided pair, block by block."""
    schema = arrow_schema(FINDINGS)
    min_cosine = search.min_cosine

    def build_tree(cell: pa.Table) -> pa.Table:
        tree = CoverTree.build(_to_unit_vectors(cell["vector"]))
        buffer = io.BytesIO()
        keys = np.stack([cell["row_no"].to_numpy(), cell["vec_id"].to_numpy()])[
            :, tree.order
        ]
        np.savez(
            buffer,
            keys=keys,
            **vars(tree) | {"points": as_matrix(cell["vector"])[tree.order]},
        )
        return pa.table({"cell": cell["cell"][:1], "tree": [buffer.getvalue()]})

    def traverse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, cell_cache = None, {}
        for batch in batches:
            metadata_columns = (
                batch[name].to_pylist() for name in ("block", "cell", "partners")
            )
            for block, cell_id, candidate_ids, serialized in zip(
                *metadata_columns, batch["tree"]
            ):
                if block != current_block:
                    current_block, cell_cache = block, {}
                cell = (
                    _deserialize_cell(serialized.as_py())
                    if serialized.is_valid
                    else cell_cache[cell_id]
                )
                if candidate_ids is None:
                    cell_cache[cell_id] = cell
                for candidate_id in candidate_ids or ():
                    matches = _compare_cells(
                        cell_cache[candidate_id],
                        None if candidate_id == cell_id else cell,
                        min_cosine,
                    )
                    yield pa.record_batch(matches, schema=schema)

    points_by_cell = points.select("cell", "row_no", "vec_id", "vector").groupBy("cell")
    trees = materialize(
        points_by_cell.applyInArrow(build_tree, "cell string, tree binary")
    )
    return _assign_cells_to_blocks(trees, undecided, search.block_bytes).mapInArrow(
        traverse_blocks, FINDINGS
    )


def _assign_cells_to_blocks(
    trees: DataFrame, undecided: DataFrame, block_bytes: int
) -> DataFrame:
    """Return ``block, cell, partners, tree`` rows, ordered by block with build rows before probe rows.

    Cells are packed into blocks in path order, which keeps siblings together, with at least one block per partition.
    A build row loads a cell into its own block and has null ``partners``. A probe row lists a cell's candidates in that
    block, and omits the tree if the cell is already loaded there.
    """
    num_partitions = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tree_sizes = materialize(trees.select("cell", length("tree").alias("bytes")))
    block_capacity = least(lit(block_bytes), ceil(col("end_total") / num_partitions))
    block_id = floor((col("end") - col("bytes")) / block_capacity)
    cell_blocks = materialize(
        with_running_totals(tree_sizes, [], ["cell"], {"end": col("bytes")}).select(
            "cell", block_id
        )
    )

    grouped_pairs = undecided.join(cell_blocks.toDF("right", "block"), "right").groupBy(
        "left", "block"
    )
    assignments = grouped_pairs.agg(collect_list("right").alias("partners")).join(
        cell_blocks.toDF("left", "home"), "left"
    )
    assignments = materialize(
        assignments.unionByName(
            cell_blocks.toDF("left", "block"), allowMissingColumns=True
        )
    )
    tree = when(~col("home").eqNullSafe(col("block")), col("tree")).alias("tree")
    blocks_df = join_to_documents(
        trees, {"left": trees["cell"]}, assignments, "inner"
    ).select("block", "cell", "partners", tree)
    partitioned_df = blocks_df.repartitionById(
        num_partitions, (col("block") % num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("block", isnotnull("partners"))


def _compare_cells(
    left: Cell, right: Cell | None, min_cosine: float
) -> list[np.ndarray]:
    """Compare two cells and return the ``FINDINGS`` columns. If ``right`` is None, compare ``left`` with itself."""
    left_tree, left_keys = left
    right_tree, right_keys = right or (left_tree, left_keys[:, :0])
    row_nos, ids = np.hstack([left_keys, right_keys])
    num_points = len(ids)
    right_offset = len(left_tree.points) if right else 0
    sides = (
        [(left_tree, right_tree, 0), (right_tree, left_tree, right_offset)]
        if right
        else [(left_tree, right_tree, 0)]
    )
    roots = np.arange(num_points)
    link_deltas = np.zeros(num_points + 1)
    chain_deltas = np.zeros(num_points + 1)
    for node_pairs in find_linked_node_pairs(left_tree, right_tree, min_cosine):
        union_sets(
            roots,
            left_tree.starts[node_pairs[0]],
            right_tree.starts[node_pairs[1]] + right_offset,
        )
        for (tree, other_tree, offset), nodes, other_nodes in zip(
            sides, node_pairs, reversed(node_pairs)
        ):
            starts = tree.starts[nodes] + offset
            stops = tree.stops[nodes] + offset
            sizes = other_tree.sizes(other_nodes)
            link_deltas += np.bincount(starts, sizes, num_points + 1) - np.bincount(
                stops, sizes, num_points + 1
            )
            chain_deltas += np.bincount(starts + 1, None, num_points + 1) - np.bincount(
                stops, None, num_points + 1
            )
    # The points of a linked node are contiguous and share its centre's component, so union each with its predecessor.
    chained_indices = np.flatnonzero(np.cumsum(chain_deltas))
    union_sets(roots, chained_indices - 1, chained_indices)
    link_counts = np.cumsum(link_deltas[:-1]).astype(np.int64) - (right is None)
    return [
        column[link_counts > 0] for column in (row_nos, ids, ids[roots], link_counts)
    ]


def _deserialize_cell(serialized: bytes) -> Cell:
    arrays = dict(np.load(io.BytesIO(serialized)))
    keys = arrays.pop("keys")
    points = arrays.pop("points")
    return CoverTree(_l2_normalise(points), **arrays), keys


def _to_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    return _l2_normalise(as_matrix(vectors))


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row as float64, first scaling by its largest absolute value to avoid overflow and underflow."""
    matrix = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
