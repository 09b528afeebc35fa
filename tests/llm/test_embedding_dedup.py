import math
from unittest.mock import patch

import numpy as np
import pytest

from roomtide.llm import embedding_dedup, queries
from roomtide.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    pairwise_distances,
    find_linked_node_pairs,
)
from roomtide.llm.embedding_dedup import (
    CoverTreeSearchConfig,
    find_near_duplicate_vectors,
)
from roomtide.session import create_small_dataframe
from tests.llm.corpus import smallest_reached, table
from tests.support import collect_sorted_rows


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(seed, count, dimensions):
    """Generate unit vectors with exact duplicates, tight and loose clusters, and scattered outliers."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(0, 5, count)
    noise_scale = np.array([0, 0.02, 0.14, 0.2, 5])[cluster_ids, None]
    return normalize_vectors(
        normalize_vectors(rng.normal(size=(5, dimensions)))[cluster_ids]
        + noise_scale * normalize_vectors(rng.normal(size=(count, dimensions)))
    )


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = smallest_reached(ids[np.argwhere(adjacency)].tolist())
    return sorted(
        (vec_id, degree, roots.get(vec_id, vec_id), roots.get(vec_id, vec_id) == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


@pytest.mark.parametrize("dimensions", [2, 4, 64])
def test_traversal_covers_each_similar_pair_exactly_once(dimensions):
    points = make_clustered_vectors(dimensions, 900, dimensions)
    left = CoverTree.build(points[:500])
    right = CoverTree.build(points[500:])
    pair_counts = np.zeros((500, 400), int)
    for nodes in find_linked_node_pairs(left, right, 0.98):
        for left_node, right_node in zip(*nodes):
            pair_counts[
                left.starts[left_node] : left.stops[left_node],
                right.starts[right_node] : right.stops[right_node],
            ] += 1
    assert np.array_equal(pair_counts, left.points @ right.points.T >= 0.98)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(make_clustered_vectors(1, 600, 3))
    for node in np.flatnonzero(tree.radii > DISTANCE_TOLERANCE):
        children = tree.children(np.array([node]))
        centres = tree.points[tree.starts[children]]
        assert tree.starts[children[0]] == tree.starts[node] and tree.sizes(
            children
        ).sum() == tree.sizes(node)
        assert tree.radii[children].max() <= tree.radii[node] / 2 + DISTANCE_TOLERANCE
        assert (
            pairwise_distances(centres, centres)[np.triu_indices(len(centres), 1)].min()
            > tree.radii[node] / 2 - DISTANCE_TOLERANCE
        )


@pytest.mark.parametrize(
    ("dimensions", "cell_vectors"), [(3, 15), (32, 100), (32, 2_048)]
)
def test_link_counts_and_components_match_brute_force_for_any_cell_size(
    spark, dimensions, cell_vectors
):
    vectors = (
        make_clustered_vectors(7, 1_000, dimensions) * np.arange(1, 1_001)[:, None]
    )
    rows = [
        (vec_id * 37 % 1_000, vector.tolist(), int(vec_id % 4 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, "embeddings", rows),
        CoverTreeSearchConfig(cell_vectors=cell_vectors),
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_dedup(rows)


def test_float32_vectors_at_threshold_are_compared_in_float64(spark):
    angles = np.random.default_rng(3).uniform(0, 2 * math.pi, (150, 1)) + [
        0,
        math.acos(0.98),
    ]
    vectors = np.stack([np.cos(angles.ravel()), np.sin(angles.ravel())], axis=1).astype(
        np.float32
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, CoverTreeSearchConfig(cell_vectors=200)
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_dedup(rows)


def test_exact_duplicate_clusters_are_counted_without_comparing_cells(spark):
    rows = [
        (vec_id, [1.0, 0.0] if vec_id % 3 else [0.0, 1.0], 0) for vec_id in range(900)
    ]
    with patch.object(
        embedding_dedup, "_cell_findings", wraps=embedding_dedup._cell_findings
    ) as compare_spy:
        result_df = find_near_duplicate_vectors(
            table(spark, "embeddings", rows), CoverTreeSearchConfig(cell_vectors=100)
        )
    assert {(row.n_links, row.component_id) for row in result_df.collect()} == {
        (299, 0),
        (599, 1),
    }
    assert compare_spy.call_args.args[1].isEmpty()


def test_matches_brute_force_with_many_small_blocks_per_task(spark):
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate(make_clustered_vectors(5, 600, 16))
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, "embeddings", rows),
        CoverTreeSearchConfig(cell_vectors=100, block_bytes=4_000),
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_dedup(rows)


def test_trees_are_replicated_per_block_not_per_cell_pair(spark):
    cell_ids = [f"cell{i:02}" for i in range(64)]
    trees_df = create_small_dataframe(
        spark,
        [(cell_id, bytes(100)) for cell_id in cell_ids],
        "cell string, tree binary",
    )
    pairs = [(left, right) for left in cell_ids for right in cell_ids if left <= right]
    rows = embedding_dedup._assign_cells_to_blocks(
        trees_df, create_small_dataframe(spark, pairs, "left string, right string"), 800
    ).collect()
    assert (
        sorted((row.cell, partner) for row in rows for partner in row.partners or ())
        == pairs
    )
    assert sum(row.tree is not None for row in rows) == 8 * sum(range(1, 9))


def test_matches_brute_force_on_sample_data(spark, medium_dir):
    rows = (
        queries.read_table(spark, medium_dir, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert sorted(
        map(tuple, queries.near_duplicate_embeddings(spark, medium_dir).collect())
    ) == brute_force_dedup(rows)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 0),
        (33, [1.0, 1.0], 1),
    ]
    similar_rows = [
        (1, [1e300, 1e300], 0),
        (2, [1e-300, 1e-300], 0),
        (2, [1.0, 1.0], 0),
        (None, [1.0, 1.0], 0),
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(table(spark, "embeddings", rows + similar_rows))
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (None, 0, None, True),
    ]
    assert sorted(actual, key=str) == sorted(
        [*expected, *((vec_id, 0, vec_id, True) for vec_id, *_ in rows)], key=str
    )
    assert find_near_duplicate_vectors(table(spark, "embeddings", [])).isEmpty()
