"""Cover trees over unit vectors, and a dual-tree traversal that finds all pairs meeting a cosine similarity threshold.

The structure is from Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). The children of a
node cover its points with balls of half its radius, and the first child keeps the node's centre. Distances are
Euclidean, which on the unit sphere ranks pairs the same way as cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Distances computed from dot products have a floating-point error of about 1e-8, so bounds include this margin.
DISTANCE_TOLERANCE = 1e-6
NODES_PER_BATCH = 256


def cosine_to_distance(cosine: float) -> float:
    """Return the Euclidean distance between two unit vectors with the given cosine similarity."""
    return math.sqrt(max(2 - 2 * cosine, 0))


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (left @ right.T), 0))


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree. Node ``i`` holds ``points[starts[i]:stops[i]]``, the first of which is its centre.

    Its children are the ``fan_outs[i]`` nodes starting at ``first_children[i]``. A leaf holds a single point and is its
    own only child. Node 0 is the root, and ``order`` maps each point to its index in the input.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    fan_outs: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points))
        ranges = [(0, len(points))]
        node_attrs = []
        for node, (start, stop) in enumerate(ranges):
            if stop - start == 1:
                node_attrs.append((0.0, node, 1))
                continue
            node_points = points[order[start:stop]]
            radius = pairwise_distances(node_points, node_points[0]).max()
            assignments = (
                _assign_centres(node_points, radius / 2)
                if radius > DISTANCE_TOLERANCE
                else np.arange(stop - start)
            )
            order[start:stop] = order[start:stop][
                np.argsort(assignments, kind="stable")
            ]
            child_stops = (
                start + np.cumsum(np.unique(assignments, return_counts=True)[1])
            ).tolist()
            node_attrs.append((radius, len(ranges), len(child_stops)))
            ranges += zip([start, *child_stops], child_stops)
        return cls(
            points[order],
            order,
            *map(np.array, zip(*ranges)),
            *map(np.array, zip(*node_attrs)),
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        counts = self.fan_outs[nodes]
        return np.repeat(
            self.first_children[nodes] - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())

    def sizes(self, nodes: np.ndarray) -> np.ndarray:
        return self.stops[nodes] - self.starts[nodes]


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs whose point pairs all meet ``min_cosine``. Each linked point pair is covered exactly once.

    A node pair is pruned if the distance between its centres exceeds the threshold plus both radii, and is accepted
    whole if that distance is below the threshold minus both radii. Otherwise the traversal descends into both nodes.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.intp)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > NODES_PER_BATCH:
            stack.append((left_nodes[NODES_PER_BATCH:], right_nodes))
            left_nodes = left_nodes[:NODES_PER_BATCH]
        cosines = (
            left.points[left.starts[left_nodes]]
            @ right.points[right.starts[right_nodes]].T
        )
        prune_distances = (max_distance + DISTANCE_TOLERANCE + left.radii[left_nodes])[
            :, None
        ] + right.radii[right_nodes]
        rows, columns = np.nonzero(2 - 2 * cosines <= prune_distances**2)
        left_nodes = left_nodes[rows]
        right_nodes = right_nodes[columns]
        cosines = cosines[rows, columns]

        is_left_leaf = left.sizes(left_nodes) == 1
        is_right_leaf = right.sizes(right_nodes) == 1
        upper_bounds = (
            np.sqrt(np.maximum(2 - 2 * cosines, 0))
            + left.radii[left_nodes]
            + right.radii[right_nodes]
        )
        is_linked = np.where(
            is_left_leaf & is_right_leaf,
            cosines >= min_cosine,
            upper_bounds <= max_distance - DISTANCE_TOLERANCE,
        )
        if is_linked.any():
            yield left_nodes[is_linked], right_nodes[is_linked]
        for node, candidates in _group_pairs_by_node(
            left_nodes, right_nodes, ~is_linked & ~is_left_leaf
        ):
            stack.append((left.children(node), right.children(candidates)))
        for node, candidates in _group_pairs_by_node(
            right_nodes, left_nodes, ~is_linked & is_left_leaf & ~is_right_leaf
        ):
            stack.append((candidates, right.children(node)))


def _group_pairs_by_node(
    nodes: np.ndarray, candidates: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group the pairs selected by ``mask``, returning each node as a one-element array with all of its candidates."""
    order = np.argsort(nodes[mask], kind="stable")
    unique_nodes, group_starts = np.unique(nodes[mask][order], return_index=True)
    return zip(
        unique_nodes[:, None], np.split(candidates[mask][order], group_starts[1:])
    )


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Return, for each point, the index of a centre within ``radius``. Centres are more than ``radius`` apart."""
    centres = np.zeros(len(points), np.intp)
    unassigned = np.arange(len(points))
    while len(unassigned):
        candidates = unassigned[:NODES_PER_BATCH]
        within_radius = points[candidates] @ points[unassigned].T >= 1 - radius**2 / 2
        np.fill_diagonal(within_radius, True)
        uncovered = np.ones(len(unassigned), bool)
        for i, candidate in enumerate(candidates):
            if uncovered[i]:
                centres[unassigned[within_radius[i] & uncovered]] = candidate
                uncovered &= ~within_radius[i]
        unassigned = unassigned[uncovered]
    return centres
