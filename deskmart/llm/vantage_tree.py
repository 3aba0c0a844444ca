"""Vantage-point trees (Yianilos, 1993) that find all pairs of 64-bit fingerprints within a Hamming distance.

Each node partitions its points by distance to a vantage point. By the triangle inequality, these distances differ by
at most ``max_distance`` for two points within ``max_distance`` of each other. Extending the inner branch that far
beyond the radius therefore keeps every close pair together in a branch, so no cross-branch search is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum fraction of a node's points in one branch. Within a task, a more unbalanced split costs more than
# brute-force comparison; when sharding across tasks it is still worthwhile, because it bounds the task size.
_MAX_BRANCH_FRACTION = 0.7
_MAX_SHARD_BRANCH_FRACTION = 0.85
_VANTAGE_TRIALS = 3
_LEAF_POINTS = 256
_PAIRS_PER_TILE = 1 << 20


@dataclass(frozen=True)
class Node:
    """A split on distance from ``vantage``: inside up to ``radius + max_distance``, outside beyond ``radius``."""

    vantage: np.uint64
    radius: int
    inside: "Node | None" = None
    outside: "Node | None" = None

    def divide(
        self, points: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ``points`` into overlapping inner and outer branches."""
        distances = np.bitwise_count(points ^ self.vantage)
        return (
            points[distances <= self.radius + max_distance],
            points[distances > self.radius],
        )


def build_tree(sample: np.ndarray, max_distance: int, leaf_size: int) -> Node | None:
    """Build a tree with at most ``leaf_size`` sample points per leaf where splits allow. Leaves are ``None``."""
    node = (
        _find_best_split(sample, max_distance, _MAX_SHARD_BRANCH_FRACTION)
        if len(sample) > leaf_size
        else None
    )
    if node is None:
        return None
    return Node(
        node.vantage,
        node.radius,
        *(
            build_tree(subset, max_distance, leaf_size)
            for subset in node.divide(sample, max_distance)
        ),
    )


def route_to_leaves(
    tree: Node | None, points: np.ndarray, max_distance: int, path: str = ""
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield the path and points of each non-empty leaf. Every close pair shares at least one leaf."""
    if tree is None:
        yield path, points
        return
    for direction, branch, subset in zip(
        "io", (tree.inside, tree.outside), tree.divide(points, max_distance)
    ):
        if len(subset):
            yield from route_to_leaves(branch, subset, max_distance, path + direction)


def find_close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair of distinct points within ``max_distance`` at least once, in batches of bounded size."""
    node = (
        _find_best_split(points, max_distance, _MAX_BRANCH_FRACTION)
        if len(points) > _LEAF_POINTS
        else None
    )
    if node:
        for subset in node.divide(points, max_distance):
            yield from find_close_pairs(subset, max_distance)
        return
    tile_rows = max(_PAIRS_PER_TILE // max(len(points), 1), 1)
    for start in range(0, len(points), tile_rows):
        remaining = points[start:]
        match_indices = np.flatnonzero(
            np.bitwise_count(remaining[:tile_rows, None] ^ remaining) <= max_distance
        )
        rows, columns = np.divmod(match_indices, len(remaining))
        if (is_pair := rows < columns).any():
            yield remaining[rows[is_pair]], remaining[columns[is_pair]]


def _find_best_split(
    points: np.ndarray, max_distance: int, max_branch_fraction: float
) -> Node | None:
    """Minimize the larger branch over a few vantage points and all radii. Return ``None`` if it is still too large."""
    best_node = None
    size_limit = max_branch_fraction * len(points)
    for vantage in points[
        len(points) // (2 * _VANTAGE_TRIALS) :: len(points) // _VANTAGE_TRIALS + 1
    ]:
        cumulative_counts = np.cumsum(
            np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + max_distance)
        )
        larger_branch_sizes = np.maximum(
            cumulative_counts[max_distance:], len(points) - cumulative_counts[:65]
        )
        if larger_branch_sizes.min() < size_limit:
            best_node = Node(vantage, int(larger_branch_sizes.argmin()))
            size_limit = larger_branch_sizes.min()
    return best_node
