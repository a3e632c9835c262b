"""K-d tree partitioning of a vector space into cells with roughly equal row counts, for use as a shuffle key."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from millrace.functions.sampling import is_sampled
from millrace.operators.matrices import pieces, to_matrix

SAMPLES_PER_BOX = 16

# Maximum number of values collected to choose split points. Beyond this, cells get larger rather than more numerous.
SAMPLE_VALUES = 2**22


@dataclass(frozen=True)
class KDTree:
    """An array-backed k-d tree of axis-aligned bounding boxes, whose leaves are the cells.

    Node s is the root for search s and covers the whole space. A node is split along `axis` into the children `lower`
    and `lower + 1`; a negative `lower` marks a leaf. `low` and `high` are the corners of its bounding box.
    """

    axis: np.ndarray
    lower: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def cell_of(self, search_ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        nodes = search_ids.astype(np.int64)
        while len(indices := np.flatnonzero(self.lower[nodes] >= 0)):
            lower = self.lower[nodes[indices]]
            axis = self.axis[nodes[indices]]
            nodes[indices] = lower + (points[indices, axis] > self.high[lower, axis])
        return nodes

    def cells_within(
        self, search_ids: np.ndarray, points: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Find all cells within each point's radius, returned as a 2 x n array of point indices and cell IDs."""
        indices, nodes, matches = (
            np.arange(len(points)),
            search_ids.astype(np.int64),
            [],
        )
        while len(indices):
            distances = [
                self._gap(points[indices[chunk]], nodes[chunk])
                for chunk in pieces(len(indices), points.shape[1])
            ]
            in_range = np.concatenate(distances) <= radii[indices]
            is_leaf = self.lower[nodes] < 0
            matches.append([indices[in_range & is_leaf], nodes[in_range & is_leaf]])
            lower = self.lower[nodes[in_range & ~is_leaf]]
            indices, nodes = np.tile(indices[in_range & ~is_leaf], 2), np.concatenate(
                [lower, lower + 1]
            )
        return np.hstack(matches)

    def _gap(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            points - np.clip(points, self.low[nodes], self.high[nodes]), axis=1
        )


def fit_kd_tree(
    points: DataFrame,
    row_count: int,
    num_searches: int,
    dimensions: int,
    rows_per_cell: int,
) -> KDTree:
    """Fit a k-d tree to a bounded sample of (`search`, `id`, `vector`) rows, similar to range partitioning."""
    fraction = min(
        SAMPLES_PER_BOX / rows_per_cell,
        SAMPLE_VALUES / (dimensions * max(row_count, 1)),
    )
    sample = (
        points.filter(is_sampled("search", "id", share=fraction))
        .select("search", "vector")
        .toArrow()
    )
    vectors = (
        to_matrix(sample["vector"]) if sample.num_rows else np.empty((0, dimensions))
    )
    unbounded = np.full(dimensions, np.inf)
    nodes = [
        (vectors[sample["search"].to_numpy() == search_id], -unbounded, unbounded)
        for search_id in range(num_searches)
    ]
    axes, lower_children = [], []
    while len(axes) < len(nodes):
        node_points, low, high = nodes[len(axes)]
        if (
            len(node_points) <= 1.5 * SAMPLES_PER_BOX
            or not np.ptp(node_points, axis=0).any()
        ):
            axes.append(0)
            lower_children.append(-1)
            continue
        axis, threshold = _find_median_split(node_points)
        axes.append(axis)
        lower_children.append(len(nodes))
        axis_mask = np.arange(dimensions) == axis
        is_below = node_points[:, axis] <= threshold
        nodes.append((node_points[is_below], low, np.where(axis_mask, threshold, high)))
        nodes.append(
            (node_points[~is_below], np.where(axis_mask, threshold, low), high)
        )
    _, lows, highs = zip(*nodes, strict=True)
    return KDTree(
        np.array(axes), np.array(lower_children), np.array(lows), np.array(highs)
    )


def _find_median_split(points: np.ndarray) -> tuple[int, float]:
    """Return the highest-variance axis and a threshold between the two distinct values closest to its median."""
    axis = int(np.argmax(np.where(np.ptp(points, axis=0) > 0, points.var(axis=0), -1)))
    values = np.sort(points[:, axis])
    candidates = np.flatnonzero(values[:-1] < values[1:])
    split_index = candidates[np.argmin(np.abs(candidates - len(values) / 2))]
    midpoint = (values[split_index] + values[split_index + 1]) / 2
    return axis, midpoint if midpoint < values[split_index + 1] else values[split_index]
