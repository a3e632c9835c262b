"""Brute-force reference implementations used to verify the distributed algorithms."""

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def pairwise_distances(queries: np.ndarray, examples: np.ndarray) -> np.ndarray:
    return np.array(
        [np.sqrt(((examples - query) ** 2).sum(axis=1)) for query in queries]
    )


def nearest_indices(
    distances: np.ndarray, ids: np.ndarray, count: int, mask: np.ndarray | None = None
) -> np.ndarray:
    """Return the indices of the `count` nearest examples, ordered by rounded distance, then id."""
    order = np.lexsort((ids, np.round(distances, 9)))
    return (order if mask is None else order[mask[order]])[:count]


def dbscan(
    ids: np.ndarray, distances: np.ndarray, radius: float, min_neighbours: int
) -> list[tuple]:
    """Return each point's neighbour count, point type and cluster id (the smallest core id, or None for noise)."""
    adjacency = (distances <= radius) & ~np.eye(len(ids), dtype=bool)
    is_core = adjacency.sum(axis=1) >= min_neighbours
    cluster_ids = {}
    for start in np.argsort(ids):
        frontier = [start] if is_core[start] and start not in cluster_ids else []
        while frontier:
            cluster_ids.update(dict.fromkeys(frontier, int(ids[start])))
            frontier = [
                neighbour
                for neighbour in np.flatnonzero(
                    adjacency[frontier].any(axis=0) & is_core
                )
                if neighbour not in cluster_ids
            ]
    results = []
    for point, is_neighbour in enumerate(adjacency):
        adjacent_clusters = [
            cluster_ids[neighbour]
            for neighbour in np.flatnonzero(is_neighbour & is_core)
        ]
        point_type = (
            "core" if is_core[point] else "border" if adjacent_clusters else "noise"
        )
        results.append(
            (
                int(is_neighbour.sum()),
                point_type,
                cluster_ids.get(point, min(adjacent_clusters, default=None)),
            )
        )
    return results


def adjusted_rand_index(labels_a: Sequence, labels_b: Sequence) -> float:
    def count_pairs(labels: Sequence) -> int:
        return sum(math.comb(size, 2) for size in Counter(labels).values())

    expected_index = Fraction(
        count_pairs(labels_a) * count_pairs(labels_b),
        max(math.comb(len(labels_a), 2), 1),
    )
    denominator = (
        Fraction(count_pairs(labels_a) + count_pairs(labels_b), 2) - expected_index
    )
    return (
        float(
            (count_pairs(list(zip(labels_a, labels_b, strict=True))) - expected_index)
            / denominator
        )
        if denominator
        else 1.0
    )


def build_gini_tree(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    levels: int,
    node_id: int = 0,
) -> list[tuple]:
    """Build a decision tree by exhaustive threshold search and return one row per node."""
    n_samples = len(labels)
    n_positive = int(labels.sum())
    depth = (node_id + 1).bit_length() - 1
    purity = max(n_positive, n_samples - n_positive) / n_samples
    splits = []
    for feature in (
        range(len(feature_names))
        if depth < levels and n_samples > 2 and purity < 0.99
        else ()
    ):
        distinct_values = np.unique(features[:, feature])
        for threshold in (distinct_values[:-1] + distinct_values[1:]) / 2:
            child_labels = (
                labels[features[:, feature] > threshold],
                labels[features[:, feature] <= threshold],
            )
            splits.append(
                (
                    sum(2 * child.sum() * (1 - child.mean()) for child in child_labels)
                    / n_samples,
                    feature,
                    threshold,
                )
            )
    node_stats = (n_samples, int(2 * n_positive > n_samples), purity)
    if not splits:
        return [(node_id, depth, None, None, *node_stats)]
    min_impurity = min(splits)[0]
    feature, threshold = min(
        split[1:] for split in splits if split[0] <= min_impurity + 1e-12
    )
    is_above = features[:, feature] > threshold
    return [
        (node_id, depth, feature_names[feature], float(threshold), *node_stats),
        *build_gini_tree(
            features[is_above], labels[is_above], feature_names, levels, 2 * node_id + 1
        ),
        *build_gini_tree(
            features[~is_above],
            labels[~is_above],
            feature_names,
            levels,
            2 * node_id + 2,
        ),
    ]


def convolve(image: np.ndarray, kernels: np.ndarray, stride: int = 1) -> np.ndarray:
    """Convolve a (row, column, channel) image one position at a time, without padding."""
    kernel_size = len(kernels)
    starts = range(0, len(image) - kernel_size + 1, stride)
    return np.array(
        [
            [
                np.tensordot(
                    image[r : r + kernel_size, c : c + kernel_size], kernels, 3
                )
                for c in starts
            ]
            for r in starts
        ]
    )


def relu_max_pool(image: np.ndarray) -> np.ndarray:
    return (
        np.maximum(image, 0)
        .reshape(len(image) // 2, 2, len(image) // 2, 2, -1)
        .max(axis=(1, 3))
    )


def _round_half_up(value: Fraction) -> int:
    return math.floor(value + Fraction(1, 2))


def _resize_bilinear(image: np.ndarray, height: int, width: int) -> np.ndarray:
    def interpolation_weights(
        old_size: int, new_size: int
    ) -> list[list[tuple[int, Fraction]]]:
        centres = (
            min(
                max(Fraction((2 * n + 1) * old_size, 2 * new_size) - Fraction(1, 2), 0),
                old_size - 1,
            )
            for n in range(new_size)
        )
        return [
            [(math.floor(centre), 1 - centre % 1), (math.ceil(centre), centre % 1)]
            for centre in centres
        ]

    row_weights = interpolation_weights(image.shape[0], height)
    column_weights = interpolation_weights(image.shape[1], width)
    return np.array(
        [
            [
                _round_half_up(
                    sum(a * b * int(image[r, c]) for r, a in row for c, b in column)
                )
                for column in column_weights
            ]
            for row in row_weights
        ]
    )


def normalise_photo(height: int, width: int, pixels: Sequence[int]) -> list[int]:
    """Normalise a photo to 28x28 pixels using exact rational arithmetic."""
    resized = _resize_bilinear(255 - np.array(pixels).reshape(height, width), 28, 28)

    def between_class_variance(threshold: int) -> Fraction:
        dark = resized[resized <= threshold]
        light = resized[resized > threshold]
        return (
            len(dark)
            * len(light)
            * (
                Fraction(int(dark.sum()), len(dark))
                - Fraction(int(light.sum()), len(light))
            )
            ** 2
        )

    canvas = np.zeros((28, 28), int)
    if resized.min() < resized.max():
        foreground = 255 * (
            resized
            > max(range(resized.min(), resized.max()), key=between_class_variance)
        )
        rows = np.flatnonzero(foreground.any(axis=1))
        columns = np.flatnonzero(foreground.any(axis=0))
        foreground = foreground[rows[0] : rows[-1] + 1, columns[0] : columns[-1] + 1]
        foreground = _resize_bilinear(
            foreground,
            *(
                max(1, _round_half_up(Fraction(20 * side, max(foreground.shape))))
                for side in foreground.shape
            )
        )
        coords = np.argwhere(foreground) + [
            math.ceil((28 - side) / 2) for side in foreground.shape
        ]
        intensities = foreground[foreground > 0]
        for coord, intensity in zip(coords, intensities, strict=True):
            row, column = coord + [
                _round_half_up(14 - Fraction(int(moment), int(intensities.sum())))
                for moment in intensities @ coords
            ]
            if 0 <= row < 28 and 0 <= column < 28:
                canvas[row, column] = intensity
    return canvas.ravel().tolist()
