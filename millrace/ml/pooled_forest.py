"""Random forests for large datasets, trained with one pass per level across all trees.

MLlib stores a bootstrap count per row and tree, and traverses each tree once per row. Here each row is reduced to its
binned features and label, and bootstrap counts are regenerated from a seed in every pass. Rows with identical bins
form a cell, which traverses the tree once with its summed counts and labels. Each row still has an independent Poisson
count per tree; for rows with identical bins and label, only the sum is sampled, which is also Poisson distributed.
The mean of a 0/1 label is a class probability.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from millrace.execution import settle
from millrace.functions.sampling import SEED
from millrace.ml.leafwise import compute_bin_edges
from millrace.operators.matrices import pack_rows, to_lists, to_matrix, unpack_rows
from millrace.operators.passes import PARTIAL, tree_sum_and_finalize, serialize_partial

# Inverse CDF lookup table that maps a uniform 16-bit integer to a Poisson(1) count.
_CHANCES = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
_COUNTS = np.searchsorted(_CHANCES, (np.arange(2**16) + 0.5) / 2**16).astype(np.float64)

_BLOCKS = (
    "seed bigint, cells array<binary>, starts binary, labels binary, copies binary"
)
_BATCHES_PER_BLOCK = 16


class ForestParams(NamedTuple):
    """Forest hyperparameters. A split considers `split_features` random features and needs `leaf_rows` samples per child."""

    trees: int
    max_depth: int
    bins: int
    split_features: int
    leaf_rows: int
    by_entropy: bool = False
    bootstrap: bool = True

    @property
    def histogram_bins(self) -> int:
        """The total number of histogram bins at the deepest level, which every task holds in memory."""
        return self.trees * 2**self.max_depth // 2 * self.split_features * self.bins


class _TreeLevel(NamedTuple):
    """The split feature and the left child's last bin, indexed by tree and node. Node n has children 2n and 2n + 1."""

    feature: np.ndarray
    last_bin: np.ndarray


def fit_forest_predictor(
    train_df: DataFrame, size: int, features: Sequence[str], forest: ForestParams
) -> Column:
    """Fit a forest of depth at least 1 on `size` rows with a `label` column and return its mean prediction column."""
    return fit_forest_predictors(train_df, size, features, [forest])[0]


def fit_forest_predictors(
    train_df: DataFrame,
    size: int,
    features: Sequence[str],
    forests: Sequence[ForestParams],
) -> Column:
    """Return an array column with one prediction per forest. Rows are aggregated once, so `bins` must be equal."""
    values, [max_bins] = array(*(col(name).cast("double") for name in features)), {
        forest.bins for forest in forests
    }
    bin_edges = compute_bin_edges(
        train_df.select(values.alias("values"), lit(1).alias("weight")), size, max_bins
    )

    @arrow_udf("binary")
    def encode_cell(rows: pa.Array) -> pa.Array:
        return pack_rows(_bin_features(bin_edges, rows))

    # Rebalancing co-locates the rows of a cell while allowing a skewed cell to be split across tasks.
    rebalanced_df = train_df.select(encode_cell(values).alias("cell"), "label").hint(
        "rebalance", "cell"
    )
    sorted_df = rebalanced_df.sortWithinPartitions(xxhash64("cell"), "label", "cell")
    blocks_df = settle(
        sorted_df.withColumn("row_no", monotonically_increasing_id()).mapInArrow(
            _serialize_blocks, _BLOCKS
        )
    )
    fitted_forests = [
        _grow_forest(blocks_df, len(features), forest) for forest in forests
    ]

    @arrow_udf("array<double>")
    def predict(rows: pa.Array) -> pa.Array:
        encoded = pack_rows(_bin_features(bin_edges, rows)).dictionary_encode()
        cells = unpack_rows(encoded.dictionary)
        offsets = np.arange(len(cells)) * cells.shape[1]
        predictions = []
        for levels, means in fitted_forests:
            tree_predictions = (
                leaf_means[_traverse_tree(levels, tree, cells, offsets)]
                for tree, leaf_means in enumerate(means)
            )
            predictions.append(sum(tree_predictions) / len(means))
        return to_lists(np.column_stack(predictions)[encoded.indices.to_numpy()])

    return predict(values)


def _grow_forest(
    blocks_df: DataFrame, features: int, forest: ForestParams
) -> tuple[list[_TreeLevel], np.ndarray]:
    """Grow a forest level by level, returning its levels and the mean label per tree and leaf."""
    rng = np.random.default_rng(SEED)
    levels = []
    num_partitions = blocks_df.rdd.getNumPartitions()
    is_open = np.ones((forest.trees, 1), bool)
    for _ in range(forest.max_depth):
        candidate_features = np.sort(
            rng.random((*is_open.shape, features)).argsort()[
                :, :, : forest.split_features
            ]
        )
        histograms_df = blocks_df.mapInArrow(
            partial(_histograms, tuple(levels), candidate_features, forest), PARTIAL
        )
        splits = tree_sum_and_finalize(
            histograms_df,
            num_partitions,
            partial(_find_best_splits, forest, candidate_features, is_open),
        ).reshape(*is_open.shape, -1)
        levels.append(
            _TreeLevel(
                splits[:, :, 0].astype(np.int64), splits[:, :, 1].astype(np.int64)
            )
        )
        is_open = (splits[:, :, 2] > 0).repeat(2, axis=1)
        means = splits[:, :, 3:].reshape(forest.trees, -1)
    return levels, means


def _bin_features(bin_edges: Sequence[np.ndarray], rows: pa.Array) -> np.ndarray:
    bins = [
        np.searchsorted(edges[:-1], column)
        for edges, column in zip(bin_edges, to_matrix(rows).T, strict=True)
    ]
    return np.column_stack(bins).astype(np.min_scalar_type(max(map(len, bin_edges))))


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run-length encode sorted rows into blocks of distinct cells, label offsets, distinct labels and their counts."""
    for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)):
        packed_cells = table["cell"].combine_chunks()
        labels = table["label"].to_numpy().astype(np.float64)
        cells = unpack_rows(packed_cells)
        is_new_cell = np.append(True, (cells[1:] != cells[:-1]).any(axis=1))
        run_starts = np.flatnonzero(
            is_new_cell | np.append(True, labels[1:] != labels[:-1])
        )
        cell_starts = np.flatnonzero(is_new_cell[run_starts]).astype(np.int32)
        yield pa.record_batch(
            {
                "seed": [table["row_no"][0].as_py()],
                "cells": pa.ListArray.from_arrays(
                    [0, len(cell_starts)], packed_cells.filter(is_new_cell)
                ),
                "starts": [cell_starts.tobytes()],
                "labels": [labels[run_starts].tobytes()],
                "copies": [
                    np.diff(run_starts, append=len(labels)).astype(np.int32).tobytes()
                ],
            }
        )


def _traverse_tree(
    levels: Sequence[_TreeLevel], tree: int, cells: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the node each cell reaches in a tree, given the cells' row offsets in the flattened matrix."""
    node = np.zeros(len(offsets), np.int64)
    for feature, last_bin in levels:
        node = 2 * node + (
            cells.take(offsets + feature[tree].take(node)) > last_bin[tree].take(node)
        )
    return node


def _draw_bootstrap_counts(
    rng: np.random.Generator, copies: np.ndarray, duplicate_indices: np.ndarray
) -> np.ndarray:
    """Sample one tree's bootstrap count per group of identical rows. `duplicate_indices` marks where `copies` > 1."""
    counts = _COUNTS.take(rng.integers(2**16, size=len(copies), dtype=np.uint16))
    counts[duplicate_indices] = rng.poisson(copies[duplicate_indices])
    return counts


def _histograms(
    levels: Sequence[_TreeLevel],
    offered: np.ndarray,
    forest: ForestParams,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate sample counts and label sums by tree, node, candidate feature and bin."""
    (num_trees, num_nodes, num_candidates), num_bins = offered.shape, forest.bins
    totals = np.zeros((2, num_trees, num_candidates, num_nodes * num_bins))
    for block in (block for batch in batches for block in batch.to_struct_array()):
        cells = unpack_rows(block["cells"].values)
        labels = np.frombuffer(block["labels"].as_py())
        cell_starts, copies = (
            np.frombuffer(block[name].as_py(), np.int32)
            for name in ("starts", "copies")
        )
        rng = np.random.default_rng([SEED, block["seed"].as_py()])
        duplicate_indices = np.flatnonzero(copies > 1)
        for tree in range(num_trees):
            counts = (
                _draw_bootstrap_counts(rng, copies, duplicate_indices)
                if forest.bootstrap
                else copies
            )
            cell_stats = np.add.reduceat(counts, cell_starts), np.add.reduceat(
                counts * labels, cell_starts
            )
            in_bag = np.flatnonzero(cell_stats[0] > 0)
            node = _traverse_tree(
                levels, tree, cells, offsets := in_bag * cells.shape[1]
            )
            node_offsets, cell_stats = node * num_bins, [
                stat.take(in_bag) for stat in cell_stats
            ]
            for candidate_idx, feature in enumerate(offered[tree].T):
                bin_indices = node_offsets + cells.take(offsets + feature.take(node))
                for sums, stat in zip(
                    totals[:, tree, candidate_idx], cell_stats, strict=True
                ):
                    sums += np.bincount(bin_indices, stat, len(sums))
    yield serialize_partial(
        totals.reshape(2, num_trees, num_candidates, num_nodes, num_bins).swapaxes(2, 3)
    )


def _find_best_splits(
    forest: ForestParams,
    offered: np.ndarray,
    is_open: np.ndarray,
    histograms: np.ndarray,
) -> np.ndarray:
    """Return the best split per tree and node: its feature, last left bin, whether to split, and the child means.

    A leaf routes all its rows to the left child, which is not split further. For a 0/1 label, squared error is
    equivalent to Gini impurity.
    """
    left, num_bins = (
        histograms.reshape(2, *offered.shape, forest.bins).cumsum(axis=4),
        forest.bins,
    )
    left, right = (
        side.reshape(2, *is_open.shape, -1) for side in (left, left[..., -1:] - left)
    )
    is_valid = (np.minimum(left[0], right[0]) >= forest.leaf_rows) & is_open[:, :, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(
            is_valid,
            left[0] * right[0] * (left[1] / left[0] - right[1] / right[0]) ** 2,
            0.0,
        )
    if forest.by_entropy:
        gain = np.where(
            gain > 0, _entropy(*left + right) - _entropy(*left) - _entropy(*right), 0.0
        )
    should_split = gain.max(axis=2) > 0
    best, (tree, node) = np.where(
        should_split, gain.argmax(axis=2), num_bins - 1
    ), np.indices(is_open.shape)
    means = (
        side[1, tree, node, best] / np.maximum(side[0, tree, node, best], 1)
        for side in (left, right)
    )
    return np.stack(
        [offered[tree, node, best // num_bins], best % num_bins, should_split, *means],
        axis=2,
    )


def _entropy(samples: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return the entropy of a 0/1 label multiplied by the sample count."""
    total_term, *class_terms = (
        count * np.log(np.maximum(count, 1))
        for count in (samples, positives, samples - positives)
    )
    return total_term - sum(class_terms)
