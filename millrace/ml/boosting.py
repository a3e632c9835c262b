"""Gradient-boosted regression trees for many hyperparameter settings and data splits, fitted in shared passes.

MLlib starts a job for each level of each tree of each fit, so a hyperparameter search needs tens of thousands of jobs.
Here one pass over the partitioned rows aggregates the current level's histograms for all fits, so a search takes as
many passes as its longest fit. The algorithm is the same at every data size: start from the mean, then fit each tree
to the residuals to reduce the squared error. Large histograms are aggregated and evaluated on the executors, which
return only the best splits.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, arrow_udf, percentile_approx, posexplode

from millrace.execution import task_count
from millrace.operators.matrices import to_matrix
from millrace.sources.folders import Folder
from millrace.workspace import ensure_shared_folder

BINS = 64

# Checkpoint interval, in tree levels. Each pass reapplies the levels added since the last checkpoint.
_STEPS_PER_SAVE = 16
_KEPT = StorageLevel.MEMORY_AND_DISK

# Histograms with up to this many bins across all tasks are collected to the driver, which is faster than a shuffle.
COLLECTED_BINS = 2**13

# Target number of bins, across all map tasks' histograms, that one reduce task aggregates and evaluates.
_JUDGED_BINS = 2**21

# Gains within this relative tolerance are treated as tied; ties go to the lowest feature and bin index.
_TIE_MARGIN = 1e-9


class BoostingParams(NamedTuple):
    """Hyperparameters for gradient-boosted trees; `leaf_rows` is the minimum weighted row count per leaf."""

    max_depth: int
    trees: int
    learning_rate: float
    leaf_rows: int = 10


class _TreeLevel(NamedTuple):
    """One level of all current trees: each node's split condition, and each branch's next node and prediction delta."""

    feature: np.ndarray
    threshold: np.ndarray
    following: np.ndarray
    value: np.ndarray


class _Block(NamedTuple):
    """A batch of binned rows shared by all settings. Only `node` and `residual` are stored per setting."""

    bins: np.ndarray
    weight: np.ndarray
    node: np.ndarray
    residual: np.ndarray


class _SplitSelector(NamedTuple):
    """Selects splits. `leaf_rows` is each open node's minimum child weight, or infinity if it must not split."""

    feature_of_bin: np.ndarray
    leaf_rows: np.ndarray

    def best_splits(
        self, histograms: np.ndarray, first_node: int = 0
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best threshold bin, whether to split, and both children's weights and residual sums."""
        total = histograms[:, :, self.feature_of_bin == 0].sum(axis=2, keepdims=True)
        # The cumulative sum includes the node total once per preceding feature, so subtract that offset.
        left = histograms.cumsum(axis=2) - self.feature_of_bin * total
        right = total - left
        nodes = np.arange(histograms.shape[1])
        is_valid = (
            np.minimum(left[0], right[0]) >= self.leaf_rows[first_node + nodes, None]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(
                is_valid,
                left[0] * right[0] * (left[1] / left[0] - right[1] / right[0]) ** 2,
                0.0,
            )
        max_gain = gain.max(axis=1, keepdims=True)
        best_bins = np.argmax(gain >= max_gain * (1 - _TIE_MARGIN), axis=1)
        child_stats = np.stack(
            [left[:, nodes, best_bins], right[:, nodes, best_bins]], axis=2
        )
        return (
            best_bins,
            max_gain[:, 0] > 0,
            *np.where(max_gain > 0, child_stats, total),
        )


@dataclass(frozen=True)
class BoostedModels:
    """The fitted models. The fit for setting n on a given data split has index `split * len(settings) + n`."""

    fits: int
    steps: Sequence[_TreeLevel]

    def predict(self, fit_index: Column, features: Sequence[str]) -> Column:
        """Return each row's prediction from the model at `fit_index`."""

        @arrow_udf("double")
        def predict_batch(values: pa.Array) -> pa.Array:
            matrix = to_matrix(values)
            return pa.array(_apply_levels(self.steps, matrix[:, 0], matrix[:, 1:])[1])

        return predict_batch(
            array(self.fits + fit_index, *features).cast("array<double>")
        )


def fit_boosting(
    training_df: DataFrame,
    features: Sequence[str],
    settings: Sequence[BoostingParams],
    bins: int = BINS,
) -> BoostedModels:
    """Fit every setting on every `split` of a non-empty DataFrame with `weight` and `label` columns.

    Each feature has up to `bins` candidate thresholds, taken at evenly spaced quantiles of its distinct values.
    """
    ensure_shared_folder(training_df.sparkSession)
    state = _TrainingState(borders := _borders(training_df, features, bins), settings)
    num_tasks = task_count(
        training_df.sparkSession, training_df.count() * len(settings), 20_000
    )
    values = (
        array("split", "weight", "label", *features)
        .cast("array<double>")
        .alias("values")
    )
    packed_df = (
        training_df.select(values)
        .repartition(num_tasks)
        .mapInArrow(_pack_batches, "block binary")
    )
    # Use an RDD because training runs around a thousand short passes, and query planning would dominate each one.
    blocks = packed_df.rdd.map(
        partial(_init_block, borders, state.first_bins, len(settings))
    ).persist(_KEPT)
    steps, pending = [], []
    while len(state.open_fit):
        build_histograms = partial(
            _histograms,
            pending,
            state.fits,
            len(state.open_fit),
            len(state.feature_of_bin),
        )
        best_bins, *split_stats = _find_best_splits(
            blocks.map(build_histograms), num_tasks, state.judge()
        )
        steps.append(state.decide(best_bins, *split_stats))
        # Blocks store bin indices rather than raw feature values, so their thresholds must be bin indices too.
        pending = [
            *pending,
            steps[-1]._replace(threshold=np.pad(best_bins, (state.fits, 0))),
        ]
        if len(pending) == _STEPS_PER_SAVE:
            blocks = _checkpoint_blocks(
                training_df.sparkSession,
                blocks,
                partial(_update_block, pending, state.finished),
            )
            pending = []
    _release_blocks(training_df.sparkSession, blocks)
    return BoostedModels(state.fits, steps)


def _find_best_splits(
    histograms: RDD, num_tasks: int, judge: _SplitSelector
) -> Sequence[np.ndarray]:
    """Aggregate block histograms and select each open node's best split, partitioning large inputs by node range."""
    nodes = len(judge.leaf_rows)
    bins = len(judge.feature_of_bin)
    if num_tasks * nodes * bins <= COLLECTED_BINS:
        return judge.best_splits(histograms.reduce(np.add).reshape(2, nodes, bins))
    nodes_per_partition = 1 + _JUDGED_BINS // (num_tasks * bins)
    offsets = range(0, nodes, nodes_per_partition)

    def sum_and_slice(
        partition: Iterable[np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        return enumerate(
            np.split(
                sum(partition, np.zeros((2, nodes * bins))).reshape(2, nodes, bins),
                offsets[1:],
                axis=1,
            )
        )

    def select_splits(
        partition_id: int, parts: Iterable[tuple[int, np.ndarray]]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        yield judge.best_splits(sum(part for _, part in parts), offsets[partition_id])

    splits = (
        histograms.mapPartitions(sum_and_slice)
        .partitionBy(len(offsets), int)
        .mapPartitionsWithIndex(select_splits)
        .collect()
    )
    return [np.concatenate(parts) for parts in zip(*splits, strict=True)]


def _checkpoint_blocks(
    spark: SparkSession, blocks: RDD, update: Callable[[_Block], _Block]
) -> RDD:
    updated = blocks.map(update).persist(_KEPT)
    updated.checkpoint()
    updated.count()
    _release_blocks(spark, blocks)
    return updated


def _release_blocks(spark: SparkSession, blocks: RDD) -> None:
    """Unpersist the blocks and delete any checkpoint that `_checkpoint_blocks` wrote for them."""
    blocks.unpersist()
    if checkpoint_path := blocks.getCheckpointFile():
        Folder(spark, checkpoint_path).remove()


def _borders(training_df: DataFrame, features: Sequence[str], bins: int) -> np.ndarray:
    """Return each bin's inclusive upper bound by data split and feature, padded with infinity."""
    distinct_df = training_df.select(
        "split", posexplode(array(*features).cast("array<double>"))
    ).distinct()
    quantiles_df = distinct_df.groupBy("split", "pos").agg(
        percentile_approx("col", [(n + 0.5) / bins for n in range(bins)])
    )
    bin_edges = [
        (split, feature, np.unique(quantiles)[: bins - 1])
        for split, feature, quantiles in quantiles_df.collect()
    ]
    borders = np.full(
        (max(split for split, *_ in bin_edges) + 1, len(features), bins), np.inf
    )
    for split, feature, edges in bin_edges:
        borders[split, feature, : len(edges)] = edges
    return borders


def _apply_levels(
    steps: Sequence[_TreeLevel], node: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Route rows through the tree levels and return their final nodes and cumulative prediction deltas."""
    node, delta = node.astype(np.int64), np.zeros(node.shape)
    flat_values = values.ravel()
    row_offsets = np.arange(len(values)) * values.shape[1]
    for feature, threshold, next_node, value in steps:
        branch = 2 * node + (
            flat_values.take(row_offsets + feature.take(node)) > threshold.take(node)
        )
        node = next_node.take(branch)
        delta = delta + value.take(branch)
    return node, delta


def _update_block(
    steps: Sequence[_TreeLevel], finished: np.ndarray, block: _Block
) -> _Block:
    """Apply tree levels to a block and drop the settings that have finished training on all its rows."""
    node, delta = _apply_levels(steps, block.node, block.bins)
    is_active = ~np.isin(node, finished).all(axis=1)
    return block._replace(
        node=node[is_active].astype(np.int32),
        residual=(block.residual - delta)[is_active],
    )


def _histograms(
    pending: Sequence[_TreeLevel], first_open: int, nodes: int, bins: int, block: _Block
) -> np.ndarray:
    """Return the sums of weights and weighted residuals for each bin of each open node."""
    node, delta = _apply_levels(pending, block.node, block.bins)
    _, row = open_indices = np.nonzero(node >= first_open)
    flat_bins = np.add(
        block.bins.take(row, 0).T, (node[open_indices] - first_open) * bins, order="C"
    ).ravel()
    row_stats = (
        block.weight[row],
        block.weight[row] * (block.residual - delta)[open_indices],
    )
    return np.array(
        [
            np.bincount(flat_bins, np.tile(stat, block.bins.shape[1]), nodes * bins)
            for stat in row_stats
        ]
    )


class _TrainingState:
    """Tracks the progress of each fit. Node f holds the rows of fit f awaiting its next tree; open nodes come after.

    Bins are numbered consecutively across features, so one histogram covers all of them. Every fit starts with a
    single-leaf tree at a learning rate of 1, which predicts the mean.
    """

    def __init__(self, borders: np.ndarray, settings: Sequence[BoostingParams]) -> None:
        self._max_depth, self._trees, self._rate, self._leaf_rows = np.tile(
            np.array(settings).T, len(borders)
        )
        self._borders = np.repeat(borders, len(settings), axis=0)
        self.fits = len(self._borders)
        used_bins = (
            np.arange(borders.shape[2])
            <= np.isfinite(borders).sum(axis=2).max(axis=0)[:, None]
        )
        self.feature_of_bin, self._place_of_bin = np.nonzero(used_bins)
        self.first_bins, self.open_fit = np.flatnonzero(
            self._place_of_bin == 0
        ), np.arange(self.fits)
        self._grown, self._depth = np.full(self.fits, -1), np.zeros(self.fits, np.int64)

    @property
    def finished(self) -> np.ndarray:
        """Indices of the fits that have built all their trees."""
        return np.flatnonzero(self._grown >= self._trees)

    def judge(self) -> _SplitSelector:
        """Return the split selector for the current open nodes."""
        return _SplitSelector(
            self.feature_of_bin,
            np.where(self._grown < 0, np.inf, self._leaf_rows)[self.open_fit],
        )

    def decide(
        self,
        best_bins: np.ndarray,
        should_split: np.ndarray,
        weights: np.ndarray,
        residual_sums: np.ndarray,
    ) -> _TreeLevel:
        """Apply the selected splits to the open nodes, start new trees after completed ones, and return the level."""
        fit = self.open_fit
        can_grow = should_split & (self._depth[fit] + 1 < self._max_depth[fit])
        stays_open = can_grow[:, None] & (weights >= 2 * self._leaf_rows[fit, None])
        learning_rate = np.where(self._grown < 0, 1.0, self._rate)[fit, None]
        value = np.where(
            stays_open,
            0.0,
            learning_rate * residual_sums / np.where(weights > 0, weights, 1),
        )

        child_fits = fit[np.nonzero(stays_open)[0]]
        completed_tree_fits = np.setdiff1d(fit, child_fits)
        self._depth += 1
        self._depth[completed_tree_fits] = 0
        self._grown[completed_tree_fits] += 1
        root_fits = np.setdiff1d(completed_tree_fits, self.finished)
        next_node_by_fit = np.arange(self.fits)
        next_node_by_fit[root_fits] = self.fits + np.arange(len(root_fits))
        next_node = np.repeat(
            np.concatenate([next_node_by_fit, next_node_by_fit[fit]])[:, None],
            2,
            axis=1,
        )
        next_node[self.fits :][stays_open] = (
            self.fits + len(root_fits) + np.arange(len(child_fits))
        )
        self.open_fit = np.concatenate([root_fits, child_fits])

        feature = self.feature_of_bin[best_bins]
        threshold = self._borders[fit, feature, self._place_of_bin[best_bins]]
        padding = (self.fits, 0)
        return _TreeLevel(
            np.pad(feature, padding),
            np.pad(threshold, padding),
            next_node,
            np.pad(value, [padding, (0, 0)]),
        )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"block": [to_matrix(batch[0]).tobytes()]}) for batch in batches
    )


def _init_block(
    borders: np.ndarray, first_bins: np.ndarray, settings: int, packed: Row
) -> _Block:
    """Bin packed (split, weight, label, features) rows and assign each to its data split's root node per setting."""
    matrix = np.frombuffer(packed.block).reshape(-1, 3 + len(first_bins))
    split = matrix[:, 0].astype(np.int32)
    values = matrix[:, 3:]
    bins = [
        offset + (borders[split, n] < values[:, [n]]).sum(axis=1)
        for n, offset in enumerate(first_bins)
    ]
    roots = (len(borders) + split) * settings + np.arange(settings, dtype=np.int32)[
        :, None
    ]
    labels = np.tile(matrix[:, 2], (settings, 1))
    return _Block(
        np.column_stack(bins).astype(np.min_scalar_type(borders[0].size)),
        matrix[:, 1].copy(),
        roots,
        labels,
    )
