"""Residual histograms that are recomputed for each tree, covering many of its splits per pass.

On a large table, successive trees partition the rows into more regions than `region_histograms` can hold. Here the
residuals are cached with the rows on the executors, and the driver holds the histograms of only one tree.

Each leaf is a box: one bin range per feature. Launching a pass costs more than the aggregation itself, so each pass
computes the requested split and speculatively prefetches those likely to follow. A box without a histogram is predicted
to split where it did in an earlier tree, or otherwise where it would if the features were independent. Predictions only
determine what is prefetched: a miss costs an extra pass but never changes the result.
"""

import heapq
import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from millrace.operators.matrices import to_matrix
from millrace.operators.passes import FAN_IN
from millrace.workspace import ensure_shared_folder

# Maximum number of boxes whose best split is cached for later trees.
REMEMBERED_BOXES = 20_000

# Each pass subtracts the pending trees from the residuals; once this many accumulate, the rows are cached again.
CACHE_TREES = 4
CHECKPOINT_TREES = 25 * CACHE_TREES

# Features with few bins are aggregated together, in bundles of up to this many bin combinations.
_BUNDLE_CODES = 1024

# The inclusive (first, last) bin range of each feature, flattened.
type _Box = tuple[int, ...]

# (leaf, feature, threshold), where the threshold is the last feature-local bin that stays in the leaf.
type _Split = tuple[int, int, int]


class BoxHistograms:
    """Residual histograms for a tree's leaves, with the same interface as `RegionHistograms`.

    Attributes:
        passes: number of passes made over the data.
    """

    def __init__(
        self,
        rows: DataFrame,
        feature_of_bin: np.ndarray,
        leaves: int,
        best_split: Callable[[np.ndarray], tuple[float, int]],
    ) -> None:
        """Cache rows whose `values` hold a weight, a residual sum and bins, for trees of up to `leaves` leaves."""
        self._feature_of_bin = feature_of_bin
        self._leaf_budget = leaves
        self._best_split = best_split
        sizes = np.bincount(feature_of_bin)
        self._whole = tuple(
            np.column_stack([sizes.cumsum() - sizes, sizes.cumsum() - 1])
            .ravel()
            .tolist()
        )
        self._rows = _CachedBlocks(rows, sizes)
        self._earlier = {}
        [self._root], self.passes = self._rows.measure([], [0]), 1

    def root(self) -> np.ndarray:
        """Start a tree with all rows in leaf 0, and return that leaf's weight and residual sum per bin."""
        self._leaves, self._splits, self._measured = (
            [self._whole],
            [],
            {self._whole: self._root},
        )
        return self._root

    def split(
        self, leaf: int, split_bins: Sequence[int], histogram: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Move the rows above `split_bins[leaf]` to a new leaf, and return the histograms of both children."""
        lower, upper = self._halves(self._leaves[leaf], split_bins[leaf])
        if lower not in self._measured or upper not in self._measured:
            self._measure_ahead(leaf, split_bins[leaf], histogram)
        self._leaves[leaf] = lower
        self._leaves.append(upper)
        self._splits.append(self._split_at(leaf, split_bins[leaf]))
        return self._measured[lower], self._measured[upper]

    def add_predictions(self, leaf_values: np.ndarray) -> None:
        """Finish the tree by subtracting each leaf's value from the residuals of its rows."""
        prediction_sums = leaf_values @ np.array(
            [self._measured[box][0] for box in self._leaves]
        )
        self._root = np.array([self._root[0], self._root[1] - prediction_sums])
        self._rows.add_tree(self._splits, leaf_values)
        for box, histogram in self._measured.items():
            self._earlier.pop(box, None)
            self._earlier[box] = self._best_split(histogram)
        for box in list(
            islice(self._earlier, max(0, len(self._earlier) - REMEMBERED_BOXES))
        ):
            del self._earlier[box]

    def close(self) -> None:
        """Unpersist the cached rows."""
        self._rows.close()

    def _halves(self, box: _Box, bin_idx: int) -> tuple[_Box, _Box]:
        pos = 2 * self._feature_of_bin[bin_idx]
        return (*box[: pos + 1], bin_idx, *box[pos + 2 :]), (
            *box[:pos],
            bin_idx + 1,
            *box[pos + 1 :],
        )

    def _split_at(self, leaf: int, bin_idx: int) -> _Split:
        feature = int(self._feature_of_bin[bin_idx])
        return leaf, feature, bin_idx - self._whole[2 * feature]

    def _measure_ahead(
        self, target_leaf: int, target_bin: int, histogram: np.ndarray
    ) -> None:
        """Grow the tree speculatively past its leaf limit and compute the new splits' histograms in one pass."""
        boxes = list(self._leaves)
        splits = list(self._splits)
        new_splits = {}
        heap = [
            self._offer(leaf, box, self._measured[box])
            for leaf, box in enumerate(boxes)
            if leaf != target_leaf
        ]
        heap = sorted([(-np.inf, target_leaf, target_bin, histogram), *heap])
        speculative_leaves: set[int] = set()
        for _ in range(2 * (self._leaf_budget - len(boxes))):
            neg_gain, leaf, bin_idx, parent_hist = heapq.heappop(heap)
            if neg_gain >= 0:
                break
            child_ids, children = (leaf, len(boxes)), self._halves(boxes[leaf], bin_idx)
            # Compute every split below a new one, since its upper child is the sum of that child's descendant leaves.
            if leaf in speculative_leaves or any(
                child not in self._measured for child in children
            ):
                new_splits[len(boxes)] = leaf, boxes[leaf], *children
                speculative_leaves.update(child_ids)
            splits.append(self._split_at(leaf, bin_idx))
            boxes[leaf] = children[0]
            boxes.append(children[1])
            for child_id, child, estimate in zip(
                child_ids,
                children,
                self._if_independent(parent_hist, bin_idx),
                strict=True,
            ):
                heapq.heappush(
                    heap,
                    self._offer(child_id, child, self._measured.get(child, estimate)),
                )

        self.passes += 1
        upper_hists = dict(
            zip(new_splits, self._rows.measure(splits, list(new_splits)), strict=True)
        )
        for child_id, (leaf, *_) in reversed(new_splits.items()):
            if leaf in upper_hists:
                upper_hists[leaf] += upper_hists[child_id]
        for child_id, (_, box, lower, upper) in new_splits.items():
            self._measured.setdefault(upper, upper_hists[child_id])
            self._measured.setdefault(
                lower, self._measured[box] - upper_hists[child_id]
            )

    def _offer(
        self, leaf: int, box: _Box, histogram: np.ndarray
    ) -> tuple[float, int, int, np.ndarray]:
        """Return a box's predicted split as a heap entry that sorts by descending gain."""
        use_cached_split = box in self._earlier and box not in self._measured
        gain, bin_idx = (
            self._earlier[box] if use_cached_split else self._best_split(histogram)
        )
        return -gain, leaf, bin_idx, histogram

    def _if_independent(
        self, histogram: np.ndarray, bin_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate both child histograms, assuming the split feature is independent of all other features."""
        pos = 2 * self._feature_of_bin[bin_idx]
        feature_bins = slice(self._whole[pos], self._whole[pos + 1] + 1)
        upper_bins = slice(bin_idx + 1, self._whole[pos + 1] + 1)
        (weight, residual), (upper_weight, upper_residual) = histogram[
            :, feature_bins
        ].sum(1), histogram[:, upper_bins].sum(1)
        fraction = upper_weight / max(weight, 1)
        upper = histogram * fraction
        upper[1] += histogram[0] * (
            (upper_residual - fraction * residual) / max(weight, 1)
        )
        upper[:, feature_bins] = 0
        upper[:, upper_bins] = histogram[:, upper_bins]
        return histogram - upper, upper


class _Block(NamedTuple):
    """One partition's rows. `bins` has an array of local bin indices per feature; `codes` has an array per bundle."""

    weights: np.ndarray
    residuals: np.ndarray
    bins: np.ndarray
    codes: np.ndarray

    def leaves(
        self, splits: Sequence[_Split], wanted: Iterable[int]
    ) -> dict[int, np.ndarray]:
        """Return the row indices of the requested leaves, skipping splits that do not affect them."""
        required = set(wanted)
        steps = []
        indices = {0: np.arange(len(self.weights))}
        for child, (parent, feature, bin_idx) in reversed(
            list(enumerate(splits, start=1))
        ):
            if child in required or parent in required:
                required.add(parent)
                steps.append((child, parent, feature, bin_idx))
        for child, parent, feature, bin_idx in reversed(steps):
            is_above = self.bins[feature].take(indices[parent]) > bin_idx
            indices[parent], indices[child] = indices[parent].compress(
                ~is_above
            ), indices[parent].compress(is_above)
        return indices

    def after(self, trees: Sequence[tuple[Sequence[_Split], np.ndarray]]) -> "_Block":
        """Return the block with the given trees' predictions subtracted from its residuals."""
        predictions = np.zeros(len(self.weights))
        for splits, leaf_values in trees:
            for leaf, indices in self.leaves(splits, range(len(leaf_values))).items():
                predictions[indices] += leaf_values[leaf]
        return self._replace(residuals=self.residuals - self.weights * predictions)


class _CachedBlocks:
    """Blocks cached on the executors. Using an RDD avoids query planning and conversion on every short pass."""

    def __init__(self, rows: DataFrame, sizes: np.ndarray) -> None:
        ensure_shared_folder(rows.sparkSession)
        serialized_df = rows.mapInArrow(
            partial(_serialize_blocks, sizes), "block binary"
        )
        self._blocks = serialized_df.rdd.map(_deserialize_block).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._sizes = sizes
        self._trees = 0
        self._latest = []
        self._replaced = []

    def measure(self, splits: Sequence[_Split], wanted: Sequence[int]) -> np.ndarray:
        """Compute the histograms of the requested leaves of a tree."""
        sums = self._blocks.map(
            partial(
                _compute_leaf_histograms,
                self._sizes,
                list(self._latest),
                splits,
                wanted,
            )
        )
        if sums.getNumPartitions() > FAN_IN:
            total = sums.map(_to_dense).treeReduce(np.add)
        else:
            total = sum(map(_to_dense, sums.collect()))
        while self._replaced:
            self._replaced.pop().unpersist()
        return total.reshape(2, len(wanted), -1).swapaxes(0, 1).copy()

    def add_tree(self, splits: Sequence[_Split], leaf_values: np.ndarray) -> None:
        """Subtract a tree's predictions from the residuals, starting with the next pass."""
        self._trees += 1
        self._latest.append((splits, leaf_values))
        # Only replace an RDD that a pass has materialised; otherwise its lineage could grow without being checkpointed.
        if len(self._latest) >= CACHE_TREES and not self._replaced:
            self._replaced.append(self._blocks)
            updated = self._blocks.map(partial(_Block.after, trees=self._latest))
            self._blocks, self._latest = (
                updated.persist(StorageLevel.MEMORY_AND_DISK),
                [],
            )
            if self._trees >= CHECKPOINT_TREES:
                self._blocks.checkpoint()
                self._trees = 0

    def close(self) -> None:
        """Unpersist all cached blocks."""
        for blocks in (self._blocks, *self._replaced):
            blocks.unpersist()


def _bundle_features(sizes: np.ndarray) -> list[list[int]]:
    """Group features into bundles by first-fit decreasing packing on their bin counts."""
    bundles: list[list[int]] = []
    for feature in np.argsort(-sizes, kind="stable").tolist():
        candidates = (
            bundle
            for bundle in bundles
            if math.prod(sizes[bundle]) * sizes[feature] <= _BUNDLE_CODES
        )
        if bundle := next(candidates, None):
            bundle.append(feature)
        else:
            bundles.append([feature])
    return bundles


def _serialize_blocks(
    sizes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offsets = sizes.cumsum() - sizes
    bin_dtype = np.min_scalar_type(sizes.max())
    matrices = (to_matrix(batch[0]) for batch in batches)
    if parts := [
        (rows[:, :2].T.copy(), (rows[:, 2:] - offsets).T.astype(bin_dtype, order="C"))
        for rows in matrices
    ]:
        (weights, residuals), bins = map(np.hstack, zip(*parts, strict=True))
        bundles = _bundle_features(sizes)
        codes = np.zeros(
            (len(bundles), len(weights)),
            np.min_scalar_type(max(sizes.max(), _BUNDLE_CODES)),
        )
        for bundle_codes, bundle in zip(codes, bundles, strict=True):
            for feature in bundle:
                bundle_codes[:] = bundle_codes * sizes[feature] + bins[feature]
        np.savez(
            buffer := io.BytesIO(), **_Block(weights, residuals, bins, codes)._asdict()
        )
        yield pa.record_batch({"block": [buffer.getvalue()]})


def _deserialize_block(row: Sequence[bytes]) -> _Block:
    return _Block(**np.load(io.BytesIO(row[0])))


def _compute_leaf_histograms(
    sizes: np.ndarray,
    trees: Sequence,
    splits: Sequence[_Split],
    wanted: Sequence[int],
    block: _Block,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sparse leaf histograms: a mask of non-empty bins, and their weights and residual sums."""
    block, leaves, by_feature = block.after(trees), block.leaves(splits, wanted), {}
    row_idx = np.concatenate([leaves[leaf] for leaf in wanted])
    leaf_idx = np.repeat(np.arange(len(wanted)), [len(leaves[leaf]) for leaf in wanted])
    stats = block.weights.take(row_idx), block.residuals.take(row_idx)
    for codes, bundle in zip(block.codes, _bundle_features(sizes), strict=True):
        flat_bins, num_bins = codes.take(row_idx) * np.int64(
            len(wanted)
        ) + leaf_idx, math.prod(sizes[bundle]) * len(wanted)
        sums = np.array(
            [np.bincount(flat_bins, stat, num_bins) for stat in stats], np.float64
        )
        for feature in bundle:
            sums = sums.reshape(2, sizes[feature], -1, len(wanted))
            by_feature[feature], sums = sums.sum(axis=2), sums.sum(axis=1)
    weights, residuals = np.hstack(
        [by_feature[feature] for feature in range(len(sizes))]
    ).swapaxes(1, 2)
    non_empty = weights > 0
    return (
        non_empty.ravel(),
        weights[non_empty].astype(np.min_scalar_type(int(weights.max()))),
        residuals[non_empty],
    )


def _to_dense(sums: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    non_empty, weights, residuals = sums
    dense = np.zeros((2, len(non_empty)))
    indices = np.flatnonzero(non_empty)
    dense[0, indices], dense[1, indices] = weights, residuals
    return dense
