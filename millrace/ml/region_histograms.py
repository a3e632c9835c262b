"""Residual histograms that are computed once over all rows and cached across boosting trees.

With a low learning rate, boosting repeats nearly the same splits in every tree, so scanning the rows for each split
would be mostly redundant. Instead, the splits so far partition the feature space into regions, and each region caches
its histogram: the weight and label sum of every non-empty bin. A leaf is a set of regions, so its histogram is their
sum, and adding a value to its predictions shifts their residuals by a known amount. Only a split that cuts through a
region needs a scan. One distributed pass then aggregates the upper halves, and the lower halves follow by subtraction.

The cache has a size budget. Once it is exceeded, regions are merged into the current leaves, so the driver never holds
more than twice the budget, regardless of table size. The budget affects the number of passes but not the results.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.execution import materialize
from millrace.operators.matrices import to_lists, to_matrix
from millrace.operators.passes import TrainingRows

HISTOGRAM_ENTRIES = 1_000_000

# Caching regions is no longer worthwhile once consecutive trees have needed this many passes beyond one per tree.
_EXCESS_PASSES = 20

# Row layout: the node where routing starts, the weight, the label sum, then the bin index of each feature.
BINNED = "values array<double>"
_NODE, _WEIGHT, _LABELS, _BINS = range(4)


class _RegionTree(NamedTuple):
    """Binary tree that routes rows to regions. A node compares `feature` with `bin`, leading to `lower` or `lower + 1`.

    A node whose `lower` is 0 is terminal and maps to a `region`.
    """

    feature: np.ndarray
    bin: np.ndarray
    lower: np.ndarray
    region: np.ndarray

    def region_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the region index of each binned row."""
        nodes = rows[:, _NODE].astype(np.int64)
        active = np.flatnonzero(self.lower[nodes])
        while len(active):
            current = nodes[active]
            nodes[active] = self.lower[current] + (
                rows[active, _BINS + self.feature[current]] > self.bin[current]
            )
            active = active[self.lower[nodes[active]] > 0]
        return self.region[nodes]


class RegionHistograms:
    """Residual histograms for a tree's leaves. Bins are numbered consecutively across features.

    Attributes:
        passes: the number of aggregation passes over the rows so far.
        is_outgrown: whether the cache has exceeded its budget, or too few regions are reused between trees.
    """

    def __init__(
        self,
        rows: DataFrame,
        feature_by_bin: np.ndarray,
        budget: int = HISTOGRAM_ENTRIES,
    ) -> None:
        """Initialise with a single leaf that holds all `BINNED` rows."""
        self._feature_of_bin = feature_by_bin
        self._bins = len(feature_by_bin)
        self._budget = budget
        self.passes = 0
        self._excess, self.is_outgrown = 0, False
        self._restart(rows, 1)
        slots = np.arange(self._bins)
        self._keep(slots, self._measure(slots))

    def root(self) -> np.ndarray:
        """Start a new tree: assign all rows to leaf 0 and return its weight and residual sum per bin."""
        self._leaf[:] = 0
        return self._sum(slice(None))

    def split(
        self, leaf: int, split_bins: Sequence[int], histogram: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Move the rows above the leaf's split bin to a new leaf, and return the histograms of both.

        `split_bins` holds every leaf's candidate split, so that the same pass can precompute those too.
        """
        split_bin = split_bins[leaf]
        if self._straddle(np.flatnonzero(self._leaf == leaf), split_bin).any():
            if len(self._slots) > self._budget:
                self._pool(len(split_bins))
            self._cut(*self._plan_cuts(np.array(split_bins), split_bin))
        leaf_regions = np.flatnonzero(self._leaf == leaf)
        is_above = self._low[leaf_regions, self._feature_of_bin[split_bin]] > split_bin
        self._leaf[leaf_regions[is_above]] = len(split_bins)
        above_is_smaller = 2 * is_above.sum() < len(leaf_regions)
        smaller_hist = self._sum(
            self._entries_of(leaf_regions[is_above == above_is_smaller])
        )
        return (
            (histogram - smaller_hist, smaller_hist)
            if above_is_smaller
            else (smaller_hist, histogram - smaller_hist)
        )

    def add_predictions(self, leaf_values: np.ndarray) -> None:
        """Finish the current tree: subtract each leaf's value from its residuals."""
        self._predicted += leaf_values[self._leaf]
        self._excess = max(0, self._excess - 1)
        self.is_outgrown |= self._excess > _EXCESS_PASSES and not self._has_room()

    def residuals(self) -> DataFrame:
        """Return the rows with their current residuals, as `values` arrays of weight, residual sum and bins."""
        return self._rebased_rows().selectExpr(
            f"slice(values, {_WEIGHT + 1}, size(values)) AS values"
        )

    def _rebased_rows(self) -> DataFrame:
        return self._rows.rows.mapInArrow(
            partial(_rebase_residuals, self._routes, self._leaf, self._predicted),
            BINNED,
        )

    def _restart(self, rows: DataFrame, num_regions: int) -> None:
        materialized_df = materialize(rows)
        self._rows = TrainingRows(
            materialized_df, 0, materialized_df.rdd.getNumPartitions()
        )
        self._routes = _RegionTree(
            *np.zeros((3, num_regions), np.int32), np.arange(num_regions)
        )
        self._node, self._leaf, self._predicted = (
            np.arange(num_regions),
            np.arange(num_regions),
            np.zeros(num_regions),
        )

    def _measure(self, slots: np.ndarray) -> np.ndarray:
        self.passes += 1
        self._excess += 1
        return self._rows.total(
            partial(_sum_by_slot, self._routes, self._bins, slots)
        ).reshape(2, -1)

    def _keep(self, slots: np.ndarray, sums: np.ndarray) -> None:
        """Cache the non-empty slots (sorted region-bin keys) and record each region's bin range per feature."""
        self._slots, self._sums = slots[sums[0] > 0], np.ascontiguousarray(
            sums[:, sums[0] > 0]
        )
        self._region, self._bin = np.divmod(self._slots, self._bins)
        self._starts = np.searchsorted(self._region, np.arange(len(self._leaf) + 1))
        feature_starts = np.flatnonzero(
            np.diff(
                self._region * self._bins + self._feature_of_bin[self._bin], prepend=-1
            )
        )
        self._low = self._bin[feature_starts].reshape(len(self._leaf), -1)
        self._high = self._bin[np.append(feature_starts[1:], 0) - 1].reshape(
            len(self._leaf), -1
        )

    def _entries_of(self, regions: np.ndarray) -> np.ndarray:
        sizes = self._starts[regions + 1] - self._starts[regions]
        return np.arange(sizes.sum()) + np.repeat(
            self._starts[regions + 1] - sizes.cumsum(), sizes
        )

    def _residuals(self, entries: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        weights = self._sums[0][entries]
        return (
            weights,
            self._sums[1][entries] - weights * self._predicted[self._region[entries]],
        )

    def _sum(self, entries: np.ndarray | slice) -> np.ndarray:
        bins = self._bin[entries]
        return np.array(
            [
                np.bincount(bins, values, self._bins)
                for values in self._residuals(entries)
            ]
        )

    def _straddle(self, regions: np.ndarray, bins: np.ndarray | int) -> np.ndarray:
        feature = self._feature_of_bin[bins]
        return (self._low[regions, feature] <= bins) & (
            bins < self._high[regions, feature]
        )

    def _has_room(self) -> bool:
        return 4 * len(self._slots) <= self._budget

    def _plan_cuts(
        self, split_bins: np.ndarray, priority_bin: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the regions to cut and their bins, using each leaf's split or, if the budget allows, other leaves'."""
        regions = np.arange(len(self._leaf))
        bins = split_bins[self._leaf]
        for candidate_bin in (priority_bin, *split_bins) if self._has_room() else ():
            bins = np.where(self._straddle(regions, bins), bins, candidate_bin)
        is_cut = self._straddle(regions, bins)
        return regions[is_cut], bins[is_cut]

    def _cut(self, regions: np.ndarray, bins: np.ndarray) -> None:
        """Move the rows above each bin to a new region, and compute the new histograms in one pass."""
        upper_regions = len(self._leaf) + np.arange(len(regions))
        nodes = self._node[regions]
        lower = len(self._routes.lower) + 2 * np.arange(len(regions))
        self._routes = routes = _RegionTree(
            *(np.pad(column, (0, 2 * len(regions))) for column in self._routes)
        )
        routes.feature[nodes], routes.bin[nodes], routes.lower[nodes] = (
            self._feature_of_bin[bins],
            bins,
            lower,
        )
        routes.region[lower], routes.region[lower + 1], self._node[regions] = (
            regions,
            upper_regions,
            lower,
        )
        self._node, self._leaf = np.append(self._node, lower + 1), np.append(
            self._leaf, self._leaf[regions]
        )
        self._predicted = np.append(self._predicted, self._predicted[regions])

        entries = self._entries_of(regions)
        slots = (
            upper_regions[np.searchsorted(regions, self._region[entries])] * self._bins
            + self._bin[entries]
        )
        upper_sums = self._measure(slots)
        self._sums[:, entries] -= upper_sums
        self._keep(np.append(self._slots, slots), np.hstack([self._sums, upper_sums]))

    def _pool(self, leaves: int) -> None:
        """Merge each leaf's regions into one, and rematerialise the rows with their leaf index and residuals."""
        slots = self._leaf[self._region] * self._bins + self._bin
        sums = [
            np.bincount(slots, values, leaves * self._bins)
            for values in self._residuals(slice(None))
        ]
        self.is_outgrown = True
        self._restart(self._rebased_rows(), leaves)
        self._keep(np.arange(leaves * self._bins), np.array(sums))


def _sum_by_slot(
    routes: _RegionTree, bins: int, slots: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Sum the weights and labels of a batch of rows per slot. `slots` must be sorted."""
    row_slots = routes.region_of(rows)[:, None] * bins + rows[:, _BINS:].astype(
        np.int64
    )
    is_requested = row_slots[:, 0] >= slots[0]
    slot_idx = np.searchsorted(slots, row_slots[is_requested].ravel())
    num_features = row_slots.shape[1]
    stats = rows[is_requested][:, [_WEIGHT, _LABELS]].T
    return np.array(
        [
            np.bincount(slot_idx, np.repeat(values, num_features), len(slots))
            for values in stats
        ]
    )


def _rebase_residuals(
    routes: _RegionTree,
    leaf: np.ndarray,
    predicted: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (to_matrix(batch[0]).copy() for batch in batches):
        region = routes.region_of(rows)
        rows[:, _NODE] = leaf[region]
        rows[:, _LABELS] -= rows[:, _WEIGHT] * predicted[region]
        yield pa.record_batch({"values": to_lists(rows)})
