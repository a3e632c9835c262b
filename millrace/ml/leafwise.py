"""Gradient boosting with leaf-wise (best-first) tree growth and a leaf limit (Shi, 2007; Ke et al., 2017).

Each tree splits the leaf with the largest reduction in squared error, regardless of depth. Histograms are computed in
distributed passes over all rows and reused across successive trees; see `region_histograms`. Once reuse drops too
low, histograms are computed per tree; see `box_histograms`.
"""

from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, get, posexplode

from millrace.execution import materialize, task_count
from millrace.functions.columns import array_literal
from millrace.ml.box_histograms import BoxHistograms
from millrace.ml.region_histograms import BINNED, HISTOGRAM_ENTRIES, RegionHistograms
from millrace.operators.matrices import to_lists, to_matrix
from millrace.operators.ordering import with_window_columns
from millrace.operators.passes import training_rows

# Gains within this relative tolerance are tied. Ties go to the first leaf, feature and threshold.
_TIE_TOLERANCE = 1e-10


class LeafwiseBoostingParams(NamedTuple):
    """Boosting hyperparameters. A split needs at least `leaf_rows` rows per child and a gain above `least_gain`.

    Features with at most `bins` distinct values can split at any value; others split at `bins` quantiles.
    """

    trees: int = 1000
    learning_rate: float = 0.01
    leaves: int = 31
    leaf_rows: int = 20
    least_gain: float = 1e-9
    bins: int = 255


class Tree(NamedTuple):
    """A regression tree. Split i (1-based) moves a leaf's rows with a feature above the threshold to new leaf i."""

    split_leaves: list[int]
    features: list[int]
    thresholds: list[float]
    leaf_values: np.ndarray

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample, given a matrix of shape (features, samples)."""
        leaf_ids = np.zeros(columns.shape[1], np.int32)
        splits = zip(self.split_leaves, self.features, self.thresholds, strict=True)
        for new_leaf, (parent_leaf, feature, threshold) in enumerate(splits, start=1):
            leaf_ids[(leaf_ids == parent_leaf) & (columns[feature] > threshold)] = (
                new_leaf
            )
        return self.leaf_values[leaf_ids]


@dataclass(frozen=True)
class LeafwiseModel:
    """A boosted ensemble with the mean label as its base score, fitted on `rows` rows in `passes` passes."""

    features: Sequence[str]
    mean: float
    trees: Sequence[Tree]
    rows: int
    passes: int

    def prediction(self) -> Column:
        """Return a column with the prediction for each row."""
        mean, trees = self.mean, self.trees

        @arrow_udf("double")
        def predict_ensemble(values: pa.Array) -> pa.Array:
            columns = np.ascontiguousarray(to_matrix(values).T)
            return pa.array(
                sum(
                    (tree.predict(columns) for tree in trees),
                    np.full(len(values), mean),
                )
            )

        return predict_ensemble(_to_double_array(self.features))

    def error_curve(
        self, df: DataFrame, label: str, floor: float = -np.inf
    ) -> np.ndarray:
        """Compute the RMSE after each tree in a single pass, clipping predictions to a minimum of `floor`."""
        with training_rows(df, _to_double_array([*self.features, label])) as eval_rows:
            return np.sqrt(
                eval_rows.total(
                    partial(
                        _compute_staged_squared_errors, self.mean, self.trees, floor
                    )
                )
                / eval_rows.count
            )


def fit_leafwise(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: LeafwiseBoostingParams,
    budget: int = HISTOGRAM_ENTRIES,
) -> LeafwiseModel | None:
    """Fit a model on finite features and labels, or return None for empty input. `budget` only affects speed."""
    grouped = df.groupBy(_to_double_array(features).alias("values"))
    weighted_df = materialize(
        grouped.agg(
            F.count("*").alias("weight"), F.sum(label).cast("double").alias("labels")
        )
    )
    distinct_count, row_count, label_sum = weighted_df.agg(
        F.count("*"), F.sum("weight"), F.sum("labels")
    ).first()
    if not distinct_count:
        return None
    mean = label_sum / row_count
    bin_edges = compute_bin_edges(weighted_df, row_count, params.bins)
    partitioned_df = weighted_df.repartition(
        task_count(df.sparkSession, distinct_count, 20_000)
    )
    feature_of_bin = np.repeat(np.arange(len(bin_edges)), list(map(len, bin_edges)))
    regions = RegionHistograms(
        partitioned_df.mapInArrow(partial(_bin_batches, bin_edges, mean), BINNED),
        feature_of_bin,
        budget,
    )
    grower = _TreeGrower(params, feature_of_bin, np.concatenate(bin_edges))
    trees = []
    while len(trees) < params.trees and not regions.is_outgrown:
        trees.append(grower.grow(regions))
    passes = regions.passes
    if remaining := range(len(trees), params.trees):
        with closing(
            BoxHistograms(
                regions.residuals(), feature_of_bin, params.leaves, grower.best_split
            )
        ) as boxes:
            trees += [grower.grow(boxes) for _ in remaining]
        passes += boxes.passes
    return LeafwiseModel(list(features), mean, trees, row_count, passes)


def _to_double_array(columns: Sequence[str]) -> Column:
    return array(*(col(name).cast("double") for name in columns))


def _compute_staged_squared_errors(
    mean: float, trees: Sequence[Tree], floor: float, matrix: np.ndarray
) -> np.ndarray:
    """Return the sum of squared errors after each tree. The last column of `matrix` is the label."""
    columns = np.ascontiguousarray(matrix.T)
    predictions = np.full(len(matrix), mean)
    errors = []
    for tree in trees:
        predictions += tree.predict(columns)
        errors.append(np.square(np.maximum(predictions, floor) - columns[-1]).sum())
    return np.array(errors)


def compute_bin_edges(
    weighted_df: DataFrame, size: int, max_bins: int
) -> list[np.ndarray]:
    """Return each feature's upper bin edges from exact weighted quantiles of `values`. `size` is the total `weight`."""
    exploded_df = weighted_df.select(
        posexplode("values").alias("feature", "value"), "weight"
    )
    value_counts_df = materialize(
        exploded_df.groupBy("feature", "value").agg(F.sum("weight").alias("weight"))
    )
    cardinalities = [
        count
        for _, count in sorted(value_counts_df.groupBy("feature").count().collect())
    ]
    cumulative_df = with_window_columns(
        value_counts_df,
        ["feature"],
        ["value"],
        running={"so_far": "weight"},
        largest_group=max(cardinalities),
    )
    crosses_quantile = expr(
        f"so_far * {max_bins} div {size} > (so_far - weight) * {max_bins} div {size}"
    )
    edges_df = cumulative_df.filter(
        crosses_quantile
        | (get(array_literal(cardinalities, "bigint"), "feature") <= max_bins)
    )
    edges = np.array(sorted(edges_df.select("feature", "value").collect()))
    return [edges[edges[:, 0] == feature, 1] for feature in range(len(cardinalities))]


def _bin_batches(
    borders: Sequence[np.ndarray], mean: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offsets = np.cumsum([0, *map(len, borders)])
    for batch in batches:
        weights, columns = batch["weight"].to_numpy(), to_matrix(batch["values"]).T
        bins = (
            offsets[feature] + np.searchsorted(edges, columns[feature])
            for feature, edges in enumerate(borders)
        )
        binned = np.column_stack(
            [
                np.zeros(len(batch)),
                weights,
                batch["labels"].to_numpy() - weights * mean,
                *bins,
            ]
        )
        yield pa.record_batch({"values": to_lists(binned)})


class _TreeGrower(NamedTuple):
    """Grows trees from histograms of weights and residual sums."""

    settings: LeafwiseBoostingParams
    feature_of_bin: np.ndarray
    border_of_bin: np.ndarray

    def grow(self, histograms: RegionHistograms | BoxHistograms) -> Tree:
        """Grow the next tree and subtract its predictions from the residuals."""
        leaves = [histograms.root()]
        split_leaves = []
        split_bins = []
        candidates = [self.best_split(leaves[0])]
        while len(leaves) < self.settings.leaves:
            gains, bins = zip(*candidates, strict=True)
            if max(gains) <= self.settings.least_gain:
                break
            leaf = _argmax_with_tolerance(np.array(gains))
            leaves[leaf], right_child = histograms.split(leaf, bins, leaves[leaf])
            candidates[leaf] = self.best_split(leaves[leaf])
            candidates.append(self.best_split(right_child))
            leaves.append(right_child)
            split_leaves.append(leaf)
            split_bins.append(bins[leaf])
        weights, residuals = np.sum(leaves, axis=2).T
        leaf_values = self.settings.learning_rate * residuals / weights
        histograms.add_predictions(leaf_values)
        features = self.feature_of_bin[split_bins]
        thresholds = self.border_of_bin[split_bins]
        return Tree(split_leaves, features.tolist(), thresholds.tolist(), leaf_values)

    def best_split(self, histogram: np.ndarray) -> tuple[float, int]:
        """Return the squared error reduction of a leaf's best split and the last bin of its left child."""
        cumulative = histogram.cumsum(axis=1)
        total = cumulative[:, -1:] / (self.feature_of_bin[-1] + 1)
        # The cumulative sum includes the leaf total once for each preceding feature.
        left = cumulative - self.feature_of_bin * total
        right = total - left
        has_min_rows = np.minimum(left[0], right[0]) >= max(1, self.settings.leaf_rows)
        valid_bins = np.flatnonzero(has_min_rows & (histogram[0] > 0))
        if not len(valid_bins):
            return -np.inf, 0
        (left_count, left_sum), (right_count, right_sum) = (
            left[:, valid_bins],
            right[:, valid_bins],
        )
        gains = np.square(left_sum / left_count - right_sum / right_count) * (
            left_count * right_count / total[0]
        )
        best = _argmax_with_tolerance(gains)
        return gains[best], int(valid_bins[best])


def _argmax_with_tolerance(gains: np.ndarray) -> int:
    return int(np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE)))
