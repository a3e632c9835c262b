"""Grow the subtree of a small decision tree node in a single task, using the same split rules as `trees`."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Splits whose impurities differ by at most this much are treated as tied.
TIE_TOLERANCE = 1e-12

SPLITS_DDL = "node string, feature_no int, threshold double, below array<bigint>, above array<bigint>"
_COUNTS_TYPE = pa.list_(pa.int64())
_SPLIT_SCHEMA = pa.schema(
    {
        "node": pa.string(),
        "feature_no": pa.int32(),
        "threshold": pa.float64(),
        "below": _COUNTS_TYPE,
        "above": _COUNTS_TYPE,
    }
)

# Impurity functions, which take class probabilities along axis 0.
_CRITERIA = {
    "gini": lambda probs: (probs * (1 - probs)).sum(axis=0),
    "entropy": lambda probs: -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(
        axis=0
    ),
    "misclass": lambda probs: 1 - probs.max(axis=0),
}


class TreeParams(NamedTuple):
    """The split criterion and stopping conditions of `grow_tree`."""

    criterion: str
    max_depth: int | None
    leaf_rows: int
    leaf_purity: float
    classes: int

    def splits_below(self, examples: pa.Table) -> pa.Table:
        """Return all splits of the subtree rooted at one `node`, with the schema `SPLITS_DDL`.

        Each example has a `label`, a `count` and sparse features: non-zero `values` at the indices in `places`.
        """
        indices, values = (
            examples[name].combine_chunks() for name in ("places", "values")
        )
        features, col_indices = np.unique_inverse(indices.flatten().to_numpy())
        unique_values, codes = np.unique_inverse(
            np.append(values.flatten().to_numpy(), 0.0)
        )
        # A slot is a histogram bin for one (feature, value) pair. Slots are sorted by feature, then by value.
        slot_keys = (
            col_indices * len(unique_values) + codes[:-1],
            np.arange(len(features)) * len(unique_values) + codes[-1],
        )
        unique_keys, slot_ids = np.unique_inverse(np.concatenate(slot_keys))
        slots = np.tile(slot_ids[len(col_indices) :], (len(examples), 1))
        slots[indices.value_parent_indices().to_numpy(), col_indices] = slot_ids[
            : len(col_indices)
        ]

        slot_arrays = (
            features[unique_keys // len(unique_values)],
            unique_values[unique_keys % len(unique_values)],
        )
        row_arrays = slots, examples["label"].to_numpy(), examples["count"].to_numpy()
        stack = [_Node(examples["node"][0].as_py(), *slot_arrays, *row_arrays)]
        splits = []
        while stack:
            node = stack.pop()
            if self._grows(node) and (
                result := self._best_split(node := node.compacted())
            ):
                split, is_below = result
                splits.append(split)
                stack += [node.child("0", ~is_below), node.child("1", is_below)]
        return pa.Table.from_pylist(splits, _SPLIT_SCHEMA)

    def _grows(self, node: "_Node") -> bool:
        size = node.counts.sum()
        majority_count = self._totals(node).max()
        return (
            len(node.name) != self.max_depth
            and size > self.leaf_rows
            and majority_count / size < self.leaf_purity
        )

    def _totals(
        self, node: "_Node", mask: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return np.bincount(node.labels[mask], node.counts[mask], self.classes).astype(
            np.int64
        )

    def _best_split(self, node: "_Node") -> tuple[dict, np.ndarray] | None:
        """Return the best split and a mask of the rows below its threshold, or None if all features are constant."""
        is_same_feature = node.features[1:] == node.features[:-1]
        if not len(candidates := np.flatnonzero(is_same_feature)):
            return None
        unique_labels, labels = np.unique_inverse(node.labels)
        bins = node.slots + labels[:, None] * len(node.features)
        weights = node.counts.repeat(node.slots.shape[1])
        counts = np.bincount(
            bins.ravel(), weights, len(unique_labels) * len(node.features)
        ).reshape(len(unique_labels), -1)
        # The cumulative sum includes the node's class totals once per preceding feature, so subtract them.
        totals = np.bincount(labels, node.counts)[:, None]
        col_indices = np.cumsum(~is_same_feature)[candidates]
        below = counts.cumsum(axis=1)[:, candidates] - col_indices * totals
        sides = [(side, side.sum(axis=0)) for side in (below, totals - below)]
        impurity = (
            sum(size * _CRITERIA[self.criterion](side / size) for side, size in sides)
            / totals.sum()
        )
        best_index = np.argmax(impurity <= impurity.min() + TIE_TOLERANCE)
        slot = candidates[best_index]
        is_below = node.slots[:, col_indices[best_index]] <= slot
        condition = {
            "feature_no": node.features[slot],
            "threshold": (node.values[slot] + node.values[slot + 1]) / 2,
        }
        child_counts = {
            "below": self._totals(node, is_below),
            "above": self._totals(node, ~is_below),
        }
        return {"node": node.name, **condition, **child_counts}, is_below


class _Node(NamedTuple):
    """A node's training data: `features` and `values` per slot, and `slots`, `labels` and `counts` per row."""

    name: str
    features: np.ndarray
    values: np.ndarray
    slots: np.ndarray
    labels: np.ndarray
    counts: np.ndarray

    def compacted(self) -> "_Node":
        """Return a copy of the node with unused slots removed."""
        is_used = np.zeros(len(self.features), bool)
        is_used[self.slots] = True
        slots = (is_used.cumsum() - 1).take(self.slots)
        return self._replace(
            features=self.features[is_used], values=self.values[is_used], slots=slots
        )

    def child(self, branch: str, mask: np.ndarray) -> "_Node":
        """Return the child node on `branch`, containing the rows selected by `mask`."""
        row_arrays = self.slots[mask], self.labels[mask], self.counts[mask]
        return _Node(self.name + branch, self.features, self.values, *row_arrays)
