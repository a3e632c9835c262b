"""Random-projection locality-sensitive hashing (LSH) with multi-probe lookups (Charikar, 2002; Lv et al., 2007)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millrace.functions.sampling import SEED
from millrace.operators.matching import unpack_vectors

# Target examples per bucket, assuming a uniform distribution, and the number of buckets a query probes per table.
BUCKET_ROWS = 16
PROBES = 4

# If the target recall needs more tables than this, tuning uses fewer bits, and so larger buckets, instead.
MAX_TABLES = 32


@dataclass(frozen=True)
class HashTables:
    """LSH tables in which each hash bit records which side of a hyperplane a vector lies on.

    Attributes:
        directions: the hyperplanes' unit normals, indexed by table and bit.
        offsets: each hyperplane's offset along its normal.
    """

    directions: np.ndarray
    offsets: np.ndarray

    def buckets(self, points: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return bucket ids by point and table: the point's own bucket, then those across its nearest hyperplanes."""
        num_tables, num_bits = self.offsets.shape
        margins = np.tensordot(points, self.directions, (1, 2)) - self.offsets
        own_buckets = (margins > 0) @ (1 << np.arange(num_bits)) + (
            np.arange(num_tables) << num_bits
        )
        low_margin_bits = np.abs(margins).argsort(axis=2, kind="stable")[
            :, :, : num_probes - 1
        ]
        subsets = (
            np.arange(1 << low_margin_bits.shape[2])
            >> np.arange(low_margin_bits.shape[2])[:, None]
            & 1
        )
        costs = np.square(np.take_along_axis(margins, low_margin_bits, 2)) @ subsets
        flip_masks = (1 << low_margin_bits) @ subsets
        return own_buckets[:, :, None] ^ np.take_along_axis(
            flip_masks, costs.argsort(axis=2, kind="stable")[:, :, :num_probes], 2
        )

    def homes(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Route each example to its bucket in every table."""
        return _routes(self.buckets(unpack_vectors(rows)))

    def visits(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Route each query to the buckets that it probes."""
        return _routes(self.buckets(unpack_vectors(rows), PROBES))


def tune_hash_tables(
    examples: np.ndarray,
    queries: np.ndarray,
    neighbours: np.ndarray,
    query_indices: np.ndarray,
    size: int,
    recall: float,
) -> tuple[HashTables, float]:
    """Choose hash tables for `size` examples that reach the target `recall` on the sampled queries.

    `query_indices` maps each true neighbour to its query. The target must also hold when duplicate queries count once,
    so that one frequent, easy query cannot mask poor recall on the others. Returns the tables and the achieved recall.
    If no number of bits reaches the target, falls back to a single bucket, which has perfect recall.
    """
    _, unique_indices, duplicate_counts = np.unique(
        queries, axis=0, return_inverse=True, return_counts=True
    )
    max_bits = max(0, round(math.log2(size / BUCKET_ROWS)))
    directions = _sample_directions(examples, (MAX_TABLES, max_bits))
    offsets = directions @ examples.mean(axis=0)
    for num_bits in range(max_bits, 0, -1):
        candidate = HashTables(directions[:, :num_bits], offsets[:, :num_bits])
        hits = (
            candidate.buckets(queries, PROBES)[query_indices]
            == candidate.buckets(neighbours)
        ).any(axis=2)
        cumulative_hits = np.logical_or.accumulate(hits, axis=1)
        recalls = np.minimum(
            cumulative_hits.mean(axis=0),
            np.average(
                cumulative_hits,
                axis=0,
                weights=1 / duplicate_counts[unique_indices[query_indices]],
            ),
        )
        if recalls[-1] >= recall:
            num_tables = 1 + int(np.argmax(recalls >= recall))
            return HashTables(
                directions[:num_tables, :num_bits], offsets[:num_tables, :num_bits]
            ), float(recalls[num_tables - 1])
    return HashTables(directions[:1, :0], offsets[:1, :0]), 1.0


def _sample_directions(sample: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Draw random unit vectors biased towards the sample's high-variance axes, since noise dominates the others."""
    _, singular_values, axes = np.linalg.svd(
        sample - sample.mean(axis=0), full_matrices=False
    )
    directions = (
        np.random.default_rng(SEED).normal(size=(*shape, len(axes)))
        * np.sqrt(singular_values + 1e-12)
        @ axes
    )
    return directions / np.linalg.norm(directions, axis=2, keepdims=True)


def _routes(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(buckets)), buckets[0].size), buckets.ravel()
