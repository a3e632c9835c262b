"""k-means on the `vector` column, for many values of k at once.

Each pass over the data updates the centres for every k, so an elbow curve takes as many passes as a single fit.
Each restart is initialised from a small weighted sample (Bachem et al., 2018). All restarts then run to convergence
on the full dataset in shared passes, and are compared by their inertia on it.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, least, lit, rand, xxhash64, zip_with

from millrace.functions.arrays import array_sum
from millrace.functions.columns import ColumnOrName, array_literal
from millrace.functions.sampling import SEED, is_sampled
from millrace.operators.matrices import pieces, squared_distances, to_matrix
from millrace.operators.passes import NotConvergedError, TrainingRows, training_rows

SAMPLE_ROWS = 4096
ROWS_PER_COARSE_CENTRE = 200
MAX_PASSES = 500

_COARSE_PASSES = 4


class Clustering(NamedTuple):
    """Cluster centres and sizes, largest cluster first, and the within-cluster sum of squared distances."""

    centres: np.ndarray
    sizes: np.ndarray
    inertia: float


def fit_kmeans(
    points: DataFrame,
    k_values: Sequence[int],
    restarts: int = 5,
    tolerance: float = 0.01,
) -> dict[int, Clustering]:
    """Fit k-means for each k, iterating until every centre is within `tolerance` of the mean of its points.

    Returns fewer than k centres if there are fewer distinct points, and an empty dict for empty input.
    """
    rng = np.random.default_rng(SEED)
    with training_rows(points, col("vector"), task_rows=10_000) as training:
        if not training.count:
            return {}
        sample, weights = _draw_weighted_sample(training)
        initial_centres = []
        for k in k_values:
            seeds = [
                _init_kmeans_plus_plus(sample, weights, k, rng) for _ in range(restarts)
            ]
            sample_fits = _run_lloyd(
                lambda compute_stats: compute_stats(sample, weights),
                seeds,
                tolerance,
                MAX_PASSES,
            )
            initial_centres += [clustering.centres for clustering in sample_fits]
        fits_per_k = batched(
            _run_lloyd(training.total, initial_centres, tolerance, MAX_PASSES), restarts
        )
    return {
        k: min(fits, key=attrgetter("inertia"))
        for k, fits in zip(k_values, fits_per_k, strict=True)
    }


def fit_sample_centres(
    sample: np.ndarray, weights: np.ndarray, count: int, restarts: int = 10
) -> np.ndarray:
    """Return the centres of the best of several fits to a small weighted sample, to initialise a full fit."""
    rng = np.random.default_rng(SEED)
    seeds = [
        _init_kmeans_plus_plus(sample, weights, count, rng) for _ in range(restarts)
    ]
    sample_fits = _run_lloyd(
        lambda compute_stats: compute_stats(sample, weights),
        seeds,
        None,
        MAX_PASSES // 10,
    )
    return min(sample_fits, key=attrgetter("inertia")).centres


def fit_coarse_centres(points: DataFrame, row_count: int, count: int) -> np.ndarray:
    """Fit up to `count` approximate centres that partition the points into compact cells. Requires an `id` column."""
    sample = points.filter(
        is_sampled("id", share=min(1.0, ROWS_PER_COARSE_CENTRE * count / row_count))
    )
    seeds = to_matrix(
        sample.orderBy(xxhash64("id")).limit(count).select("vector").toArrow()["vector"]
    )
    with training_rows(
        sample, col("vector"), task_rows=500_000 // seeds.shape[1]
    ) as training:
        return _run_lloyd(
            training.total,
            [np.unique(seeds, axis=0).astype(np.float64)],
            None,
            _COARSE_PASSES,
        )[0].centres


def fit_coarse_centres_local(points: np.ndarray, count: int) -> np.ndarray:
    """Fit centres like `fit_coarse_centres`, for a randomly ordered block of points within a task."""
    return _run_lloyd(
        lambda compute_stats: compute_stats(points),
        [points[:count]],
        None,
        _COARSE_PASSES,
    )[0].centres


def nearest_centre(vector: ColumnOrName, centres: np.ndarray) -> Column:
    """Return a struct with the index of the nearest `centre` and the `squared_distance` to it."""

    @arrow_udf("centre int, squared_distance double")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        labels = assign(points, centres).astype(np.int32)
        sq_distances = np.square(points - centres[labels]).sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels, sq_distances], ["centre", "squared_distance"]
        )

    return find_nearest(vector)


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    chunk_labels = (
        squared_distances(points[chunk], centres).argmin(axis=1)
        for chunk in pieces(len(points), len(centres))
    )
    return np.concatenate(list(chunk_labels))


def _draw_weighted_sample(training: TrainingRows) -> tuple[np.ndarray, np.ndarray]:
    """Sample about SAMPLE_ROWS points, favouring those far from the mean, with inverse probability weights."""
    sums = training.total(
        lambda rows: np.array([rows.sum(axis=0), np.square(rows).sum(axis=0)])
    )
    mean, mean_square = sums.reshape(2, -1) / training.count
    variance = max(float((mean_square - mean**2).sum()), 1e-12)
    sq_distance = array_sum(
        zip_with(
            "values", array_literal(mean.tolist(), "double"), lambda x, m: (x - m) ** 2
        )
    )
    probability = least(
        (1 + sq_distance / variance) * (SAMPLE_ROWS / 2 / training.count), lit(1.0)
    )
    sample = (
        training.rows.withColumn("chance", probability)
        .filter(rand(SEED) < col("chance"))
        .toArrow()
    )
    return to_matrix(sample["values"]), 1 / sample["chance"].to_numpy()


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose seeds by greedy k-means++: each is the best of a few candidates, favouring points far from earlier seeds."""
    seeds = [points[rng.choice(len(points), p=weights / weights.sum())]]
    costs = weights * np.square(points - seeds[0]).sum(axis=1)
    while len(seeds) < count and costs.any():
        candidates = points[
            rng.choice(len(points), 2 + int(math.log(count)), p=costs / costs.sum())
        ]
        candidate_costs = np.minimum(
            costs, weights * np.square(points - candidates[:, None]).sum(axis=2)
        )
        best = candidate_costs.sum(axis=1).argmin()
        seeds.append(candidates[best])
        costs = candidate_costs[best]
    return np.array(seeds)


def _run_lloyd(
    aggregate: Callable[[Callable], np.ndarray],
    initial_centres: Sequence[np.ndarray],
    tolerance: float | None,
    max_passes: int,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres. `aggregate` sums a function's output over all points.

    If `tolerance` is None, convergence is not required.
    """
    active_runs = dict(enumerate(initial_centres))
    results = {}
    for _ in range(max_passes):
        sums = aggregate(partial(_sum_by_centre, list(active_runs.values()))).reshape(
            -1, initial_centres[0].shape[1] + 2
        )
        for run_id, centres in list(active_runs.items()):
            run_sums, sums = np.split(sums, [len(centres)])
            non_empty = np.argsort(-run_sums[:, 0], kind="stable")[
                : np.count_nonzero(run_sums[:, 0])
            ]
            results[run_id] = Clustering(
                centres[non_empty], run_sums[non_empty, 0], run_sums[:, 1].sum()
            )
            shifts = run_sums[non_empty, 2:] / run_sums[non_empty, :1]
            active_runs[run_id] = centres[non_empty] + shifts
            if np.linalg.norm(shifts, axis=1).max() <= (tolerance or 0):
                del active_runs[run_id]
        if not active_runs:
            break
    if active_runs and tolerance is not None:
        raise NotConvergedError(f"k-means has not settled after {max_passes} passes.")
    return list(results.values())


def _sum_by_centre(
    centre_sets: Sequence[np.ndarray],
    points: np.ndarray,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return one row per centre: its points' total weight and weighted sums of squared distances and offsets."""
    sums = []
    for centres in centre_sets:
        labels = assign(points, centres)
        offsets = (points - centres[labels]).T
        columns = (
            np.ones(len(points)),
            np.einsum("ij,ij->j", offsets, offsets),
            *offsets,
        )
        sums.append(
            np.column_stack(
                [
                    np.bincount(labels, weights * column, len(centres))
                    for column in columns
                ]
            )
        )
    return np.concatenate(sums)
