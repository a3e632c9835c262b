"""Ratings packed into blocks of bounded size, once by user and once by item, for alternating least squares.

Blocks are assigned to block groups (the `lane` column), materialised once and never shuffled again. Each half-iteration
only sends an id's bias and factors to the groups that hold its ratings, once per group, and each block solves for its
own ids. A hot id, with too many ratings for one block, is shared across all blocks, and its partial normal equations
are summed afterwards.

There is one group per core, so more ratings mean more blocks but no extra copies of an id's factors. Groups are only
added once all of them are full, which bounds each task's input. An id is never sent more times than it has ratings.
"""

import io
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, pmod, when, xxhash64

from millrace.execution import materialize_partitioned, settle
from millrace.operators.joins import join_lookup
from millrace.operators.matrices import pieces, to_lists, to_matrix

BLOCK_RATINGS = 1_000_000

# Minimum ratings per block group to justify a task (beyond the first two groups), and maximum blocks per group.
LEAST_LANE_RATINGS = 50_000
LANE_BLOCKS = 4

# `needed_by` lists the block groups on the opposite side that hold ratings for the id.
_SOLVED = (
    "split int, id bigint, bias double, factors array<double>, needed_by array<int>"
)


class RidgePenalty(NamedTuple):
    """L2 penalty per rating for each split, plus a pseudo-count added to every id's number of ratings."""

    regularisations: Sequence[float]
    prior_ratings: float

    def solve(self, split: int, moments: np.ndarray) -> np.ndarray:
        """Solve for each id's bias and factors, given its weighted normal equations `[X'WX | X'Wy]`."""
        penalty = (
            self.regularisations[split] * (moments[:, :1, :1] + self.prior_ratings)
            + 1e-9
        )
        return np.linalg.solve(
            moments[:, :, :-1] + penalty * np.eye(moments.shape[1]), moments[:, :, -1:]
        )[:, :, 0]


class RatingBlocks(NamedTuple):
    """Materialised user or item blocks, and whether any id is shared across blocks."""

    blocks: DataFrame
    has_shared: bool

    def solve(self, others: DataFrame, ridge: RidgePenalty) -> DataFrame:
        """Fit each id by ridge regression, holding the opposite side's `bias` and `factors` fixed."""
        routed_df = others.select(
            "split", explode("needed_by").alias("lane"), "id", "bias", "factors"
        )
        cogrouped = self.blocks.groupBy("split", "lane").cogroup(
            routed_df.groupBy("split", "lane")
        )
        solved_df = settle(
            cogrouped.applyInArrow(
                lambda left, right: _solve_block_group(ridge, left, right),
                f"{_SOLVED}, sums binary",
            )
        )
        unshared_df = solved_df.filter("sums IS NULL").drop("sums")
        if not self.has_shared:
            return unshared_df
        partials = solved_df.filter("sums IS NOT NULL").groupBy("split", "id")
        return unshared_df.union(
            settle(
                partials.applyInArrow(
                    lambda group: _solve_shared_id(ridge, group), _SOLVED
                )
            )
        )


def build_rating_blocks(
    pairs: DataFrame, num_splits: int, max_split_rows: int
) -> tuple[RatingBlocks, RatingBlocks, DataFrame]:
    """Pack rows of `split`, `user`, `item`, `weight` and `rating` into blocks, given the largest split's row count.

    Returns the user blocks, the item blocks, and a DataFrame of each user's `split`, `id` and `needed_by`.
    """
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    min_blocks = max(1, math.ceil(max_split_rows / BLOCK_RATINGS))
    num_groups = max(
        2,
        min(cores // num_splits, max_split_rows // LEAST_LANE_RATINGS),
        math.ceil(min_blocks / LANE_BLOCKS),
    )
    num_blocks = num_groups * math.ceil(min_blocks / num_groups)
    hot_id_counts = {}
    block_tasks, group_tasks = (
        max(min(num_splits * n, cores), num_splits * (n - 2))
        for n in (num_blocks, num_groups)
    )
    for side, other_side in ("user", "item"), ("item", "user"):
        hot_ids_df = settle(
            pairs.groupBy("split", side)
            .count()
            .filter(col("count") > BLOCK_RATINGS // 4)
        )
        hot_id_counts[side], is_shared = hot_ids_df.count(), col("count").isNotNull()
        block = pmod(
            when(is_shared, xxhash64(other_side)).otherwise(xxhash64(side)),
            lit(num_blocks),
        ).cast("int")
        pairs = join_lookup(
            pairs, hot_ids_df, ["split", side], hot_id_counts[side], "left"
        )
        pairs = pairs.withColumns(
            {f"{side}_block": block, f"{side}_shared": is_shared}
        ).drop("count")

    def materialize_blocks(side: str, other_side: str) -> RatingBlocks:
        id_exprs = (
            f"bigint({side}) AS own",
            f"bigint({other_side}) AS other",
            f"{side}_shared AS is_shared",
        )
        routing_exprs = (
            "split",
            f"{side}_block AS block",
            f"{other_side}_block % {num_groups} AS other_lane",
        )
        partitioned_df = pairs.selectExpr(
            *routing_exprs, *id_exprs, "weight", "rating"
        ).repartition(block_tasks, "split", "block")
        packed_df = partitioned_df.groupBy("split", "block").applyInArrow(
            _serialize_block, "split int, block int, packed binary"
        )
        blocks_df = packed_df.selectExpr(
            "split", f"block % {num_groups} AS lane", "packed"
        )
        return RatingBlocks(
            materialize_partitioned(blocks_df, group_tasks, "split", "lane"),
            hot_id_counts[side] > 0,
        )

    needed_by = collect_set(col("item_block") % num_groups).alias("needed_by")
    users_df = pairs.groupBy("split", col("user").alias("id")).agg(needed_by)
    return (
        materialize_blocks("user", "item"),
        materialize_blocks("item", "user"),
        users_df,
    )


class _Block(NamedTuple):
    """Sorted ids, their rating `counts`, and the ratings stored contiguously in id order.

    `others` holds each rating's index into `other_ids`. `offsets` holds the start of each id's slice of
    `needed_by`.
    """

    ids: np.ndarray
    counts: np.ndarray
    is_shared: np.ndarray
    offsets: np.ndarray
    needed_by: np.ndarray
    other_ids: np.ndarray
    others: np.ndarray
    weights: np.ndarray
    ratings: np.ndarray

    def moments(
        self, fixed_factors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of id indices and their moments, given a `[1, *factors, -bias]` row per opposite-side id."""
        starts = np.cumsum(self.counts) - self.counts
        width = fixed_factors.shape[1]
        for count in np.unique(self.counts):
            id_idx = np.flatnonzero(self.counts == count)
            for chunk in pieces(len(id_idx), (count + width) * width):
                rating_idx = starts[id_idx[chunk], None] + np.arange(count)
                values = fixed_factors[self.others[rating_idx]]
                values[:, :, -1] += self.ratings[rating_idx]
                yield id_idx[chunk], (
                    values[:, :, :-1] * self.weights[rating_idx][:, :, None]
                ).swapaxes(1, 2) @ values


def _serialize_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by(
        [(name, "ascending") for name in ("own", "other_lane", "other")]
    )
    src_ids, dst_ids, dst_groups, is_shared, weights, ratings = (
        rows[name].to_numpy()
        for name in ("own", "other", "other_lane", "is_shared", "weight", "rating")
    )
    ids, id_starts, counts = np.unique(src_ids, return_index=True, return_counts=True)
    route_starts = np.flatnonzero(
        np.append(
            True, (src_ids[1:] != src_ids[:-1]) | (dst_groups[1:] != dst_groups[:-1])
        )
    )
    offsets = np.searchsorted(route_starts, np.append(id_starts, len(src_ids))).astype(
        np.int32
    )
    other_ids, others = np.unique(dst_ids, return_inverse=True)
    others, weights = (
        values.astype(np.min_scalar_type(values.max())) for values in (others, weights)
    )
    block = _Block(
        ids,
        counts,
        is_shared[id_starts],
        offsets,
        dst_groups[route_starts],
        other_ids,
        others,
        weights,
        ratings,
    )
    np.savez(buffer := io.BytesIO(), **block._asdict())
    return rows.select(["split", "block"])[:1].append_column(
        "packed", pa.array([buffer.getvalue()])
    )


def _solve_block_group(
    ridge: RidgePenalty, blocks: pa.Table, factor_table: pa.Table
) -> pa.Table:
    """Solve a group's blocks sequentially, reusing one copy of the opposite side's factors."""
    split = blocks["split"][0].as_py()
    factor_ids = factor_table["id"].to_numpy()
    solutions = []
    fixed_factors = np.column_stack(
        [
            np.ones(len(factor_table)),
            to_matrix(factor_table["factors"]),
            -factor_table["bias"].to_numpy(),
        ]
    )
    sort_order = np.argsort(factor_ids)
    for serialized in blocks["packed"]:
        block = _Block(**np.load(io.BytesIO(serialized.as_py())))
        factor_idx = sort_order[
            np.searchsorted(factor_ids[sort_order], block.other_ids)
        ]
        solutions.append(
            _solve_block(
                ridge,
                split,
                block._replace(others=factor_idx[block.others]),
                fixed_factors,
            )
        )
    return pa.concat_tables(solutions)


def _solve_block(
    ridge: RidgePenalty, split: int, block: _Block, fixed_factors: np.ndarray
) -> pa.Table:
    """Return a `_SOLVED` row for each id in a block. Shared ids also carry the block's partial moments in `sums`."""
    coefficients = np.empty((len(block.ids), fixed_factors.shape[1] - 1))
    partial_sums = [None] * len(block.ids)
    for id_idx, moments in block.moments(fixed_factors):
        coefficients[id_idx] = ridge.solve(split, moments)
        for i in np.flatnonzero(block.is_shared[id_idx]):
            partial_sums[id_idx[i]] = moments[i].tobytes()
    rows = _build_solution_table(
        split,
        block.ids,
        coefficients,
        pa.ListArray.from_arrays(block.offsets, block.needed_by),
    )
    return rows.append_column("sums", pa.array(partial_sums, pa.binary()))


def _solve_shared_id(ridge: RidgePenalty, partials: pa.Table) -> pa.Table:
    split = partials["split"][0].as_py()
    dim = 1 + len(partials["factors"][0])
    moments = sum(map(np.frombuffer, sorted(partials["sums"].to_pylist()))).reshape(
        1, dim, dim + 1
    )
    needed_by = np.unique(partials["needed_by"].combine_chunks().flatten())
    return _build_solution_table(
        split,
        partials["id"].to_numpy()[:1],
        ridge.solve(split, moments),
        to_lists(needed_by[None]),
    )


def _build_solution_table(
    split: int, ids: np.ndarray, coefficients: np.ndarray, needed_by: pa.Array
) -> pa.Table:
    model_cols = {
        "bias": coefficients[:, 0].copy(),
        "factors": to_lists(coefficients[:, 1:]),
    }
    return pa.table(
        {
            "split": np.full(len(ids), split, np.int32),
            "id": ids,
            **model_cols,
            "needed_by": needed_by,
        }
    )
