"""Find pairs of grid cells that contain neighbouring core points.

Core points have the columns `radius_no`, `radius`, `cell_x`, `cell_y`, `id`, `x`, `y` and `level`. A point's level is
the highest neighbour-count threshold at which it is a core point. A link is valid up to the lower of its endpoints' levels.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, exists, explode, expr, sqrt, struct

from millrace.execution import materialize
from millrace.functions.columns import array_literal
from millrace.operators.blocks import compare_blocks

CELL_KEY = ["radius_no", "cell_x", "cell_y"]

# Use forward offsets only, so each candidate cell pair is generated once, from the lexicographically smaller cell.
_FORWARD_OFFSETS = [
    (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]
_DIRECTIONS = ("x", "-x", "y", "-y", "x + y", "x - y", "y - x", "-x - y")
_BLOCK_POINTS = 1024


def shift_cells(cells: DataFrame, offsets: Sequence[tuple[int, int]]) -> DataFrame:
    """Replicate each row once per offset, adding the offset to `cell_x` and `cell_y`."""
    exploded_df = cells.withColumn(
        "_step", explode(array_literal(offsets, "array<int>"))
    )
    shifted_cols = {
        "cell_x": expr("cell_x + _step[0]"),
        "cell_y": expr("cell_y + _step[1]"),
    }
    return exploded_df.withColumns(shifted_cols).drop("_step")


def summarise_cells(core_points: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Aggregate the core points of each cell into one `summary` struct.

    `nodes` holds the smallest core point ID at each level, which identifies the cell at that level. `outposts` holds
    the extreme points in eight directions at the cell's highest level. `low` and `high` bound all points in the cell.
    """
    node_ids = ", ".join(f"min(id) FILTER (WHERE level >= {level})" for level in levels)
    extreme_points = ", ".join(
        f"max(struct(level, {direction} AS extent, x, y))" for direction in _DIRECTIONS
    )
    summary = f"""struct(
        cell_x, cell_y, max(level) AS level, array({node_ids}) AS nodes, array({extreme_points}) AS outposts,
        struct(min(x) AS x, min(y) AS y) AS low, struct(max(x) AS x, max(y) AS y) AS high
    )"""
    return materialize(
        core_points.groupBy(*CELL_KEY, "radius").agg(expr(summary).alias("summary"))
    )


def find_cell_links(cells: DataFrame, core_points: DataFrame) -> DataFrame:
    """Return each pair of nearby cells (`one`, `other`) with the highest `level` at which they are linked.

    Comparing extreme points (`outposts`) resolves nearly all pairs; only the rest need a pairwise point comparison.
    """
    extremes_within_radius = exists(
        "one.outposts",
        lambda a: exists(
            "other.outposts", lambda b: _within_radius(a.x - b.x, a.y - b.y)
        ),
    )
    pair_key = concat_ws(
        " ", "radius_no", "one.cell_x", "one.cell_y", "other.cell_x", "other.cell_y"
    )
    pairs = materialize(
        shift_cells(cells.withColumnRenamed("summary", "one"), _FORWARD_OFFSETS)
        .join(cells.select(*CELL_KEY, col("summary").alias("other")), CELL_KEY)
        .filter(_box_within_radius("one.low", "one.high", "other"))
        .withColumns({"settled": extremes_within_radius, "cell": pair_key})
        .withColumns(
            {side: col(side).dropFields("outposts") for side in ("one", "other")}
        )
    )
    boundary_points = materialize(
        _find_boundary_points(pairs.filter("NOT settled"), core_points)
    )
    link_levels = compare_blocks(
        boundary_points.filter("is_one"),
        boundary_points.filter("NOT is_one"),
        _find_highest_link_level,
        "cell string, level int",
        _BLOCK_POINTS,
    )
    level = expr("if(settled, least(one.level, other.level), level)")
    return pairs.join(link_levels, "cell", "left").select(
        "radius_no", "one", "other", level.alias("level")
    )


def _within_radius(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy) <= col("radius")


def _box_within_radius(low_col: str, high_col: str, summary_col: str) -> Column:
    """Check whether the box with corners `low_col` and `high_col` is within the radius of a cell's bounding box."""
    axis_distances = (
        f"greatest({summary_col}.low.{a} - {high_col}.{a}, {low_col}.{a} - {summary_col}.high.{a}, 0)"
        for a in "xy"
    )
    return _within_radius(*map(expr, axis_distances))


def _find_boundary_points(pairs: DataFrame, core_points: DataFrame) -> DataFrame:
    """For both cells of each pair, return the distinct points within the radius of the other cell's bounding box."""
    sides = pairs.selectExpr(
        "cell",
        "radius_no",
        "stack(2, true, one, other, false, other, one) AS (is_one, own, opposite)",
    )
    return (
        core_points.join(sides.select("*", "own.cell_x", "own.cell_y"), CELL_KEY)
        .withColumn("point", struct("x", "y"))
        .filter(_box_within_radius("point", "point", "opposite"))
        .groupBy("cell", "is_one", "radius", "x", "y")
        .agg(F.min("id").alias("id"), F.max("level").alias("level"))
    )


def _find_highest_link_level(one: pa.Table, other: pa.Table) -> pa.Table:
    dx, dy = (
        np.subtract.outer(one[axis].to_numpy(), other[axis].to_numpy()) for axis in "xy"
    )
    levels = np.minimum.outer(one["level"].to_numpy(), other["level"].to_numpy())
    is_linked = np.sqrt(dx * dx + dy * dy) <= one["radius"][0].as_py()
    return pa.table(
        {"cell": one["cell"][:1], "level": [levels[is_linked].max(initial=-1)]}
    )
