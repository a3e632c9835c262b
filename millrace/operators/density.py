"""Density clustering (DBSCAN) of 2D points, for many parameter settings at once.

Core points are not linked pairwise. Following Gunawan (2013), the plane is divided into grid cells small enough
that all points in a cell are neighbours, and clusters are the connected components of cells. The cost of a dense
region is therefore linear in its number of points.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    get,
    least,
    lit,
    posexplode,
    rint,
    sqrt,
    struct,
    zeroifnull,
)

from millrace.execution import materialize
from millrace.functions.columns import array_literal
from millrace.operators.cell_links import (
    CELL_KEY,
    find_cell_links,
    shift_cells,
    summarise_cells,
)
from millrace.operators.components import connected_components
from millrace.operators.neighbours import nearest_neighbours

# Cell side length as a fraction of the radius: just under 1 / sqrt(2).
_CELL_SIDE = 0.7
_SETTING_KEY = ["radius_no", "min_neighbours"]


def find_lattice_neighbours(points: DataFrame, radius: int) -> DataFrame:
    """Return all neighbours within `radius` among distinct integer points, as `id`, `neighbour_id`, `distance`.

    A cell of side `radius` holds at most `radius ** 2` such points, which bounds the join on adjacent cells.
    """
    binned_points = points.withColumns(
        {f"cell_{axis}": floor(col(axis) / radius) for axis in "xy"}
    )
    candidates = binned_points.select(
        "cell_x", "cell_y", struct("id", "x", "y").alias("other")
    )
    dx = col("x") - col("other.x")
    dy = col("y") - col("other.y")
    return (
        shift_cells(binned_points, list(product((-1, 0, 1), repeat=2)))
        .join(candidates, ["cell_x", "cell_y"])
        .select(
            "id",
            col("other.id").alias("neighbour_id"),
            sqrt(dx * dx + dy * dy).alias("distance"),
        )
        .filter((col("distance") <= radius) & (col("id") != col("neighbour_id")))
    )


def find_nearest_neighbours_2d(points: DataFrame, count: int) -> DataFrame:
    """Return each point's `count` nearest neighbours as `id`, `place`, `neighbour_id` and `distance`."""
    vectors = points.select("id", array("x", "y").cast("array<double>").alias("vector"))
    neighbours = nearest_neighbours(vectors, vectors, count)
    return neighbours.select(
        "id", "place", "neighbour_id", sqrt("squared_distance").alias("distance")
    )


def run_dbscan_grid(
    points: DataFrame,
    neighbours: DataFrame,
    radii: Sequence[float],
    min_neighbours: Sequence[int],
) -> DataFrame:
    """Cluster points (`id`, `x`, `y`) for every combination of radius and minimum neighbour count.

    The `neighbours` table must list at least each point's `max(min_neighbours)` nearest neighbours within the
    largest radius; `find_lattice_neighbours` and `find_nearest_neighbours_2d` both produce such a table.
    A core point has at least `min_neighbours` other points within the radius. A cluster is identified by its
    smallest core point id, and a border point joins the adjacent cluster with the smallest id.

    The result has one row per point, `radius_no` (the index into `radii`) and `min_neighbours`, with the columns
    `neighbours` (counting only those in the input table), `point_kind` ('core', 'border' or 'noise') and `cluster`
    (null for noise).
    """
    binned_points = materialize(_assign_cells(points, neighbours, radii))
    with_levels = binned_points.withColumn(
        "level", least("neighbours", lit(max(min_neighbours)))
    )
    cell_clusters = materialize(
        _cluster_cells(
            with_levels.filter(col("level") >= min(min_neighbours)), min_neighbours
        )
    )

    core_points = binned_points.join(cell_clusters, CELL_KEY).filter(
        "neighbours >= min_neighbours"
    )
    non_core_points = (
        _explode_min_neighbours(binned_points, min_neighbours)
        .drop("slot")
        .filter("neighbours < min_neighbours")
    )
    border_clusters = (
        non_core_points.join(neighbours, "id")
        .filter("distance <= radius")
        .join(
            core_points.selectExpr(*_SETTING_KEY, "id AS neighbour_id", "cluster"),
            [*_SETTING_KEY, "neighbour_id"],
        )
        .groupBy(*_SETTING_KEY, "id")
        .agg(F.min("cluster").alias("cluster"))
    )
    labelled = core_points.unionByName(
        non_core_points.join(border_clusters, [*_SETTING_KEY, "id"], "left")
    )
    kind_sql = "CASE WHEN neighbours >= min_neighbours THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END"
    return labelled.select(
        *_SETTING_KEY,
        *points.columns,
        "neighbours",
        expr(kind_sql).alias("point_kind"),
        "cluster",
    )


def _assign_cells(
    points: DataFrame, neighbours: DataFrame, radii: Sequence[float]
) -> DataFrame:
    """Return one row per point and radius, with the point's neighbour count and grid cell."""
    neighbour_counts = array(*(count_if(col("distance") <= radius) for radius in radii))
    return (
        points.join(
            neighbours.groupBy("id").agg(neighbour_counts.alias("counts")), "id", "left"
        )
        .select(
            "*", posexplode(array_literal(radii, "double")).alias("radius_no", "radius")
        )
        .withColumn("neighbours", zeroifnull(get("counts", "radius_no")).cast("int"))
        .withColumns(
            {
                f"cell_{axis}": rint(col(axis) / (_CELL_SIDE * col("radius")))
                for axis in "xy"
            }
        )
        .drop("counts")
    )


def _explode_min_neighbours(df: DataFrame, min_neighbours: Sequence[int]) -> DataFrame:
    return df.select(
        "*",
        posexplode(array_literal(min_neighbours, "int")).alias(
            "slot", "min_neighbours"
        ),
    )


def _cluster_cells(core_points: DataFrame, min_neighbours: Sequence[int]) -> DataFrame:
    """Assign each cell a cluster for every `min_neighbours` value at which it contains a core point."""
    cells = summarise_cells(core_points, min_neighbours)
    graph_sql = f"radius_no * {len(min_neighbours)} + slot AS graph"
    edges = (
        _explode_min_neighbours(find_cell_links(cells, core_points), min_neighbours)
        .filter("level >= min_neighbours")
        .selectExpr(graph_sql, "one.nodes[slot] AS src", "other.nodes[slot] AS dst")
    )
    return (
        _explode_min_neighbours(cells, min_neighbours)
        .selectExpr(
            *CELL_KEY, "min_neighbours", graph_sql, "summary.nodes[slot] AS node"
        )
        .filter("node IS NOT NULL")
        .join(connected_components(edges), ["graph", "node"], "left")
        .select(
            *CELL_KEY, "min_neighbours", coalesce("component", "node").alias("cluster")
        )
    )
