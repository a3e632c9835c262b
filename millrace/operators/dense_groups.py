"""Density clustering (DBSCAN) of vectors of any dimension, for a single parameter setting.

Space is divided into grid cells small enough that all points in a cell are neighbours, so clusters are connected
components of cells. Comparing one representative point per cell connects nearly all cells in a dense region.
Individual points are compared only between nearby cells that are still in different components after that.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from millrace.execution import create_local_dataframe, materialize
from millrace.operators.blocks import compare_blocks
from millrace.operators.components import connected_components
from millrace.operators.joins import join_lookup, salted_join
from millrace.operators.matrices import to_matrix
from millrace.operators.neighbours import nearest_neighbours
from millrace.operators.ordering import with_row_numbers

_BLOCK_POINTS = 1024


def with_dbscan_clusters(
    df: DataFrame, dimensions: int, radius: float, min_neighbours: int
) -> DataFrame:
    """Add `point_kind` ('core', 'border' or 'noise') and `cluster_no` to rows with a finite `vector`.

    A core row has at least `min_neighbours` other rows within `radius`, including duplicates. Clusters are numbered
    from 1 in order of their smallest core vector. A border row joins the lowest-numbered adjacent cluster, and
    noise rows get 0.
    """
    points = with_row_numbers(df.groupBy("vector").count(), ["vector"], "id")
    neighbours = nearest_neighbours(points, points, max(1, min_neighbours)).filter(
        sqrt("squared_distance") <= radius
    )
    vector_counts = points.selectExpr("id AS neighbour_id", "count AS copies")
    weighted_neighbours = join_lookup(
        materialize(neighbours), vector_counts, ["neighbour_id"], points.count()
    )
    neighbour_counts = points.join(
        weighted_neighbours.groupBy("id").agg(F.sum("copies").alias("others")),
        "id",
        "left",
    )
    core_points = neighbour_counts.filter(
        col("count") - 1 + zeroifnull("others") >= min_neighbours
    ).select("id", "vector")

    components = materialize(_label_core_components(core_points, dimensions, radius))
    cluster_numbers = with_row_numbers(
        components.select("component").distinct(), ["component"], "own"
    )
    core_clusters = materialize(
        salted_join(components, cluster_numbers, ["component"], ["id"]).select(
            "id", "own"
        )
    )
    adjacent_clusters = (
        weighted_neighbours.join(
            core_clusters.toDF("neighbour_id", "next"), "neighbour_id"
        )
        .groupBy("id")
        .agg(F.min("next"))
    )
    point_kind = (
        when(isnotnull("own"), "core")
        .when(isnotnull("next"), "border")
        .otherwise("noise")
    )
    labelled = points.join(core_clusters, "id", "left").join(
        adjacent_clusters.toDF("id", "next"), "id", "left"
    )
    assignments = labelled.select(
        "vector",
        point_kind.alias("point_kind"),
        expr("coalesce(own, next, 0) AS cluster_no"),
    )
    return salted_join(df, assignments, ["vector"], df.columns, sizes=points)


def _label_core_components(
    core_points: DataFrame, dimensions: int, radius: float
) -> DataFrame:
    """Label each core point with the smallest id in its connected component of the neighbour graph."""
    axes = range(dimensions)
    cell_size = 0.999 * radius / math.sqrt(dimensions)
    binned_points = materialize(
        core_points.withColumn(
            "cube", transform("vector", lambda value: floor(value / cell_size))
        )
    )
    low, high = (
        array(*(agg_func(col("vector")[axis]) for axis in axes))
        for agg_func in (F.min, F.max)
    )
    aggregates = (
        F.min("id").alias("node"),
        min_by("vector", "id").alias("envoy"),
        low.alias("low"),
        high.alias("high"),
    )
    cells = materialize(
        binned_points.groupBy("cube").agg(struct(*aggregates).alias("one"))
    )
    cell_points = materialize(
        salted_join(binned_points, cells.select("cube", "one.node"), ["cube"], ["id"])
    )

    def boxes_within_radius(
        low: str, high: str, other_low: str, other_high: str
    ) -> Column:
        squared_gaps = (
            f"pow(greatest({other_low}[{n}] - {high}[{n}], {low}[{n}] - {other_high}[{n}], 0), 2)"
            for n in axes
        )
        return sqrt(expr(" + ".join(squared_gaps))) <= radius

    nearby_cells = (
        find_nearby_cubes(cells, dimensions, radius / cell_size)
        .join(cells, "cube")
        .selectExpr("other AS cube", "one")
    )
    nearby_cells = nearby_cells.join(cells.toDF("cube", "other"), "cube").drop("cube")
    cell_pairs = materialize(
        nearby_cells.filter(
            boxes_within_radius("one.low", "one.high", "other.low", "other.high")
        )
    )
    connected_pairs = cell_pairs.filter(
        boxes_within_radius("one.envoy", "one.envoy", "other.envoy", "other.envoy")
    )
    components = connected_components(
        connected_pairs.selectExpr("0 AS graph", "one.node AS src", "other.node AS dst")
    )

    for side in ("one", "other"):
        labelled_pairs = cell_pairs.withColumn("node", col(side)["node"]).join(
            components.drop("graph"), "node", "left"
        )
        cell_pairs = labelled_pairs.withColumn(
            f"{side}_part", coalesce("component", "node")
        ).drop("node", "component")
    unresolved_pairs = cell_pairs.filter("one_part != other_part").selectExpr(
        "array(one.node, other.node) AS cell",
        "stack(2, one.node, other, other.node, one) AS (node, opposite)",
    )
    candidates = salted_join(cell_points, unresolved_pairs, ["node"], ["id"])
    candidates = materialize(
        candidates.filter(
            boxes_within_radius("vector", "vector", "opposite.low", "opposite.high")
        )
    )

    def find_edge(left: pa.Table, right: pa.Table) -> pa.Table:
        axis_values = zip(
            to_matrix(left["vector"]).T, to_matrix(right["vector"]).T, strict=True
        )
        is_connected = (
            math.sqrt(sum((a[:, None] - b) ** 2 for a, b in axis_values).min())
            <= radius
        )
        return pa.table(
            {"graph": [0], "src": left["node"][:1], "dst": right["node"][:1]}
        ).filter([is_connected])

    pair_sides = (
        candidates.filter(f"node = cell[{side}]").select("cell", "node", "id", "vector")
        for side in (0, 1)
    )
    edges = compare_blocks(
        *pair_sides, find_edge, "graph int, src bigint, dst bigint", _BLOCK_POINTS
    )
    labelled = salted_join(
        cell_points,
        connected_components(edges.union(components)),
        ["node"],
        ["id"],
        "left",
    )
    return labelled.select("id", coalesce("component", "node").alias("component"))


def find_nearby_cubes(cubes: DataFrame, dimensions: int, max_gap: float) -> DataFrame:
    """Return pairs of occupied cubes at most `max_gap` side lengths apart, with `cube` less than `other`.

    Pairs of coordinate prefixes are extended one axis at a time and kept only while both are occupied and within
    `max_gap`. Every axis therefore prunes candidates, and empty space is never enumerated. Prefixes with many
    extensions are salted to avoid skew.
    """
    pairs = create_local_dataframe(
        cubes.sparkSession,
        [([], [], 0.0)],
        "stem array<bigint>, other array<bigint>, gap double",
    )
    offsets = explode(sequence(lit(-1 - int(max_gap)), lit(1 + int(max_gap))))
    for axis in range(dimensions):
        prefixes = materialize(
            cubes.select(F.slice("cube", 1, axis + 1).alias("cube")).distinct()
        )
        extended = salted_join(
            prefixes.withColumn("stem", F.slice("cube", 1, axis)),
            pairs,
            ["stem"],
            ["cube"],
        )
        candidates = extended.withColumn("step", offsets).selectExpr(
            "cube AS stem",
            f"array_append(other, cube[{axis}] + step) AS other",
            "gap + pow(greatest(abs(step) - 1, 0), 2) AS gap",
        )
        nearby_pairs = candidates.filter(
            (col("gap") <= max_gap**2) & (col("stem") <= col("other"))
        )
        pairs = materialize(
            nearby_pairs.join(prefixes.toDF("other"), "other", "left_semi")
        )
    return pairs.filter("stem < other").selectExpr("stem AS cube", "other")
