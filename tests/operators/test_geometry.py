import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.execution import create_local_dataframe
from millrace.operators import neighbours
from millrace.operators.blocks import compare_blocks
from millrace.operators.components import connected_components
from millrace.operators.dense_groups import find_nearby_cubes
from millrace.operators.kmeans import fit_kmeans
from millrace.operators.passes import NotConvergedError
from tests import brute_force
from tests.support import assert_same_rows, physical_plan


def test_skewed_cell_is_split_and_each_pair_is_compared_once(spark):
    def compute_block_stats(left, right):
        return pa.table(
            {
                "cell": left["cell"][:1],
                "pairs": [len(left) * len(right)],
                "rows": [max(len(left), len(right))],
            }
        )

    df = spark.range(300).selectExpr("id", "if(id < 290, 0, id) AS cell")
    block_stats_df = compare_blocks(
        df.filter("id < 292"),
        df.filter("id > 99"),
        compute_block_stats,
        "cell bigint, pairs bigint, rows int",
        50,
    )
    assert_same_rows(
        block_stats_df.groupBy("cell").sum("pairs"),
        [(0, 290 * 190), (290, 1), (291, 1)],
    )
    assert block_stats_df.agg(F.max("rows")).first()[0] < 75


@pytest.mark.parametrize(
    "sample_values", [0, 2**20], ids=["one crowded cell", "many cells"]
)
def test_knn_is_exact_with_duplicates_outliers_folds_and_multiple_searches(
    spark, monkeypatch, sample_values
):
    monkeypatch.setattr("millrace.operators.boxes.SAMPLE_VALUES", sample_values)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    vectors = np.random.default_rng(2).integers(0, 12, (1500, 3)) + 1e6
    vectors[:500], vectors[-3:] = vectors[0], vectors[-3:] * 50
    ids = np.arange(1500)[::-1] + 2**60
    search = np.arange(1500) % 2
    fold = np.arange(1500) % 3
    rows = zip(
        search.tolist(), ids.tolist(), fold.tolist(), vectors.tolist(), strict=True
    )
    points = create_local_dataframe(
        spark, rows, "search int, id bigint, fold int, vector array<double>"
    )
    expected = [
        (
            search[query_idx],
            ids[query_idx],
            rank,
            ids[neighbour_idx],
            distances[neighbour_idx] ** 2,
        )
        for query_idx, distances in enumerate(
            brute_force.pairwise_distances(vectors, vectors)
        )
        for rank, neighbour_idx in enumerate(
            brute_force.nearest_indices(
                distances,
                ids,
                3,
                (search == search[query_idx]) & (fold != fold[query_idx]),
            ),
            1,
        )
    ]
    result_df = neighbours.nearest_neighbours(points, points, 3)
    assert "Cartesian" not in physical_plan(
        result_df
    ) and "NestedLoop" not in physical_plan(result_df)
    assert_same_rows(result_df, expected)


def test_knn_returns_all_other_points_when_k_exceeds_point_count(spark):
    points = create_local_dataframe(
        spark, [(1, [0.0]), (2, [3.0]), (3, [3.0])], "id bigint, vector array<double>"
    )
    expected = [(1, 1, 2), (1, 2, 3), (2, 1, 3), (2, 2, 1), (3, 1, 2), (3, 2, 1)]
    for result_df in (
        neighbours.nearest_neighbours(points, points, 5),
        neighbours.find_approximate_neighbours(points, 5),
    ):
        assert_same_rows(result_df.select("id", "place", "neighbour_id"), expected)


@pytest.mark.parametrize("block_edges", [100, 1000], ids=["contracted", "at once"])
def test_long_chain_forms_one_connected_component(spark, block_edges):
    chain = np.random.default_rng(4).permutation(300).tolist()
    edges = [(0, *edge) for edge in zip(chain, chain[1:], strict=False)] + [
        (1, 5, 9),
        (1, 9, 7),
        (1, 3, 3),
        (1, 2, 1),
    ]
    labels = connected_components(
        create_local_dataframe(spark, edges, "graph int, src bigint, dst bigint"),
        block_edges,
    )
    assert_same_rows(
        labels,
        [(0, node, 0) for node in range(1, 300)] + [(1, 7, 5), (1, 9, 5), (1, 2, 1)],
    )


def test_kmeans_finds_small_outlier_cluster_without_duplicate_centroids(spark):
    points = spark.range(60_000).selectExpr(
        "array(double(if(id < 3, 1000, id % 2)), 0D) AS vector"
    )
    models = fit_kmeans(points, [2, 5])
    assert models[2].sizes.tolist() == [59_997, 3] and models[
        2
    ].inertia == pytest.approx(59_997 / 4, rel=1e-3)
    assert sorted(models[5].centres[:, 0]) == [0, 1, 1000] and models[5].inertia == 0


@pytest.mark.parametrize(
    ("limit", "fit"),
    [
        ("operators.kmeans.MAX_PASSES", lambda points: fit_kmeans(points, [3])),
    ],
)
def test_fit_raises_when_not_converged_within_max_passes(
    spark, monkeypatch, limit, fit
):
    monkeypatch.setattr(f"millrace.{limit}", 1)
    with pytest.raises(NotConvergedError):
        fit(spark.range(300).selectExpr("array(sin(id), cos(id * id)) AS vector"))


def test_cubes_are_paired_only_when_close_on_all_axes(spark):
    # The cubes are close on the first three axes, so only the last axis separates them.
    cubes = np.unique(
        np.random.default_rng(2).integers(0, [2, 4, 2, 400], (600, 4)), axis=0
    )
    min_sq_distances = np.square(np.maximum(np.abs(cubes[:, None] - cubes) - 1, 0)).sum(
        axis=2
    )
    expected = cubes[np.argwhere(np.triu(min_sq_distances <= 2.002**2, 1))].tolist()
    pairs = find_nearby_cubes(
        create_local_dataframe(spark, zip(cubes.tolist()), "cube array<bigint>"),
        4,
        2.002,
    ).collect()
    assert sorted(map(list, pairs)) == expected and len(pairs) < 5 * len(cubes)
