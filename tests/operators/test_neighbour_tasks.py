from millrace.operators import neighbours
from tests.support import assert_same_rows


def test_partition_size_is_bounded_when_replicating_vectors_to_cells(
    spark, monkeypatch
):
    points = spark.range(600).selectExpr(
        "id", "transform(sequence(1, 4), n -> sin(id * id * n)) AS vector"
    )
    expected = neighbours.build_knn_graph(points, 3, approximate=True).collect()
    compare_blocks = neighbours.compare_blocks
    max_partition_sizes = []

    def compare_blocks_spy(left, *args, **kwargs):
        max_partition_sizes.append(
            left.selectExpr("spark_partition_id()", "vector")
            .toPandas()
            .iloc[:, 0]
            .value_counts()
            .max()
        )
        return compare_blocks(left, *args, **kwargs)

    monkeypatch.setattr(neighbours, "compare_blocks", compare_blocks_spy)
    monkeypatch.setattr(neighbours, "TASK_COPIES", 200)
    assert_same_rows(neighbours.build_knn_graph(points, 3, approximate=True), expected)
    assert max(max_partition_sizes[:2]) < 500
