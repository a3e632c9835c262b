import pytest

from millrace.ml import forests, knn
from millrace.ml.tuning import Trial
from tests.support import assert_same_rows


def test_large_knn_search_gives_same_votes_without_materializing_neighbour_rows(
    spark, monkeypatch
):
    vector_expr = (
        "array(double(pmod(hash(id), 25)), double(pmod(hash(id, 1), 25))) AS vector"
    )
    points = spark.range(1500).selectExpr(
        "id", "id % 3 AS fold", vector_expr, "pmod(hash(id, 2), 2) AS label"
    )
    points = points.selectExpr("*", "int(id < 5) AS search")
    expected = knn.compute_neighbour_votes(points, points, [2, 5]).collect()
    monkeypatch.setattr(knn, "NEIGHBOUR_ROWS", 0)
    monkeypatch.setattr(knn, "nearest_neighbours", None)
    assert_same_rows(knn.compute_neighbour_votes(points, points, [2, 5]), expected)


def test_large_input_uses_pooled_forests_and_matches_mllib_accuracy(spark, monkeypatch):
    df = spark.range(9000).selectExpr(
        "int(id % 3) AS fold", *(f"pmod(hash(id, '{x}'), 8) AS {x}" for x in "abcd")
    )
    df = df.selectExpr("fold", "a", "b", "c", "int(a - b + d / 2 > 2) AS class")
    settings = [
        forests.ForestSetting(tuple("abc"), criterion, 4, num_trees)
        for num_trees in (1, 30)
        for criterion in ("gini", "entropy")
    ]
    trials = [Trial(setting, (0, 1), (2,)) for setting in settings] + [
        Trial(settings[0], (7,), (2,))
    ]
    expected = forests.forest_accuracies(df, "class", trials)
    monkeypatch.setattr(forests, "POOLED_ROWS", 0)
    monkeypatch.setattr(forests, "_fit", None)
    actual = forests.forest_accuracies(df, "class", trials)
    assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
        expected[2:], abs=0.015
    )
