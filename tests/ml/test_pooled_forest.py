import pytest
from pyspark.ml.regression import RandomForestRegressor

from millrace.ml import pooled_forest, regression


def test_large_input_uses_pooled_forest_and_matches_mllib_rmse(spark, monkeypatch):
    feature_exprs = (
        "id % 7 AS day",
        "pmod(hash(id), 300) AS shop",
        "int(id % 97 > 0) AS open",
    )
    df = spark.range(6000).selectExpr("id", *feature_exprs)
    df = df.selectExpr("*", "open * (5 + day / 3 + shop / 100) AS truth", "1 AS weight")
    df = df.selectExpr("*", "truth + sin(id * id) AS label")

    def compute_rmse():
        forest = regression.build_random_forest(60, 5, features_per_split="0.5")
        scored_df = regression.with_predictions(
            df, df.filter("id % 5 > 0"), ["day", "shop", "open"], forest
        )
        return (
            scored_df.filter("id % 5 = 0")
            .selectExpr("sqrt(avg(pow(prediction - label, 2)))")
            .first()[0]
        )

    expected = compute_rmse()
    monkeypatch.setattr(regression, "STORED_DRAWS", 1000)
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    assert compute_rmse() == pytest.approx(expected, rel=0.03)


def test_rows_are_bootstrapped_independently_and_leaves_predict_their_mean(
    spark, monkeypatch
):
    monkeypatch.setattr(regression, "STORED_DRAWS", 0)
    df = spark.range(400).selectExpr(
        "id % 2 AS side", "if(id % 2 = 0, 7, id % 4) AS label", "1 AS weight"
    )
    scored_df = regression.with_predictions(
        df, df, ["side"], regression.build_random_forest(1, 3)
    )
    pure_leaf_value, mixed_leaf_value = (
        value
        for _, value in sorted(
            scored_df.select("side", "prediction").distinct().collect()
        )
    )
    assert pure_leaf_value == 7 and 0 < abs(mixed_leaf_value - 2) < 0.3


def test_identical_cells_are_merged_across_partitions(spark, monkeypatch):
    df = spark.range(4000, numPartitions=20).selectExpr(
        "id % 10 AS a", "id div 10 % 20 AS b", "sin(id) AS label"
    )
    original_histograms = pooled_forest._histograms
    cell_count = spark.sparkContext.accumulator(0)

    def spy_histograms(levels, candidate_features, forest, batches):
        batches = list(batches)
        cell_count.add(sum(len(batch["cells"].flatten()) for batch in batches))
        return original_histograms(levels, candidate_features, forest, batches)

    monkeypatch.setattr(pooled_forest, "_histograms", spy_histograms)
    pooled_forest.fit_forest_predictor(
        df, 4000, ["a", "b"], pooled_forest.ForestParams(2, 1, 32, 2, 1)
    )
    assert cell_count.value == 200
