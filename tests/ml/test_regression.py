import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from millrace.execution import create_local_dataframe
from millrace.ml.boosting import BoostingParams
from millrace.ml.features import with_target_encoding
from millrace.ml.recommender import PRIOR_RATINGS, fit_recommender
from millrace.ml.regression import (
    cell_aggregates,
    predict_held_out,
    build_linear_regression,
)
from millrace.operators.top_items import recommend_unseen_items
from millrace.session import session_setting
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 3000, 1, 2).selectExpr(
        "int(id % 2) AS split",
        "id % 11 = 0 AS held_out",
        "id % 5 AS a",
        "id % 7 AS b",
        "a * b + 9 * sin(id * id) AS y",
    )


@pytest.fixture(scope="module")
def cells(rows):
    return rows.groupBy("split", "held_out", "a", "b").agg(*cell_aggregates(col("y")))


def test_least_squares_on_aggregated_cells_matches_row_level_fit(rows, cells):
    train_matrix = (
        rows.where("split = 1 AND NOT held_out")
        .selectExpr("1", "a", "b", "y")
        .toPandas()
        .to_numpy()
    )
    weights = np.linalg.lstsq(train_matrix[:, :3], train_matrix[:, 3])[0]
    predictions_df = predict_held_out(
        cells, ["a", "b"], {"linear": build_linear_regression()}
    ).where("split = 1")
    expected = [(a, b, weights @ [1, a, b]) for a in range(5) for b in range(7)]
    assert_same_rows(predictions_df.select("a", "b", "prediction"), expected)


def reference_tree_predictions(
    feature_matrix, residuals, queries, max_depth, min_leaf_rows
):
    """Fit one regression tree by exhaustive threshold search on unaggregated rows and predict the queries."""
    splits = [
        (
            sum(
                child.var() * len(child)
                for child in (residuals[is_left], residuals[~is_left])
            ),
            feature,
            threshold,
        )
        for feature, column in enumerate(feature_matrix.T)
        for threshold in np.unique(column)
        if max_depth
        and min_leaf_rows
        <= (is_left := column <= threshold).sum()
        <= len(column) - min_leaf_rows
    ]
    if not splits:
        return np.full(len(queries), residuals.mean())
    _, feature, threshold = min(splits)
    is_left = feature_matrix[:, feature] <= threshold
    child_predictions = (
        reference_tree_predictions(
            feature_matrix[mask], residuals[mask], queries, max_depth - 1, min_leaf_rows
        )
        for mask in (is_left, ~is_left)
    )
    return np.where(queries[:, feature] <= threshold, *child_predictions)


def test_boosting_on_aggregated_cells_matches_row_level_reference(rows, cells):
    models = {
        "slow": BoostingParams(3, 10, 0.01),
        "coarse": BoostingParams(5, 3, 0.5, leaf_rows=150),
    }
    expected = set()
    for split, split_pdf in rows.toPandas().groupby("split"):
        feature_matrix, is_train = (
            split_pdf[["a", "b"]].to_numpy(),
            ~split_pdf.held_out.to_numpy(),
        )
        for name, (
            max_depth,
            num_trees,
            learning_rate,
            min_leaf_rows,
        ) in models.items():
            predicted = np.full(len(split_pdf), split_pdf.y[is_train].mean())
            for _ in range(num_trees):
                residuals = (split_pdf.y.to_numpy() - predicted)[is_train]
                predicted += learning_rate * reference_tree_predictions(
                    feature_matrix[is_train],
                    residuals,
                    feature_matrix,
                    max_depth,
                    min_leaf_rows,
                )
            expected |= {
                (name, split, *cell, value)
                for cell, value in zip(feature_matrix.tolist(), predicted, strict=True)
            }
    predictions_df = predict_held_out(cells, ["a", "b"], models)
    assert_same_rows(
        predictions_df.select("model", "split", "a", "b", "prediction"), expected
    )


def test_target_encoding_ignores_held_out_labels(spark):
    rows = [
        (0, False, "x", 1, 2.0),
        (0, False, "y", 1, 6.0),
        (0, True, "x", 9, 99.0),
        (0, True, "new", 9, 99.0),
    ]
    cells = create_local_dataframe(
        spark,
        rows,
        "split int, held_out boolean, kind string, weight int, label double",
    )
    encoded_df = with_target_encoding(cells, {"code": ["kind"]}, prior_weight=1.0)
    assert_same_rows(
        encoded_df.select("kind", "code"),
        [("x", 3.0), ("y", 5.0), ("x", 3.0), ("new", 4.0)],
    )


def test_top_k_recommendations_match_brute_force(spark):
    rng = np.random.default_rng(8)
    users = rng.normal(0, 0.4, (20, 3))
    items = np.vstack([rng.normal(0, 0.4, (55, 3)), np.zeros((5, 3))])
    seen = rng.random((20, 60)) < 0.3
    seen[0, 2:] = True

    def make_factors_df(matrix):
        rows = [
            (row_id, bias, factors)
            for row_id, (bias, *factors) in enumerate(matrix.tolist())
        ]
        return create_local_dataframe(
            spark, rows, "id bigint, bias double, factors array<double>"
        )

    rated_df = create_local_dataframe(
        spark, np.argwhere(seen).tolist(), "user bigint, item bigint"
    )
    scores = users[:, :1] + items[:, 0] + users[:, 1:] @ items[:, 1:].T
    expected = [
        (user, item, scores[user, item], rank)
        for user in range(20)
        for rank, item in enumerate(
            [i for i in np.argsort(-scores[user], kind="stable") if not seen[user, i]][
                :4
            ],
            1,
        )
    ]
    assert_same_rows(
        recommend_unseen_items(
            make_factors_df(users), make_factors_df(items), rated_df, 4, page_items=6
        ),
        expected,
    )


def test_recommender_recovers_rank_one_ratings_and_predicts_mean_for_unknown_ids(spark):
    pairs_df = spark.range(10_000).selectExpr(
        "0 AS split", "id div 100 + 10000000000 AS user", "id % 100 AS item"
    )
    ratings = pairs_df.withColumn(
        "rating", when(col("user") % 2 == col("item") % 2, 5).otherwise(1)
    )
    model = fit_recommender(ratings, (0.0, 6.0), passes=3, regularisation=0.0, rank=1)
    cold_start_df = create_local_dataframe(
        spark, [(0, -1, -1, 3)], "split int, user bigint, item bigint, rating int"
    )
    assert (
        model.predict(ratings.union(cold_start_df))
        .selectExpr("max(abs(prediction - rating))")
        .first()[0]
        < 1e-4
    )


def test_splitting_hot_item_preserves_predictions_and_user_factors_solve_normal_equations(
    spark,
):
    ratings = spark.range(900).selectExpr(
        "0 AS split",
        "id % 301 AS user",
        "if(id < 300, 0, id % 17) AS item",
        "3 + 2 * sin(id * id) AS rating",
    )
    baseline_model = fit_recommender(
        ratings, (1.0, 5.0), passes=2, regularisation=0.02, rank=2
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        split_model = fit_recommender(
            ratings, (1.0, 5.0), passes=2, regularisation=0.02, rank=2
        )
    assert_same_rows(
        split_model.predict(ratings), baseline_model.predict(ratings).collect()
    )

    user_ratings = (
        ratings.where("user = 5")
        .join(baseline_model.items, expr("item = id"))
        .toPandas()
    )
    design = np.column_stack(
        [np.ones(len(user_ratings)), np.stack(user_ratings.factors)]
    )
    target = user_ratings.rating - baseline_model.means[0] - user_ratings.bias
    solution = np.linalg.solve(
        design.T @ design + 0.02 * (len(user_ratings) + PRIOR_RATINGS) * np.eye(3),
        design.T @ target,
    )
    user = baseline_model.users.where("id = 5").first()
    assert [user.bias, *user.factors] == pytest.approx(solution) and np.abs(
        solution
    ).min() > 1e-3
