from millrace.ml import rating_blocks
from millrace.ml.recommender import fit_recommender, iter_recommender_models
from tests.support import assert_same_rows, work_done


def test_iteration_shuffles_only_factors(spark):
    ratings = spark.range(40_000).selectExpr(
        "0 AS split",
        "id % 2000 AS user",
        "pmod(hash(id), 1000) AS item",
        "3 + 2 * sin(id * id) AS rating",
    )
    models = iter_recommender_models(ratings, (1.0, 5.0), [0.02])
    next(models)
    with work_done(spark) as metrics:
        next(models)
    assert 0 < metrics["shuffled"] < 300 * 3000


def test_splitting_hot_keys_across_blocks_preserves_predictions(spark, monkeypatch):
    ratings = spark.range(900).selectExpr(
        "0 AS split",
        "if(id > 700, 0, id % 301) AS user",
        "if(id < 300, 0, id % 170) AS item",
        "3 + 2 * sin(id * id) AS rating",
    )
    baseline_model = fit_recommender(
        ratings, (1.0, 5.0), passes=2, regularisation=0.02, rank=2
    )
    monkeypatch.setattr(rating_blocks, "BLOCK_RATINGS", 200)
    split_model = fit_recommender(
        ratings, (1.0, 5.0), passes=2, regularisation=0.02, rank=2
    )
    assert_same_rows(
        split_model.predict(ratings), baseline_model.predict(ratings).collect()
    )


def test_factor_shuffle_size_does_not_grow_with_block_count(spark, monkeypatch):
    ratings = spark.range(40_000).selectExpr(
        "0 AS split",
        "id % 2000 AS user",
        "pmod(hash(id), 1000) AS item",
        "3 + 2 * sin(id * id) AS rating",
    )

    def measure_second_iteration():
        models = iter_recommender_models(ratings, (1.0, 5.0), [0.02])
        next(models)
        with work_done(spark) as metrics:
            model = next(models)
        return model, metrics["shuffled"]

    two_block_model, two_block_shuffle_size = measure_second_iteration()
    monkeypatch.setattr(rating_blocks, "BLOCK_RATINGS", 5000)
    eight_block_model, eight_block_shuffle_size = measure_second_iteration()
    assert 0 < eight_block_shuffle_size < 1.05 * two_block_shuffle_size
    assert_same_rows(eight_block_model.users, two_block_model.users.collect())
    assert_same_rows(eight_block_model.items, two_block_model.items.collect())
