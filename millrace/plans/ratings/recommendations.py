"""Tune a movie recommender and generate recommendations."""

from collections.abc import Sequence
from itertools import islice, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, stddev_pop

from millrace.execution import create_local_dataframe, materialize
from millrace.functions.sampling import assign_fold
from millrace.ml.metrics import mae, rmse
from millrace.ml.recommender import fit_recommender, iter_recommender_models
from millrace.ml.tuning import FOLDS
from millrace.operators.joins import join_lookup
from millrace.plans.ratings.files import RatingFiles
from millrace.sources.delimited import read_csv

RATING_RANGE = (1.0, 5.0)
NUM_RECOMMENDATIONS = 15
MAX_ITER = 5
REG_PARAM = 0.2


def rating_model_search(
    spark: SparkSession,
    data_dir: str,
    passes: Sequence[int] = (5, 10),
    regularisations: Sequence[float] = (0.4, 0.6),
) -> DataFrame:
    """Grid-search the recommender's hyperparameters, reporting RMSE and MAE from five-fold cross-validation."""
    ratings = RatingFiles.of(spark, data_dir).ratings()
    ratings = materialize(
        _to_als_input(
            ratings.withColumn("fold", assign_fold(*ratings.columns, folds=FOLDS))
        )
    )
    # Each (regularisation, fold) pair is one split. Lower iteration counts reuse intermediate models of the same fit.
    replicated = ratings.withColumn(
        "split", explode(lit(list(range(len(regularisations) * FOLDS))))
    )
    is_validation = col("split") % FOLDS == col("fold")
    split_reg_params = [
        regularisation for regularisation in regularisations for _ in range(FOLDS)
    ]
    models = islice(
        iter_recommender_models(
            replicated.filter(~is_validation), RATING_RANGE, split_reg_params
        ),
        max(passes),
    )
    param_grid = list(product(passes, regularisations))
    scores = dict.fromkeys(param_grid, (None, None))
    for iteration, model in enumerate(models, start=1):
        if iteration in passes:
            metrics = rmse("rating", "prediction").alias("rmse"), mae(
                "rating", "prediction"
            ).alias("mae")
            fold_metrics = (
                model.predict(replicated.filter(is_validation))
                .groupBy("split")
                .agg(*metrics)
            )
            avg_metrics = (
                fold_metrics.groupBy(floor(col("split") / FOLDS))
                .avg("rmse", "mae")
                .collect()
            )
            scores |= {
                (iteration, regularisations[reg_index]): errors
                for reg_index, *errors in avg_metrics
            }
    best_params = min(param_grid, key=lambda params: scores[params][0] or 0.0)
    summary = ratings.agg(count("*"), stddev_pop("rating")).first()
    return create_local_dataframe(
        spark,
        [
            (*params, *scores[params], params == best_params, *summary)
            for params in param_grid
        ],
        "passes int, regularisation double, rmse double, mae double, is_best boolean, "
        "rating_count bigint, stars_std double",
    )


def movie_recommendations(
    spark: SparkSession,
    data_dir: str,
    picks: int = NUM_RECOMMENDATIONS,
    passes: int = MAX_ITER,
    regularisation: float = REG_PARAM,
) -> DataFrame:
    """Return each user's top `picks` unrated movies by predicted rating."""
    files = RatingFiles.of(spark, data_dir)
    ratings = materialize(_to_als_input(files.ratings()))
    return _fit_and_recommend(files, ratings, ratings, picks, passes, regularisation)


def recommend_for_new_user(
    files: RatingFiles, user_ratings: DataFrame, picks: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Add a new user's ratings (`movie_id`, `stars`) under an unused ID, refit, and return their recommendations."""
    ratings = materialize(_to_als_input(files.ratings()))
    new_user_id = (ratings.agg(F.max("user")).first()[0] or 0) + 1
    new_ratings = materialize(
        _to_als_input(
            user_ratings.withColumn("user_id", lit(new_user_id).cast("bigint"))
        )
    )
    recommendations = _fit_and_recommend(
        files, ratings.unionByName(new_ratings), new_ratings, picks
    )
    return recommendations.select(
        "place", "user_id", "movie_id", "title", "predicted_stars"
    )


def newcomer_recommendations(
    spark: SparkSession,
    data_dir: str,
    ratings_csv: str,
    picks: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend movies to a new user whose ratings are in a CSV file with the header `movie_id,stars`."""
    user_ratings = read_csv(
        spark, ratings_csv, "movie_id bigint, stars int", mode="FAILFAST"
    )
    return recommend_for_new_user(
        RatingFiles.of(spark, data_dir), user_ratings.dropna(), picks
    )


def _to_als_input(ratings: DataFrame) -> DataFrame:
    return ratings.withColumnsRenamed(
        {"user_id": "user", "movie_id": "item", "stars": "rating"}
    ).drop("rated_seconds")


def _fit_and_recommend(
    files: RatingFiles,
    ratings: DataFrame,
    target_user_ratings: DataFrame,
    picks: int,
    passes: int = MAX_ITER,
    regularisation: float = REG_PARAM,
) -> DataFrame:
    """Fit on `ratings`, and recommend movies to the users in `target_user_ratings`."""
    titles = materialize(files.titles().withColumnRenamed("movie_id", "item"))
    model = fit_recommender(ratings, RATING_RANGE, passes, regularisation)
    return join_lookup(
        model.recommend(titles, target_user_ratings, picks),
        titles,
        ["item"],
        titles.count(),
    ).select(
        col("user").alias("user_id"),
        "place",
        col("item").alias("movie_id"),
        "title",
        col("prediction").alias("predicted_stars"),
    )
