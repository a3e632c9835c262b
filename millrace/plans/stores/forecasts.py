"""Train and backtest global turnover forecasting models across all stores. All models use log1p(turnover) as the label."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    sqrt,
    zeroifnull,
)

from millrace.execution import run_concurrently, create_local_dataframe, materialize
from millrace.functions.numbers import finite_or_null
from millrace.ml.boosting import BoostingParams
from millrace.ml.features import fit_category_levels
from millrace.ml.leafwise import LeafwiseBoostingParams, fit_leafwise
from millrace.ml.metrics import clip_negative, pooled_mse
from millrace.ml.regression import (
    FOREST_BINS,
    Regressor,
    cell_aggregates,
    predict_held_out,
    build_linear_regression,
    build_random_forest,
    with_predictions,
)
from millrace.operators.joins import union_all
from millrace.plans.stores.history import (
    DAY_LAGS,
    MONTH_LAGS,
    STORE_DAY,
    impute_forecast_lags,
    is_history,
    store_days,
    with_day_lags,
    with_month_lags,
)
from millrace.sources.delimited import write_csv
from millrace.workspace import get_job_folder

NUMERIC_FEATURES = (
    "day_of_week",
    "promo",
    "school_holiday",
    "promo2",
    "competition_distance",
    "competition_since_month",
    "competition_since_year",
)
CATEGORICAL_FEATURES = ("store_type", "assortment")

_TREES_SCHEMA = (
    "tree_no int, split_leaves array<int>, split_features array<string>, thresholds array<double>, "
    "leaf_values array<double>, train_rows bigint, test_rows bigint, rmsle double"
)

logger = logging.getLogger(__name__)


def load_daily_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the daily store data with encoded features, and the feature column names.

    Customer counts are excluded because they are unknown at forecast time.
    """
    daily_df = materialize(
        store_days(
            spark,
            data_dir,
            "forecast_id",
            "is_open",
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
        )
    )
    encoded_df, display_names = with_features(daily_df, daily_df.filter(is_history()))
    return encoded_df, list(display_names)


def with_features(
    daily_df: DataFrame, train_df: DataFrame
) -> tuple[DataFrame, dict[str, str]]:
    """Impute missing numeric features and one-hot encode categorical features using the levels in `train_df`.

    Returns the encoded DataFrame and a mapping from feature column to display name.
    """
    feature_exprs = {"is_open": zeroifnull("is_open")} | {
        name: coalesce(finite_or_null(name), lit(-1)) for name in NUMERIC_FEATURES
    }
    display_names = {name: name for name in ("store_id", *feature_exprs)}
    for column in CATEGORICAL_FEATURES:
        levels = fit_category_levels(train_df, column)
        for index, indicator in enumerate(levels.indicators(col(column))):
            name = f"{column}_{index}"
            feature_exprs[name], display_names[name] = (
                indicator,
                f"{column}={levels.values[index]}",
            )
    return (
        daily_df.withColumns(feature_exprs).drop(*CATEGORICAL_FEATURES),
        display_names,
    )


def walk_forward_validate(
    history_df: DataFrame,
    feature_cols: Sequence[str],
    test_dates: Sequence[date],
    models: Mapping[str, Regressor],
    bins: int = FOREST_BINS,
) -> DataFrame:
    """For each test date, train the models on all earlier days and evaluate them against a mean baseline."""
    test_date = lit(list(test_dates)).cast("array<date>")[col("split")]
    split_index = explode(lit(list(range(len(test_dates)))).cast("array<int>"))
    labelled_df = history_df.withColumns({"label": log1p("turnover"), "weight": lit(1)})
    # Days before the first test date are training data in every split, so pre-aggregate them before exploding by split.
    date_bucket = greatest(
        "sales_date", lit(min(test_dates, default=date.max) - timedelta(days=1))
    ).alias("day")
    mean_label = F.sum(col("weight") * col("label")) / F.sum("weight")
    aggregated_df = materialize(
        labelled_df.groupBy(date_bucket, *feature_cols)
        .agg(*cell_aggregates(col("label")))
        .withColumn("split", split_index)
        .filter(col("day") <= test_date)
        .groupBy("split", (col("day") == test_date).alias("held_out"), *feature_cols)
        .agg(
            F.sum("weight").alias("weight"),
            mean_label.alias("label"),
            (pooled_mse(lit(0)) - mean_label**2).alias("variance"),
        )
        .withColumn("variance", clip_negative("variance"))
    )
    # One row per test date, so this is small enough to broadcast.
    train_stats_df = (
        aggregated_df.filter(~col("held_out"))
        .groupBy("split")
        .agg(
            expr("sum(weight) AS train_rows"),
            expr("sum(weight * label) / sum(weight) AS mean"),
        )
    )
    return (
        predict_held_out(
            aggregated_df,
            feature_cols,
            models,
            lambda split: labelled_df.filter(col("sales_date") < test_dates[split]),
            bins,
        )
        .join(broadcast(train_stats_df), "split")
        .groupBy("model", test_date.alias("sales_date"), "train_rows")
        .agg(
            F.sum("weight").alias("test_rows"),
            sqrt(pooled_mse(clip_negative("prediction"))).alias("rmsle"),
            sqrt(pooled_mse(col("mean"))).alias("baseline_rmsle"),
        )
    )


def store_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Literal["forest", "linear", "boosted"] = "forest",
    without_lags: bool = False,
    max_depth: int = 7,
    boosted_trees: int = 60,
    bins: int = FOREST_BINS,
) -> DataFrame:
    """Predict turnover for every forecast day with a single model for all stores, and write the result as CSV.

    The random forest has 100 trees and the boosted model has `boosted_trees`. Both limit tree depth to `max_depth` and
    discretise each feature into `bins` bins to find splits. If there is no history, every prediction is 0.
    """
    output = output or get_job_folder(spark, "store_sales_forecast", data_dir)
    daily_df, base_features = load_daily_features(spark, data_dir)
    history_df = materialize(with_day_lags(daily_df.filter(is_history())))
    forecast_df = impute_forecast_lags(daily_df, lagged=history_df).fillna(
        -1.0, list(DAY_LAGS)
    )
    train_df = history_df.fillna(-1.0, list(DAY_LAGS)).withColumns(
        {"label": log1p("turnover"), "weight": lit(1)}
    )
    feature_cols = base_features if without_lags else [*base_features, *DAY_LAGS]
    scored_df = with_predictions(
        forecast_df,
        train_df,
        feature_cols,
        _build_regressors(max_depth, boosted_trees, bins)[model],
        bins,
    )
    predicted_turnover = clip_negative(expm1("prediction")).alias("predicted_turnover")
    predictions_df = materialize(
        scored_df.select(*STORE_DAY, "forecast_id", predicted_turnover)
    )
    write_csv(predictions_df.drop(*STORE_DAY), f"{output}/forecast")
    return predictions_df


def store_walk_forward(
    spark: SparkSession,
    data_dir: str,
    last_days: int = 7,
    max_depth: int = 6,
    boosted_trees: int = 60,
    bins: int = FOREST_BINS,
) -> DataFrame:
    """Run walk-forward validation of the linear, forest and boosted models over the last `last_days` days of history.

    See `store_sales_forecast` for the models and their hyperparameters.
    """
    daily_df, feature_cols = load_daily_features(spark, data_dir)
    history_df = daily_df.filter(is_history())
    latest_date = history_df.agg(F.max("sales_date")).first()[0]
    test_dates = (
        [latest_date - timedelta(days=offset) for offset in range(last_days)]
        if latest_date
        else []
    )
    return walk_forward_validate(
        history_df,
        feature_cols,
        test_dates,
        _build_regressors(max_depth, boosted_trees, bins),
        bins,
    )


def store_leafwise_boosting(
    spark: SparkSession,
    data_dir: str,
    trees: int = 1000,
    learning_rate: float = 0.01,
    leaves: int = 31,
    last_days: int = 7,
) -> DataFrame:
    """Train a leaf-wise gradient boosting model and return each tree with the holdout RMSLE after that iteration.

    The last `last_days` days of history are held out. One-hot encodings, split thresholds and trees are fitted only on
    the earlier history; if there is none, the result is empty.
    """
    history_df = materialize(
        store_days(
            spark, data_dir, "is_open", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
        ).filter(is_history())
    )
    latest_date = history_df.agg(F.max("sales_date")).first()[0]
    is_held_out = col("sales_date") > date_sub(lit(latest_date), last_days)
    encoded_df, display_names = with_features(
        history_df.withColumn("label", log1p("turnover")),
        history_df.filter(~is_held_out),
    )
    params = LeafwiseBoostingParams(trees, learning_rate, leaves)
    model = fit_leafwise(
        encoded_df.filter(~is_held_out), list(display_names), "label", params
    )
    rows = []
    if model:
        logger.info("Grew %d trees in %d passes over the rows.", trees, model.passes)
        test_df = encoded_df.filter(is_held_out)
        feature_names = list(display_names.values())
        row_counts = (model.rows, test_df.count())
        test_errors = model.error_curve(test_df, "label", floor=0.0)
        for tree_index, (
            split_leaves,
            feature_indices,
            thresholds,
            leaf_values,
        ) in enumerate(model.trees):
            split_features = [feature_names[index] for index in feature_indices]
            rows.append(
                (
                    tree_index + 1,
                    split_leaves,
                    split_features,
                    thresholds,
                    leaf_values.tolist(),
                    *row_counts,
                    test_errors[tree_index],
                )
            )
    return create_local_dataframe(spark, rows, _TREES_SCHEMA)


def store_lag_backtest(
    spark: SparkSession, data_dir: str, last_months: int = 3
) -> DataFrame:
    """Evaluate lag features by backtesting a linear model with no lags, monthly lags and daily lags.

    Each of the last `last_months` months is tested on its first day with history, when the monthly lags are freshest.
    """
    daily_df, base_features = load_daily_features(spark, data_dir)
    lag_cols = [*MONTH_LAGS, *DAY_LAGS]
    history_df = materialize(
        with_month_lags(with_day_lags(daily_df.filter(is_history()))).dropna(
            subset=lag_cols
        )
    )
    first_days_df = history_df.groupBy("year_month").agg(
        F.min("sales_date").alias("first_day")
    )
    test_dates = [
        row.first_day
        for row in first_days_df.orderBy(desc("year_month")).take(last_months)
    ]
    lag_sets = {"no_lags": (), "month_lags": MONTH_LAGS, "day_lags": DAY_LAGS}

    def run_backtest(name: str) -> DataFrame:
        return walk_forward_validate(
            history_df,
            [*base_features, *lag_sets[name]],
            test_dates,
            {name: build_linear_regression()},
        )

    return union_all(run_concurrently(spark, run_backtest, lag_sets))


def _build_regressors(
    max_depth: int, boosted_trees: int, bins: int
) -> dict[str, Regressor]:
    return {
        "forest": build_random_forest(100, max_depth, bins, features_per_split="0.5"),
        "linear": build_linear_regression(),
        "boosted": BoostingParams(max_depth, boosted_trees, learning_rate=0.3),
    }
