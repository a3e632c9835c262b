"""Regression on cells: groups of rows with identical feature values, aggregated to their count and mean label.

Under squared error, fitting on a cell's `weight` and mean `label` is equivalent to fitting on its rows, so the raw
table is read once regardless of how many models are fitted. Random forests are the exception: bootstrapping samples
individual rows, so they are fitted on unaggregated data.

A DataFrame of cells also has `held_out` and an integer `split`, so that cross-validation folds or backtest dates
can be unioned and fitted together.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, posexplode, var_pop

from millrace.execution import cached, run_concurrently, materialize, task_count
from millrace.functions.sampling import SEED
from millrace.ml.boosting import BINS, BoostingParams, fit_boosting
from millrace.ml.features import assemble_features
from millrace.ml.pooled_forest import ForestParams, fit_forest_predictor
from millrace.operators.joins import union_all

FOREST_BINS = 32

# MLlib stores a bootstrap count per row and tree. Forests needing more than this many are trained by `pooled_forest`,
# unless their histograms would exceed the per-task bin limit.
STORED_DRAWS = 20_000_000
HISTOGRAM_BINS = 2**22

Regressor = Estimator | BoostingParams


def cell_aggregates(label: Column) -> list[Column]:
    """Return the aggregate expressions that reduce a group of rows to a cell: `weight`, mean `label` and `variance`."""
    return [
        count(label).alias("weight"),
        avg(label).alias("label"),
        var_pop(label).alias("variance"),
    ]


def build_linear_regression(
    strength: float = 0.0, l1_share: float = 0.0
) -> LinearRegression:
    """Build a weighted linear regression for cells, with optional elastic net regularisation."""
    # A tiny penalty keeps the normal equations solvable when indicator columns are collinear (sum to a constant).
    return LinearRegression(
        weightCol="weight", regParam=strength or 1e-10, elasticNetParam=l1_share
    )


def build_random_forest(
    trees: int, max_depth: int, bins: int = FOREST_BINS, features_per_split: str = "all"
) -> RandomForestRegressor:
    """Build a random forest for unaggregated rows; using all features at every split is equivalent to bagging."""
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=bins,
        featureSubsetStrategy=features_per_split,
        minInstancesPerNode=3,
        seed=SEED,
    )


def with_predictions(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    model: Regressor,
    bins: int = BINS,
) -> DataFrame:
    """Fit one model on `train_df` and add a `prediction` column to `df`; predictions are 0 if `train_df` is empty.

    `bins` only applies to boosting. `train_df` is read more than once.
    """
    num_rows = train_df.count()
    if not num_rows:
        return df.withColumn("prediction", lit(0.0))
    if isinstance(model, BoostingParams):
        boosted_model = fit_boosting(
            train_df.withColumn("split", lit(0)), features, [model], bins
        )
        return df.withColumn("prediction", boosted_model.predict(lit(0), features))
    if forest_params := _get_pooled_forest_params(model, num_rows, len(features)):
        return df.withColumn(
            "prediction",
            fit_forest_predictor(train_df, num_rows, features, forest_params),
        )
    assembled_df = train_df.select(assemble_features(features), "label", "weight")
    with cached(
        assembled_df.repartition(task_count(train_df.sparkSession, num_rows, 2500))
    ) as cached_df:
        # Copy the estimator: fits run concurrently, and estimators are not thread-safe.
        fitted_model = model.copy().fit(cached_df)
    return fitted_model.transform(df.select("*", assemble_features(features))).select(
        *df.columns, "prediction"
    )


def _get_pooled_forest_params(
    model: Estimator, rows: int, features: int
) -> ForestParams | None:
    """Return the params of a `build_random_forest`-style forest if `pooled_forest` should train it, otherwise None."""
    if (
        not isinstance(model, RandomForestRegressor)
        or rows * model.getNumTrees() <= STORED_DRAWS
    ):
        return None
    strategy = model.getFeatureSubsetStrategy()
    is_full_bootstrap = model.getBootstrap() and model.getSubsamplingRate() == 1
    has_unsupported_params = (
        model.isSet("weightCol")
        or model.getMinInfoGain()
        or model.getMinWeightFractionPerNode()
    )
    if (
        has_unsupported_params
        or not is_full_bootstrap
        or not re.fullmatch(r"all|0\.\d+", strategy)
    ):
        return None
    subset_size = (
        features if strategy == "all" else math.ceil(float(strategy) * features)
    )
    params = ForestParams(
        model.getNumTrees(),
        model.getMaxDepth(),
        model.getMaxBins(),
        subset_size,
        model.getMinInstancesPerNode(),
    )
    return (
        params if params.max_depth and params.histogram_bins <= HISTOGRAM_BINS else None
    )


def predict_held_out(
    cells: DataFrame,
    features: Sequence[str],
    models: Mapping[str, Regressor],
    get_training_rows: Callable[[int], DataFrame] | None = None,
    bins: int = BINS,
) -> DataFrame:
    """Fit every model on every split's training cells; return the held-out cells with `model` and `prediction`.

    Forests require `get_training_rows`, which returns a split's unaggregated training rows, each with weight 1. Splits
    without training cells produce no rows. `cells` is read many times and should be materialised.
    """
    train_df = cells.filter("NOT held_out AND weight > 0")
    splits = sorted(row.split for row in train_df.select("split").distinct().collect())
    test_df = cells.filter(col("held_out") & col("split").isin(splits))
    if not splits:
        return test_df.withColumns({"model": lit(""), "prediction": lit(0.0)})

    def predict(name: str, split: int) -> DataFrame:
        is_forest = isinstance(models[name], RandomForestRegressor)
        in_split = col("split") == split
        split_train_df = (
            get_training_rows(split) if is_forest else train_df.filter(in_split)
        )
        split_test_df = test_df.filter(in_split).withColumn("model", lit(name))
        return materialize(
            with_predictions(split_test_df, split_train_df, features, models[name])
        )

    def predict_boosted() -> DataFrame:
        fitted_models = fit_boosting(
            train_df, features, list(boosting_params.values()), bins
        )
        exploded_df = test_df.select(
            "*", posexplode(lit(list(boosting_params))).alias("setting", "model")
        )
        prediction = fitted_models.predict(
            col("split") * len(boosting_params) + col("setting"), features
        )
        return materialize(
            exploded_df.withColumn("prediction", prediction).drop("setting")
        )

    boosting_params = {
        name: model
        for name, model in models.items()
        if isinstance(model, BoostingParams)
    }
    jobs = [
        partial(predict, *args)
        for args in product(sorted(models.keys() - boosting_params), splits)
    ]
    # Boosting runs many short sequential passes, so start it first and let the other fits use the idle cores.
    return union_all(
        run_concurrently(
            cells.sparkSession,
            lambda job: job(),
            [predict_boosted, *jobs] if boosting_params else jobs,
        )
    )
