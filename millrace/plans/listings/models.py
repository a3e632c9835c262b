"""Price regression models. All features are categorical, so every model but the forests is fitted on aggregated cells."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    expm1,
    lit,
    log1p,
    sqrt,
    var_pop,
    when,
)

from millrace.execution import create_local_dataframe, materialize
from millrace.functions.columns import indicator
from millrace.functions.sampling import SEED, assign_fold, is_sampled
from millrace.ml.boosting import BINS, BoostingParams
from millrace.ml.features import with_target_encoding
from millrace.ml.metrics import clip_negative, pooled_mse, rmsle
from millrace.ml.regression import (
    FOREST_BINS,
    Regressor,
    cell_aggregates,
    predict_held_out,
    build_linear_regression,
    build_random_forest,
    with_predictions,
)
from millrace.ml.tuning import FOLDS, sample_settings, build_param_grid
from millrace.operators.joins import join_lookup, with_global_aggregates
from millrace.operators.ordering import top_per_group
from millrace.plans.listings.prices import (
    CATEGORIES,
    LEVELS,
    TOP_BRANDS,
    is_priced,
    with_brand_ranks,
    with_categories,
)
from millrace.sources.delimited import write_csv
from millrace.sources.tables import read_table
from millrace.workspace import get_job_folder

VALIDATION_FRACTION = 0.2
OFFER_COLUMNS = ("item_condition_id", "shipping")
TARGET_ENCODINGS = {
    f"{level}_mean": CATEGORIES[: depth + 1] for depth, level in enumerate(LEVELS)
}

# Hyperparameter search space for the random search.
BOOSTING_GRID = {
    "max_depth": range(2, 11),
    "trees": (50, 100, 150, 200, 250),
    "learning_rate": (0.005, 0.01, 0.02, 0.05, 0.1),
}


def listing_price_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: int = 100,
    max_depth: int = 7,
    bins: int = FOREST_BINS,
) -> DataFrame:
    """Train a random forest on log prices, evaluate it on held-out listings, and export prices for unpriced listings.

    The forest has `trees` trees of depth at most `max_depth`, and features are discretised into `bins` bins. If the
    training set is empty, every suggested price is 0.
    """
    output = output or get_job_folder(spark, "listing_price_forest", data_dir)
    is_held_out = is_priced() & is_sampled("listing_id", share=VALIDATION_FRACTION)
    listings = _read_listings(spark, data_dir).withColumn("held_out", is_held_out)
    is_training = is_priced() & ~col("held_out")
    ranked = with_brand_ranks(listings, listings.filter(is_training))
    encoded = _encode_listings(ranked, when(is_training, log1p("price")))
    forest = build_random_forest(trees, max_depth, bins)
    predictions = with_predictions(
        encoded,
        encoded.dropna(subset="label"),
        _get_feature_columns("brand_tier"),
        forest,
    )
    predicted_price = clip_negative(expm1("prediction")).alias("predicted_price")
    scored = materialize(
        predictions.select("listing_id", "price", "held_out", predicted_price)
    )
    _export_suggestions(scored, output)
    return with_global_aggregates(
        scored, scored.filter("held_out"), rmsle=rmsle("price", "predicted_price")
    )


def listing_price_model_comparison(
    spark: SparkSession, data_dir: str, bagging_depth: int = 7, bins: int = FOREST_BINS
) -> DataFrame:
    """Compare a mean baseline with linear, quadratic, tree and bagged price models on the same held-out listings.

    Bagged trees have depth at most `bagging_depth`. All tree models discretise features into `bins` bins.
    """
    priced = _read_listings(spark, data_dir).filter(is_priced())
    split_df = priced.withColumns(
        {
            "split": lit(0),
            "held_out": is_sampled("listing_id", share=VALIDATION_FRACTION),
        }
    )
    log_price_aggs = [
        avg(log1p("price")).alias("log_mean"),
        var_pop(log1p("price")).alias("log_variance"),
    ]
    encoded = _encode_listings(
        _with_top_brands(split_df), when(~col("held_out"), col("price"))
    )
    feature_cols = _get_feature_columns("top_brand")
    cells = materialize(
        encoded.groupBy("split", "held_out", *feature_cols).agg(
            *cell_aggregates(col("price")), *log_price_aggs
        )
    )
    priced_count, train_mean = split_df.agg(
        count("*"), avg(when(~col("held_out"), col("price")))
    ).first()
    baseline = cells.filter("held_out").withColumns(
        {"model": lit("mean"), "prediction": lit(train_mean).cast("double")}
    )
    predicted_price = clip_negative("prediction")
    return (
        predict_held_out(
            cells,
            feature_cols,
            _build_candidate_models(bagging_depth, bins),
            lambda _: encoded.filter("!held_out"),
        )
        .unionByName(baseline)
        .groupBy("model")
        .agg(
            lit(priced_count).cast("bigint").alias("priced_count"),
            sqrt(pooled_mse(predicted_price)).alias("rmse"),
            sqrt(pooled_mse(log1p(predicted_price), "log_mean", "log_variance")).alias(
                "rmsle"
            ),
        )
    )


def listing_price_boosting_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trials: int = 10,
    seed: int = SEED,
    bins: int = BINS,
) -> DataFrame:
    """Tune gradient-boosted trees by random search, refit the best model, and export prices for unpriced listings.

    Features are discretised into `bins` bins.
    """
    output = output or get_job_folder(spark, "listing_price_boosting_search", data_dir)
    sampled_params = sample_settings(
        build_param_grid(BoostingParams, **BOOSTING_GRID), trials, seed
    )
    params_by_trial = {
        str(trial): params for trial, params in enumerate(sampled_params, start=1)
    }
    listings = _read_listings(spark, data_dir)
    priced = listings.filter(is_priced())

    # An extra split after the cross-validation folds trains on all priced listings, so the refit needs no extra passes.
    is_refit = col("split") == FOLDS
    is_held_out = when(is_refit, ~is_priced()).otherwise(
        assign_fold("listing_id", folds=FOLDS) == col("split")
    )
    exploded = listings.withColumn(
        "split", explode(lit(list(range(FOLDS + 1))))
    ).filter(is_refit | is_priced())
    flagged = _with_top_brands(exploded.withColumn("held_out", is_held_out))
    key_cols = [*OFFER_COLUMNS, "top_brand", *CATEGORIES]
    cells = materialize(
        flagged.groupBy("split", "held_out", *key_cols).agg(
            *cell_aggregates(col("price"))
        )
    )
    cells = materialize(with_target_encoding(cells, TARGET_ENCODINGS))
    predictions = predict_held_out(
        cells, _get_feature_columns("top_brand"), params_by_trial, bins=bins
    )
    fold_mse = (
        predictions.filter(~is_refit)
        .groupBy("model", "split")
        .agg(pooled_mse(col("prediction")).alias("mse"))
    )
    mse_by_trial = dict(fold_mse.groupBy("model").avg("mse").collect())
    best_trial = min(params_by_trial, key=lambda trial: mse_by_trial.get(trial, 0.0))

    best_predictions = predictions.filter(
        is_refit & (col("model") == best_trial)
    ).select(*key_cols, "prediction")
    scored = join_lookup(
        flagged.filter(is_refit),
        best_predictions,
        key_cols,
        best_predictions.count(),
        "left",
    )
    _export_suggestions(
        scored.withColumn("predicted_price", clip_negative("prediction")), output
    )

    price_stats = priced.agg(count("*"), var_pop("price")).first()
    rows = [
        (
            int(trial),
            params.max_depth,
            params.trees,
            params.learning_rate,
            mse_by_trial.get(trial),
            trial == best_trial,
            *price_stats,
        )
        for trial, params in params_by_trial.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "trial int, max_depth int, rounds int, learning_rate double, cv_mse double, is_best boolean, "
        "priced_count bigint, price_variance double",
    )


def _build_candidate_models(bagging_depth: int, bins: int) -> dict[str, Regressor]:
    expansion = PolynomialExpansion(degree=2, inputCol="features", outputCol="terms")
    models = {
        "bagging": build_random_forest(100, bagging_depth, bins),
        "linear": build_linear_regression(),
        "elastic_net": build_linear_regression(strength=0.01, l1_share=0.5),
        "quadratic": Pipeline(
            stages=[expansion, build_linear_regression().setFeaturesCol("terms")]
        ),
    }
    for depth in (3, 4, 5, 10):
        models[f"tree_{depth}"] = DecisionTreeRegressor(
            maxDepth=depth, maxBins=bins, weightCol="weight", seed=SEED
        )
    return models


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings, filling null features with defaults and setting invalid prices to null."""
    listings = with_categories(
        read_table(spark, data_dir, "listings"), missing=""
    ).fillna(-1, list(OFFER_COLUMNS))
    return listings.select(
        "listing_id",
        *OFFER_COLUMNS,
        *CATEGORIES,
        "brand_name",
        when(is_priced(), col("price")).alias("price"),
    )


def _get_feature_columns(brand_feature: str) -> list[str]:
    return [*OFFER_COLUMNS, brand_feature, *TARGET_ENCODINGS]


def _with_top_brands(listings: DataFrame) -> DataFrame:
    """Add a `top_brand` flag for the brands with the highest maximum training price in each split."""
    train_df = listings.filter(~col("held_out") & col("brand_name").isNotNull())
    brands = train_df.groupBy("split", "brand_name").agg(
        F.max("price").alias("top_price")
    )
    top_brands = top_per_group(
        brands, ["split"], [desc("top_price"), "brand_name"], TOP_BRANDS
    ).drop("top_price")
    # Safe to broadcast: there are at most TOP_BRANDS rows per split.
    joined = listings.join(
        broadcast(materialize(top_brands)), ["split", "brand_name"], "left"
    )
    return joined.withColumn("top_brand", indicator(col("place").isNotNull())).drop(
        "place"
    )


def _encode_listings(listings: DataFrame, label: Column) -> DataFrame:
    """Add `label`, a `weight` of 1, and category target encodings fitted on the listings with a non-null label."""
    labelled = listings.withColumns({"label": label, "weight": lit(1)})
    category_stats = materialize(
        labelled.groupBy(*CATEGORIES).agg(*cell_aggregates(col("label")))
    )
    cells = category_stats.withColumns(
        {"split": lit(0), "held_out": col("weight") == 0}
    )
    encodings = with_target_encoding(cells, TARGET_ENCODINGS).select(
        *CATEGORIES, *TARGET_ENCODINGS
    )
    return materialize(
        join_lookup(labelled, encodings, CATEGORIES, category_stats.count()).drop(
            *CATEGORIES, "brand_name"
        )
    )


def _export_suggestions(scored: DataFrame, output: str) -> None:
    unpriced = scored.filter(col("price").isNull())
    write_csv(
        unpriced.select("listing_id", "predicted_price"), f"{output}/suggested_prices"
    )
