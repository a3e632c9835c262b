"""Comparison of independently tuned survival classifier families across scalers and feature sets."""

from collections.abc import Mapping, Sequence
from functools import partial
from statistics import fmean, pstdev

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.execution import run_concurrently, create_local_dataframe
from millrace.ml.features import scale_columns
from millrace.ml.forests import ForestSetting, forest_accuracies
from millrace.ml.knn import NeighbourSetting, neighbour_accuracies
from millrace.ml.linear import LinearSetting, linear_trainer
from millrace.ml.tuning import (
    FOLDS,
    build_param_grid,
    nested_cross_validate,
    with_stratified_folds,
)
from millrace.plans.passengers.features import (
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    SCALERS,
    SELECTED_FEATURES,
    Preparation,
    filter_labelled,
)
from millrace.sources.tables import read_table

OUTER_FOLDS = 2

MODEL_FAMILIES = {
    "knn": NeighbourSetting,
    "logistic": LinearSetting.logistic,
    "hinge": LinearSetting.hinge,
    "tree": ForestSetting,
    "forest": ForestSetting,
}
DEFAULT_GRIDS = {
    "knn": {"neighbours": (2, 5, 10, 15, 20, 30)},
    "logistic": {"penalty": ("l1", "l2"), "inverse_strength": (0.01, 1, 100)},
    "hinge": {"penalty": ("none", "l1", "l2"), "strength": (0.00001, 0.001)},
    "tree": {"criterion": ("gini", "entropy"), "max_depth": (3, 6), "bins": (32,)},
    "forest": {
        "criterion": ("gini", "entropy"),
        "max_depth": (5,),
        "trees": (10, 100),
        "bins": (32,),
    },
}

# Maps each (scaler, feature set) pair to its feature columns.
FeatureSets = Mapping[tuple[str, str], tuple[str, ...]]


def passenger_model_comparison(
    spark: SparkSession,
    data_dir: str,
    grids: Mapping[str, Mapping[str, Sequence]] = DEFAULT_GRIDS,
) -> DataFrame:
    """Compare tuned model families across scalers and feature sets using nested cross-validation.

    `grids` maps each model family to its hyperparameter grid.
    """
    examples, feature_configs = _prepare_examples(
        filter_labelled(read_table(spark, data_dir, "passengers"))
    )
    features = list(
        dict.fromkeys(name for columns in feature_configs.values() for name in columns)
    )
    with linear_trainer(examples, features, "survived", OUTER_FOLDS * FOLDS) as trainer:
        tree_scorer = partial(forest_accuracies, examples, "survived")
        scorers = {
            "knn": partial(neighbour_accuracies, examples, "passenger_id", "survived"),
            "logistic": trainer.accuracies,
            "hinge": trainer.accuracies,
            "tree": tree_scorer,
            "forest": tree_scorer,
        }

        def evaluate_family(family: str) -> dict[tuple[str, str], list[float]]:
            return nested_cross_validate(
                scorers[family],
                _build_candidates(family, grids[family], feature_configs),
                OUTER_FOLDS,
            )

        results = dict(
            zip(grids, run_concurrently(spark, evaluate_family, grids), strict=True)
        )

    rows = [
        (
            family,
            *config,
            *((fmean(scores), pstdev(scores)) if scores else (None, None)),
            trainer.rows.count,
        )
        for family, scores_by_config in results.items()
        for config, scores in scores_by_config.items()
    ]
    key_schema = "model string, scaler string, feature_set string"
    return create_local_dataframe(
        spark,
        rows,
        f"{key_schema}, mean_accuracy double, std_accuracy double, training_rows bigint",
    )


def _prepare_examples(train_df: DataFrame) -> tuple[DataFrame, FeatureSets]:
    """Build one DataFrame with the features from both scalers, so that all models use the same folds."""
    preprocessor = Preparation.fit(train_df)
    indicators = {
        name: col(name) for name in FLAG_COLUMNS
    } | preprocessor.port_columns()
    scaled_columns = {
        f"{scaler}_{name}": value
        for scaler in SCALERS
        for name, value in scale_columns(preprocessor.scales, scaler).items()
    }
    feature_sets = {
        "all": (*indicators, *NUMERIC_COLUMNS),
        "six": SELECTED_FEATURES,
        "three": SELECTED_FEATURES[:3],
    }
    feature_configs = {
        (scaler, feature_set): tuple(
            f"{scaler}_{name}" if name in NUMERIC_COLUMNS else name for name in names
        )
        for scaler in SCALERS
        for feature_set, names in feature_sets.items()
    }
    features_df = preprocessor.transform(train_df).withColumns(
        indicators | scaled_columns
    )
    examples = features_df.select(
        "passenger_id", "survived", *indicators, *scaled_columns
    )
    return (
        with_stratified_folds(
            examples, "survived", "passenger_id", OUTER_FOLDS * FOLDS
        ),
        feature_configs,
    )


def _build_candidates(
    family: str, param_grid: Mapping[str, Sequence], feature_configs: FeatureSets
) -> dict[tuple[str, str], list]:
    candidates = {}
    for scaler, feature_set in feature_configs:
        # Scaling is monotonic, so tree models fitted with one scaler can be reused for the other.
        effective_scaler = (
            SCALERS[0] if MODEL_FAMILIES[family] is ForestSetting else scaler
        )
        candidates[scaler, feature_set] = build_param_grid(
            MODEL_FAMILIES[family],
            features=[feature_configs[effective_scaler, feature_set]],
            **param_grid,
        )
    return candidates
