"""Survival prediction and feature importance based on the preprocessed passenger features."""

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.execution import cached, create_local_dataframe, task_count
from millrace.functions.columns import indicator
from millrace.functions.numbers import sigmoid
from millrace.functions.sampling import SEED, assign_fold
from millrace.ml.features import class_label, assemble_features, scale_columns
from millrace.ml.linear import LinearSetting, linear_trainer
from millrace.ml.tuning import FOLDS, cross_validate
from millrace.plans.passengers.features import (
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    SELECTED_FEATURES,
    Preparation,
    is_labelled,
    filter_labelled,
)
from millrace.sources.delimited import write_csv
from millrace.sources.tables import read_table
from millrace.workspace import get_job_folder

# Candidate inverse regularisation strengths for hyperparameter tuning.
INVERSE_REG_PARAMS = (
    0.01,
    0.05,
    0.1,
    0.5,
    1,
    1.75,
    2.5,
    3.75,
    5,
    7.5,
    10,
    25,
    50,
    75,
    100,
)


def passenger_survival_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune logistic regression on six features, score all passengers and export predictions for unlabelled ones."""
    output = output or get_job_folder(spark, "passenger_survival_model", data_dir)
    passengers = read_table(spark, data_dir, "passengers")
    preprocessor = Preparation.fit(passengers)
    features_df = preprocessor.transform(passengers).withColumns(
        scale_columns(preprocessor.scales, "minmax")
    )
    train_df = filter_labelled(features_df).withColumn(
        "fold", assign_fold("passenger_id", folds=FOLDS)
    )
    inverse_reg_by_params = {
        LinearSetting.logistic(SELECTED_FEATURES, penalty, inverse_reg): inverse_reg
        for penalty in ("l1", "l2")
        for inverse_reg in INVERSE_REG_PARAMS
    }
    with linear_trainer(train_df, SELECTED_FEATURES, "survived", FOLDS) as trainer:
        scores = cross_validate(trainer.accuracies, list(inverse_reg_by_params))
        best_params = max(scores, key=scores.get)
        (model,) = trainer.fit([best_params])
    probability = sigmoid(model.score())
    predictions = features_df.select(
        "passenger_id",
        "survived",
        probability.alias("probability"),
        indicator(probability >= 0.5).alias("predicted"),
        lit(best_params.penalty).alias("penalty"),
        lit(float(inverse_reg_by_params[best_params])).alias("inverse_strength"),
    )
    write_csv(
        predictions.filter(~is_labelled()).select("passenger_id", "predicted"),
        f"{output}/predictions",
    )
    return predictions


def passenger_feature_importance(
    spark: SparkSession, data_dir: str, trees: int = 100, max_depth: int = 6
) -> DataFrame:
    """Rank the preprocessed features by random forest importance (normalised impurity decrease)."""
    train_df = filter_labelled(read_table(spark, data_dir, "passengers"))
    preprocessor = Preparation.fit(train_df)
    feature_columns = [
        *FLAG_COLUMNS,
        *scale_columns(preprocessor.scales, "minmax").values(),
        *preprocessor.port_columns().values(),
    ]
    feature_names = [
        *FLAG_COLUMNS,
        *NUMERIC_COLUMNS,
        *(f"port_{port}" for port in preprocessor.ports.values),
    ]
    row_count = train_df.count()
    importances = np.zeros(len(feature_names))
    if row_count:
        examples = preprocessor.transform(train_df).select(
            assemble_features(feature_columns), class_label("survived", 2)
        )
        with cached(
            examples.repartition(task_count(spark, row_count, 2000))
        ) as cached_df:
            forest = RandomForestClassifier(
                numTrees=trees, maxDepth=max_depth, seed=SEED
            ).fit(cached_df)
        importances = forest.featureImportances.toArray()
    ranked = sorted(
        zip(feature_names, importances, strict=True),
        key=lambda pair: (-pair[1], pair[0]),
    )
    rows = [
        (name, importance, rank, row_count)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, importance double, place int, training_rows bigint",
    )
