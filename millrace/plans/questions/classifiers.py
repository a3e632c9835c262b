"""Classifiers that predict a question's programming language from its title and body."""

import logging
from collections import defaultdict
from typing import Literal, NamedTuple, get_args

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.execution import cached, create_local_dataframe, materialize, task_count
from millrace.functions.sampling import SEED, assign_fold, is_sampled
from millrace.ml.features import class_label
from millrace.ml.metrics import accuracy
from millrace.ml.tuning import (
    FOLDS,
    cross_validate,
    build_param_grid,
    make_mllib_scorer,
    make_fallback_classifier,
)
from millrace.plans.questions.dataset import (
    LANGUAGES,
    build_bag_of_words,
    label_and_tokenise,
    write_dataset,
)
from millrace.sources.tables import read_table
from millrace.workspace import get_job_folder

TEST_FRACTION = 0.3

# Candidate hyperparameter values for the grid search.
LOGISTIC_PARAM_GRID = {
    "max_passes": (10, 100, 200),
    "strength": (0.0, 0.3, 1.0),
    "l1_share": (0.0, 0.8),
}

ModelType = Literal["forest", "logistic"]

logger = logging.getLogger(__name__)


class LogisticParams(NamedTuple):
    """Hyperparameters for multinomial logistic regression with an elastic-net penalty."""

    max_passes: int
    strength: float
    l1_share: float


def classify_questions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_type: ModelType = "forest",
    trees: int = 100,
    max_depth: int = 8,
    bins: int = 4,
) -> DataFrame:
    """Prepare the questions, train a random forest or tuned logistic regression, and report its test accuracy.

    `trees`, `max_depth` and `bins` configure the random forest. A few bins suffice, as term counts rarely exceed 3.
    """
    if model_type not in get_args(ModelType):
        raise ValueError(
            f"Unknown model type {model_type!r}; choose one of {', '.join(get_args(ModelType))}."
        )
    dataset = _prepare_questions(
        spark, data_dir, output or get_job_folder(spark, "classify_questions", data_dir)
    )
    with cached(_prepare_training_data(dataset, task_rows=1000)) as train_df:
        if train_df.isEmpty():
            model = make_fallback_classifier()
        elif model_type == "forest":
            model = RandomForestClassifier(
                numTrees=trees, maxDepth=max_depth, maxBins=bins, seed=SEED
            ).fit(train_df)
        else:
            scores = _cross_validate_logistic(train_df)
            model = _fit_logistic(max(scores, key=scores.get), train_df)
    predicted_label = col("prediction").cast("int").alias("predicted")
    predictions = materialize(
        model.transform(dataset).select(
            "question_id", "label", "held_out", predicted_label
        )
    )
    test_accuracy = (
        predictions.filter("held_out").agg(accuracy("label", "predicted")).first()[0]
    )
    logger.info("Held-out accuracy of the %s model: %s", model_type, test_accuracy)
    return predictions.withColumn("accuracy", lit(test_accuracy).cast("double"))


def question_language_logistic_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a cross-validated grid search for logistic regression, and evaluate the best model on the test set."""
    dataset = _prepare_questions(
        spark,
        data_dir,
        output or get_job_folder(spark, "question_language_logistic_search", data_dir),
    )
    with cached(_prepare_training_data(dataset)) as train_df:
        scores = _cross_validate_logistic(train_df)
        best_params = max(scores, key=scores.get)
        model = (
            make_fallback_classifier()
            if train_df.isEmpty()
            else _fit_logistic(best_params, train_df)
        )
    test_accuracy = (
        model.transform(dataset.filter("held_out"))
        .agg(accuracy("label", "prediction"))
        .first()[0]
    )
    return create_local_dataframe(
        spark,
        [
            (
                *params,
                score,
                params == best_params,
                test_accuracy if params == best_params else None,
            )
            for params, score in scores.items()
        ],
        "max_passes int, strength double, l1_share double, cv_accuracy double, is_best boolean, test_accuracy double",
    )


def _prepare_questions(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    questions = label_and_tokenise(read_table(spark, data_dir, "questions"))
    questions = questions.withColumn(
        "held_out", is_sampled("question_id", share=TEST_FRACTION)
    )
    dataset, vocabulary = build_bag_of_words(
        questions, questions.filter(~col("held_out"))
    )
    write_dataset(dataset, vocabulary, output)
    return dataset


def _prepare_training_data(dataset: DataFrame, task_rows: int = 5000) -> DataFrame:
    fold = assign_fold("question_id", folds=FOLDS)
    train_df = dataset.filter(~col("held_out")).select(
        "features", class_label("label", len(LANGUAGES)), fold.alias("fold")
    )
    return train_df.repartition(
        task_count(dataset.sparkSession, train_df.count(), task_rows)
    )


def _fit_logistic(
    params: LogisticParams, train_df: DataFrame
) -> LogisticRegressionModel:
    return LogisticRegression(
        family="multinomial",
        maxIter=params.max_passes,
        regParam=params.strength,
        elasticNetParam=params.l1_share,
    ).fit(train_df)


def _cross_validate_logistic(train_df: DataFrame) -> dict[LogisticParams, float]:
    """Cross-validate the parameter grid, reusing scores across combinations that must produce the same model."""
    iteration_counts = defaultdict(list)

    def fit(params: LogisticParams, df: DataFrame) -> LogisticRegressionModel:
        model = _fit_logistic(params, df)
        iteration_counts[params].append(model.summary.totalIterations)
        return model

    def max_iter_params(params: LogisticParams) -> LogisticParams:
        # The L1 ratio has no effect without regularisation.
        l1_ratio = params.l1_share if params.strength else 0.0
        return LogisticParams(
            max(LOGISTIC_PARAM_GRID["max_passes"]), params.strength, l1_ratio
        )

    def effective_params(params: LogisticParams) -> LogisticParams:
        # The iteration limit has no effect if every fold converges before reaching it.
        limit_reached = params.max_passes <= max(
            iteration_counts[max_iter_params(params)], default=0
        )
        return (
            max_iter_params(params)._replace(max_passes=params.max_passes)
            if limit_reached
            else max_iter_params(params)
        )

    scorer = make_mllib_scorer(train_df, fit, accuracy("label", "prediction"))
    param_grid = build_param_grid(LogisticParams, **LOGISTIC_PARAM_GRID)
    scores = cross_validate(scorer, [max_iter_params(params) for params in param_grid])
    scores |= cross_validate(
        scorer,
        [
            params
            for params in map(effective_params, param_grid)
            if params not in scores
        ],
    )
    return {params: scores[effective_params(params)] for params in param_grid}
