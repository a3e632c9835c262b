"""Individual survival classifiers trained on passengers with no missing base features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from millrace.execution import run_concurrently, create_local_dataframe
from millrace.functions.columns import indicator
from millrace.functions.sampling import assign_fold
from millrace.ml.descent import trace_gradient_descent
from millrace.ml.features import fit_column_stats, scale_columns
from millrace.ml.knn import compute_neighbour_votes
from millrace.ml.linear import PENALTIES, LinearSetting, linear_trainer
from millrace.ml.metrics import accuracy
from millrace.ml.trees import best_splits, grow_tree, heap_index, with_tree_prediction
from millrace.ml.tuning import FOLDS
from millrace.plans.passengers.features import (
    BASE_FEATURES,
    read_complete_passengers,
    filter_labelled,
)


def passenger_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best exact split for each feature under three impurity criteria."""
    return best_splits(
        filter_labelled(read_complete_passengers(spark, data_dir)),
        BASE_FEATURES,
        "survived",
    )


def passenger_decision_tree(
    spark: SparkSession, data_dir: str, criterion: str = "gini", max_depth: int = 10
) -> DataFrame:
    """Fit a decision tree with exact thresholds and return its nodes with their predicted class and purity."""
    tree = grow_tree(
        filter_labelled(read_complete_passengers(spark, data_dir)),
        BASE_FEATURES,
        "survived",
        criterion,
        max_depth,
    )
    node_id = heap_index().cast("int").alias("node_id")
    return tree.nodes.select(
        node_id,
        "tree_depth",
        "feature",
        "threshold",
        "row_count",
        "predicted",
        "purity",
    )


def passenger_tree_validation(
    spark: SparkSession, data_dir: str, criterion: str = "gini", max_depth: int = 4
) -> DataFrame:
    """Cross-validate the exact-split decision tree. A gap between train and test accuracy indicates overfitting."""
    examples = filter_labelled(read_complete_passengers(spark, data_dir))

    def evaluate_fold(fold: int) -> tuple:
        is_test = assign_fold("passenger_id", folds=FOLDS) == fold
        tree = grow_tree(
            examples.filter(~is_test), BASE_FEATURES, "survived", criterion, max_depth
        )
        accuracies = (
            accuracy(when(in_split, col("survived")), "predicted")
            for in_split in (~is_test, is_test)
        )
        predictions = with_tree_prediction(examples, tree, BASE_FEATURES)
        return fold, tree.size, *predictions.agg(count_if(is_test), *accuracies).first()

    schema = "fold int, node_count int, test_rows bigint, train_accuracy double, test_accuracy double"
    return create_local_dataframe(
        spark, run_concurrently(spark, evaluate_fold, range(FOLDS)), schema
    )


def passenger_knn_vote(
    spark: SparkSession, data_dir: str, fewest: int = 2, most: int = 30
) -> DataFrame:
    """Classify unlabelled passengers by k-nearest-neighbour majority vote for each k from `fewest` to `most`."""
    passengers = read_complete_passengers(spark, data_dir)
    vector = array(
        *scale_columns(
            fit_column_stats(filter_labelled(passengers), BASE_FEATURES), "minmax"
        ).values()
    )
    points = passengers.select(
        col("passenger_id").alias("id"), vector.alias("vector"), "survived"
    )
    examples = filter_labelled(points).withColumnRenamed("survived", "label")
    votes = compute_neighbour_votes(
        points.filter(col("survived").isNull()), examples, range(fewest, most + 1)
    )
    return votes.select(
        col("id").alias("passenger_id"),
        "k",
        col("votes").alias("survivor_votes"),
        "predicted",
    )


def passenger_linear_svm(
    spark: SparkSession, data_dir: str, strength: float = 0.001
) -> DataFrame:
    """Fit unregularised, L1 and L2 linear SVMs (hinge loss) on standardised features."""
    examples = _read_standardised_examples(spark, data_dir)
    with linear_trainer(examples, BASE_FEATURES, "survived") as trainer:
        models = trainer.fit(
            [
                LinearSetting.hinge(BASE_FEATURES, penalty, strength)
                for penalty in PENALTIES
            ]
        )
    summaries = []
    for penalty, model in zip(PENALTIES, models, strict=True):
        reg_terms = {
            "none": 0,
            "l1": sum(map(abs, model.weights)),
            "l2": sum(w * w for w in model.weights) / 2,
        }
        hinge_loss = greatest(1 - (2 * col("survived") - 1) * model.score(), lit(0.0))
        summaries.append(
            struct(
                lit(penalty).alias("penalty"),
                lit(model.intercept).alias("intercept"),
                lit(model.weights).alias("weights"),
                (avg(hinge_loss) + strength * reg_terms[penalty]).alias("objective"),
                accuracy("survived", indicator(model.score() > 0)).alias("accuracy"),
                count("*").alias("training_rows"),
            )
        )
    return examples.agg(array(*summaries).alias("models")).select(inline("models"))


def logistic_descent_trace(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 50,
    rate: float = 0.5,
    strength: float = 0.1,
) -> DataFrame:
    """Train logistic regression by gradient descent under three penalties and return the per-epoch history."""
    history = trace_gradient_descent(
        _read_standardised_examples(spark, data_dir),
        BASE_FEATURES,
        "survived",
        epochs,
        rate,
        strength,
    )
    schema = "penalty string, epoch int, intercept double, weights array<double>, loss double, accuracy double"
    return create_local_dataframe(spark, history, schema)


def _read_standardised_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = filter_labelled(read_complete_passengers(spark, data_dir))
    return examples.withColumns(
        scale_columns(fit_column_stats(examples, BASE_FEATURES), "standard")
    )
