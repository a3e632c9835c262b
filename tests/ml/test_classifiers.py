from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from millrace.ml.bayes import smoothing_accuracies
from millrace.ml.features import assemble_features, fit_column_stats
from millrace.ml.forests import ForestSetting, forest_accuracies
from millrace.ml.knn import NeighbourSetting, neighbour_accuracies
from millrace.ml.linear import LinearSetting, linear_trainer
from millrace.ml.metrics import accuracy
from millrace.ml.network import Layer, Network, train_dense_network
from millrace.ml.trees import grow_tree, with_tree_prediction
from millrace.ml.tuning import (
    Trial,
    make_mllib_scorer,
    nested_cross_validate,
    with_stratified_folds,
)
from tests import brute_force

FEATURES = ("a", "b", "c")


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(rng.integers(0, 6, (600, 3)).astype(float), columns=FEATURES)
    label = (pdf.a - pdf.b + rng.normal(0, 1.5, 600) > 0).astype(int)
    return pdf.assign(label=label, id=range(600), fold=np.arange(600) % 3)


@pytest.fixture(scope="module")
def rows(spark, table):
    return (
        spark.createDataFrame(table)
        .select("*", assemble_features(FEATURES))
        .coalesce(2)
    )


def reference_mllib_scores(df, fit, trials):
    return pytest.approx(
        make_mllib_scorer(df, fit, accuracy("label", "prediction"))(trials)
    )


@pytest.mark.parametrize(("penalty", "l1_share"), [("l1", 1.0), ("l2", 0.0)])
def test_logistic_weights_match_mllib(rows, penalty, l1_share):
    expected = LogisticRegression(
        regParam=0.05, elasticNetParam=l1_share, standardization=False, tol=1e-10
    ).fit(rows)
    with linear_trainer(rows, FEATURES, "label") as trainer:
        (model,) = trainer.fit(
            [LinearSetting(FEATURES, "logistic", penalty, 0.05 * 600, per_row=True)]
        )
    assert [model.intercept, *model.weights] == pytest.approx(
        [expected.intercept, *expected.coefficients], abs=1e-4
    )


def test_linear_trials_train_only_on_selected_folds_and_features(rows):
    def fit(setting, train_df):
        return LogisticRegression().fit(train_df)

    trials = [
        Trial(LinearSetting(("c", "a")), (0,), (1, 2)),
        Trial(LinearSetting(("c", "a")), (1, 2), (0,)),
    ]
    with linear_trainer(rows, FEATURES, "label", folds=3) as trainer:
        assert trainer.accuracies(trials) == reference_mllib_scores(
            rows.withColumn("features", assemble_features(["c", "a"])), fit, trials
        )


def test_single_tree_forest_matches_decision_tree_accuracy(rows):
    def fit(setting, train_df):
        return DecisionTreeClassifier(
            impurity=setting.criterion, maxDepth=setting.max_depth
        ).fit(train_df)

    trials = [
        Trial(ForestSetting(FEATURES, criterion, depth), (0, 1), (2,))
        for criterion in ("gini", "entropy")
        for depth in (1, 3)
    ]
    assert forest_accuracies(
        rows.drop("features"), "label", trials
    ) == reference_mllib_scores(rows, fit, trials)


def test_hundred_tree_forest_outperforms_decision_stump(rows):
    trials = [
        Trial(ForestSetting(FEATURES, "gini", *size), (0, 1), (2,))
        for size in ((1, 1), (3, 100))
    ]
    stump_accuracy, forest_accuracy = forest_accuracies(
        rows.drop("features"), "label", trials
    )
    assert forest_accuracy > max(stump_accuracy, 0.75)


def test_network_training_is_independent_of_partitioning_and_parallelism(
    rows, monkeypatch
):
    images = rows.select(
        "id", "label", array(*FEATURES).cast("array<int>").alias("pixels")
    )
    first = train_dense_network(images, "id", "label", (3, 4, 2), passes=2)
    monkeypatch.setattr("millrace.ml.network.task_count", lambda *_: 1)
    second = train_dense_network(
        images.repartition(7), "id", "label", (3, 4, 2), passes=2
    )
    assert all(
        np.array_equal(a.weights, b.weights)
        for a, b in zip(first.layers, second.layers, strict=True)
    )


def test_knn_trials_match_brute_force(rows, table):
    def brute_force_accuracy(trial):
        (features, k), train, test = (
            trial.setting,
            table[table.fold.isin(trial.train)],
            table[table.fold.isin(trial.test)],
        )
        distances = brute_force.pairwise_distances(
            test[list(features)].to_numpy(), train[list(features)].to_numpy()
        )
        votes = np.array(
            [
                train.label.iloc[
                    brute_force.nearest_indices(row, train.id.to_numpy(), k)
                ].mean()
                for row in distances
            ]
        )
        return ((votes > 0.5) == test.label).mean()

    settings = [
        NeighbourSetting(FEATURES, 4),
        NeighbourSetting(FEATURES, 9),
        NeighbourSetting(("b",), 4),
    ]
    trials = [
        Trial(setting, *folds)
        for setting in settings
        for folds in (((0,), (1,)), ((1,), (0,)), ((0, 1), (2,)))
    ]
    assert neighbour_accuracies(rows, "id", "label", trials) == pytest.approx(
        list(map(brute_force_accuracy, trials))
    )


def test_naive_bayes_smoothing_trials_match_mllib(rows):
    def fit(smoothing, train_df):
        # MLlib also smooths the priors; dividing by these thresholds undoes that.
        thresholds = [
            1 + smoothing / class_size
            for _, class_size in sorted(train_df.groupBy("label").count().collect())
        ]
        return NaiveBayes(smoothing=smoothing, thresholds=thresholds).fit(train_df)

    trials = [Trial(smoothing, (0, 1), (2,)) for smoothing in (0.0, 500.0)] + [
        Trial(1.0, (7,), (0,))
    ]
    assert smoothing_accuracies(rows, "label", trials) == reference_mllib_scores(
        rows, fit, trials
    )


def test_nested_cross_validation_does_not_leak_outer_test_folds():
    def scorer(recorded_calls, trials):
        recorded_calls.append(trials)
        return [float(trial.setting == trial.train[0] % 2) for trial in trials]

    calls = []
    assert nested_cross_validate(partial(scorer, calls), {"grid": [0, 1]}, outer=2) == {
        "grid": [1.0, 1.0]
    }
    assert len(calls[0]) == 20 and all(
        len({fold % 2 for fold in trial.train + trial.test}) == 1 for trial in calls[0]
    )
    assert all(
        set(trial.train).isdisjoint(trial.test) for call in calls for trial in call
    )


def test_stratified_folds_distribute_each_label_evenly(rows):
    fold_counts = (
        with_stratified_folds(rows.select("id", "label"), "label", "id", 7)
        .groupBy("label", "fold")
        .count()
    )
    assert all(
        row[1] <= 1
        for row in fold_counts.groupBy("label")
        .agg(F.max("count") - F.min("count"))
        .collect()
    )


def test_constant_and_missing_columns_scale_to_zero(spark):
    df = spark.range(7).selectExpr(
        "if(id < 3, 0.1D, NULL) AS constant", "double('NaN') AS missing"
    )
    column_stats = fit_column_stats(df, df.columns).values()
    assert set(
        df.select(
            *(s.standard() for s in column_stats), *(s.minmax() for s in column_stats)
        ).collect()
    ) == {(0, 0, 0, 0)}


def test_reloaded_convolutional_network_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(7)
    shapes = [(3, 3, 1, 2), (3, 3, 2, 4), (16, 5), (5, 3)]
    layers = [
        Layer(rng.normal(0, 0.4, shape), rng.normal(0, 0.4, shape[-1]))
        for shape in shapes
    ]
    image = rng.integers(0, 256, (8, 8, 1))
    activations = image / 255
    for weights, bias in layers[:2]:
        activations = brute_force.relu_max_pool(
            brute_force.convolve(np.pad(activations, [(1, 1), (1, 1), (0, 0)]), weights)
            + bias
        )
    exp_logits = np.exp(
        np.maximum(activations.ravel() @ layers[2].weights + layers[2].bias, 0)
        @ layers[3].weights
        + layers[3].bias
    )

    Network(layers).save(spark, str(tmp_path))
    images = spark.createDataFrame([(image.ravel().tolist(),)], "pixels array<int>")
    (scored,) = Network.load(spark, str(tmp_path)).score(images).collect()
    assert (
        scored.probabilities == pytest.approx(exp_logits / exp_logits.sum())
        and scored.predicted == exp_logits.argmax()
    )


def test_features_are_sampled_per_node(spark):
    # The features are identical, so without feature sampling every split would use the first one.
    feature_cols = [f"copy_{i}" for i in range(30)]
    df = spark.range(40).selectExpr(
        "int(id div 10) AS label", *(f"id AS {name}" for name in feature_cols)
    )
    tree = grow_tree(df, feature_cols, "label", classes=4, features_per_split=2)
    assert (
        tree.size == 7
        and len({node.feature for node in tree.nodes.dropna().collect()}) > 1
    )
    assert (
        with_tree_prediction(df, tree, feature_cols).where("predicted = label").count()
        == 40
    )


def test_tree_supports_unlimited_depth(spark):
    # With alternating labels, each split separates only one row from the rest.
    df = spark.range(20).selectExpr("id", "int(id % 2) AS label")
    tree = grow_tree(df, ["id"], "label", max_depth=None, leaf_rows=1)
    assert (tree.size, tree.depth) == (39, 19)
    assert (
        with_tree_prediction(df, tree, ["id"]).where("predicted = label").count() == 20
    )
