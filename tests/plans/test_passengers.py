import numpy as np
import pytest

from millrace.plans.passengers import classifiers, comparison, features, sql, survival
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sql_to_pandas,
    read_output_csv,
)

PLAIN_FEATURE_COLUMNS = list(features.BASE_FEATURES)


def load_complete_passengers(data_dir):
    passengers = sql_to_pandas(
        data_dir, "SELECT *, (sex = 'female')::INTEGER AS female FROM passengers"
    )
    return passengers[np.isfinite(passengers[PLAIN_FEATURE_COLUMNS]).all(axis=1)]


def load_labelled_passengers(data_dir):
    return load_complete_passengers(data_dir).query("survived in (0, 1)")


def load_standardised_features(data_dir):
    """Return the standardised feature matrix with a leading intercept column, and the labels."""
    labelled = load_labelled_passengers(data_dir)
    values = labelled[PLAIN_FEATURE_COLUMNS].to_numpy()
    return (
        np.column_stack(
            [
                np.ones(len(labelled)),
                (values - values.mean(axis=0)) / values.std(axis=0),
            ]
        ),
        labelled.survived.to_numpy(),
    )


def majority_class_share(data_dir):
    return (
        sql_to_pandas(
            data_dir, "SELECT survived FROM passengers WHERE survived IN (0, 1)"
        )
        .value_counts(normalize=True)
        .max()
    )


@pytest.mark.parametrize(
    "job",
    [
        features.passenger_column_profile,
        features.passenger_features,
        classifiers.passenger_best_splits,
    ],
)
def test_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir), data_dir, getattr(sql, job.__name__.upper())
    )


def test_decision_tree_matches_brute_force(spark, data_dir):
    labelled = load_labelled_passengers(data_dir)
    expected = brute_force.build_gini_tree(
        labelled[PLAIN_FEATURE_COLUMNS].to_numpy(),
        labelled.survived.to_numpy(),
        PLAIN_FEATURE_COLUMNS,
        levels=10,
    )
    assert_same_rows(classifiers.passenger_decision_tree(spark, data_dir), expected)


def test_decision_tree_beats_majority_baseline_on_held_out_folds(spark, medium_dir):
    folds = classifiers.passenger_tree_validation(spark, medium_dir).toPandas()
    assert folds.test_rows.sum() == len(load_labelled_passengers(medium_dir))
    assert (
        folds.train_accuracy.mean()
        > folds.test_accuracy.mean()
        > majority_class_share(medium_dir) + 0.1
    )


def test_knn_votes_match_brute_force(spark, data_dir):
    labelled = load_labelled_passengers(data_dir)
    unlabelled = load_complete_passengers(data_dir).query("survived.isna()")
    feature_min = labelled[PLAIN_FEATURE_COLUMNS].min()
    feature_range = (
        labelled[PLAIN_FEATURE_COLUMNS].max() - labelled[PLAIN_FEATURE_COLUMNS].min()
    )
    distances = brute_force.pairwise_distances(
        *(
            ((df[PLAIN_FEATURE_COLUMNS] - feature_min) / feature_range).to_numpy()
            for df in (unlabelled, labelled)
        )
    )
    expected = []
    for passenger_id, row in zip(unlabelled.passenger_id, distances, strict=True):
        votes = labelled.survived.to_numpy(int)[
            brute_force.nearest_indices(row, labelled.passenger_id.to_numpy(), 30)
        ].cumsum()
        expected += [
            (passenger_id, k, votes[k - 1], int(2 * votes[k - 1] > k))
            for k in range(2, 31)
        ]
    assert_same_rows(classifiers.passenger_knn_vote(spark, data_dir), expected)


def test_knn_uses_all_examples_when_fewer_than_k(spark, table_dir):
    shared_features = {
        "pclass": 1,
        "sex": "male",
        "age": 1.0,
        "sibsp": 0,
        "parch": 0,
        "fare": 1.0,
    }
    rows = [
        {"passenger_id": n, "survived": label, **shared_features}
        for n, label in enumerate([0, 1, 1, None])
    ]
    votes_df = classifiers.passenger_knn_vote(
        spark, table_dir("passengers", rows), most=5
    )
    assert_same_rows(votes_df, [(3, 2, 1, 0), (3, 3, 2, 1), (3, 4, 2, 1), (3, 5, 2, 1)])
    votes_df = classifiers.passenger_knn_vote(
        spark, table_dir("passengers", rows[3:]), most=3
    )
    assert_same_rows(votes_df, [(3, 2, 0, 0), (3, 3, 0, 0)])


def test_svm_hinge_objective_is_no_worse_than_subgradient_descent(spark, data_dir):
    inputs, labels = load_standardised_features(data_dir)
    signed_inputs = inputs * (2 * labels - 1)[:, None]
    penalty_mask = np.arange(7) > 0
    for row in classifiers.passenger_linear_svm(spark, data_dir).collect():
        l1, l2 = (
            0.001 * penalty_mask * (row.penalty == penalty) for penalty in ("l1", "l2")
        )
        iterates = [np.zeros(7)]
        for step in range(1, 3000):
            subgradient = (
                l1 * np.sign(iterates[-1])
                + l2 * iterates[-1]
                - (signed_inputs @ iterates[-1] < 1)
                @ signed_inputs
                / len(signed_inputs)
            )
            iterates.append(iterates[-1] - subgradient / np.sqrt(step))
        candidates = np.array([[row.intercept, *row.weights], *iterates])
        objectives = (
            np.maximum(1 - candidates @ signed_inputs.T, 0).mean(axis=1)
            + np.abs(candidates) @ l1
            + candidates**2 @ l2 / 2
        )
        assert (
            row.objective == pytest.approx(objectives[0])
            and row.objective < 1.01 * objectives.min()
        )
        assert row.accuracy == pytest.approx(
            ((inputs @ candidates[0] > 0) == labels).mean()
        )


def test_logistic_gradient_descent_matches_numpy(spark, data_dir):
    (inputs, labels), expected = load_standardised_features(data_dir), []
    for penalty in ("none", "l1", "l2"):
        theta = np.zeros(7)
        for epoch in range(1, 51):
            penalty_gradient = {
                "none": 0 * theta,
                "l1": 0.1 * np.sign(theta),
                "l2": 0.2 * theta,
            }[penalty] * (np.arange(7) > 0)
            theta = theta + 0.5 * (
                (labels - 1 / (1 + np.exp(-inputs @ theta))) @ inputs / len(labels)
                - penalty_gradient
            )
            p = 1 / (1 + np.exp(-inputs @ theta))
            penalty_term = {
                "none": 0,
                "l1": np.abs(theta[1:]).sum(),
                "l2": (theta[1:] ** 2).sum(),
            }[penalty]
            loss = (
                -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).sum()
                + 0.1 * penalty_term
            )
            expected.append(
                (
                    penalty,
                    epoch,
                    theta[0],
                    theta[1:].tolist(),
                    loss,
                    ((p >= 0.5) == labels).mean(),
                )
            )
    assert_same_rows(classifiers.logistic_descent_trace(spark, data_dir), expected)


def test_survival_model_scores_all_passengers_and_exports_unlabelled(
    spark, data_dir, tmp_path
):
    scored = survival.passenger_survival_model(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    is_labelled = scored.survived.isin([0, 1])
    assert sorted(scored.passenger_id) == sorted(
        sql_to_pandas(data_dir, "FROM passengers").passenger_id
    )
    assert (
        scored.probability.between(0, 1).all()
        and (scored.predicted == (scored.probability >= 0.5)).all()
    )
    assert (scored.predicted == scored.survived)[
        is_labelled
    ].mean() > majority_class_share(data_dir) + 0.1
    exported = read_output_csv(tmp_path / "predictions")
    assert dict(exported.to_numpy()) == dict(
        scored[~is_labelled][["passenger_id", "predicted"]].to_numpy()
    )


def test_feature_importance_ranks_sex_above_port(spark, medium_dir):
    ranked = (
        survival.passenger_feature_importance(spark, medium_dir)
        .toPandas()
        .set_index("feature")
    )
    assert len(ranked) == 13 and ranked.importance.sum() == pytest.approx(1)
    assert (
        ranked.place["male"] <= 3
        and ranked.place["male"] < ranked.place.filter(like="port_").min()
    )


def test_every_tuned_model_beats_majority_baseline(spark, medium_dir):
    scores = comparison.passenger_model_comparison(spark, medium_dir).toPandas()
    assert (
        len(scores.drop_duplicates(["model", "scaler", "feature_set"])) == 30
        and scores.std_accuracy.lt(0.1).all()
    )
    assert (
        scores.groupby("model").mean_accuracy.max()
        > majority_class_share(medium_dir) + 0.08
    ).all()
