import numpy as np
import pandas as pd
import pytest

from millrace.ml import box_histograms, region_histograms
from millrace.ml.leafwise import LeafwiseBoostingParams, fit_leafwise
from millrace.plans.stores.forecasts import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    store_leafwise_boosting,
)
from millrace.plans.stores.sql import HISTORY
from tests.support import list_checkpoints, sql_to_pandas


def reference_split_gains(feature_matrix, residuals, leaf_ids, min_leaf_rows):
    """Return the gain of every valid split, keyed and ordered by (leaf, feature, threshold)."""
    gains = {}
    for leaf_id in range(leaf_ids.max() + 1):
        leaf_features, leaf_residuals = (
            feature_matrix[leaf_ids == leaf_id],
            residuals[leaf_ids == leaf_id],
        )
        for feature, column in enumerate(leaf_features.T):
            for threshold in np.unique(column):
                children = (
                    leaf_residuals[column <= threshold],
                    leaf_residuals[column > threshold],
                )
                if min(map(len, children)) >= min_leaf_rows:
                    child_gains = (
                        len(child) * (child.mean() - leaf_residuals.mean()) ** 2
                        for child in children
                    )
                    gains[leaf_id, feature, threshold] = sum(child_gains)
    return gains


def reference_tree(feature_matrix, residuals, params):
    """Grow one tree leaf-wise and return its splits, its leaf values and each row's leaf ID."""
    leaf_ids = np.zeros(len(feature_matrix), int)
    splits = []
    while len(splits) + 1 < params.leaves:
        gains = reference_split_gains(
            feature_matrix, residuals, leaf_ids, params.leaf_rows
        )
        if (max_gain := max(gains.values(), default=0)) <= 1e-9:
            break
        parent_leaf, feature, threshold = next(
            split for split, gain in gains.items() if gain >= max_gain * (1 - 1e-10)
        )
        splits.append((parent_leaf, feature, threshold))
        leaf_ids[
            (leaf_ids == parent_leaf) & (feature_matrix[:, feature] > threshold)
        ] = len(splits)
    return (
        splits,
        params.learning_rate * np.bincount(leaf_ids, residuals) / np.bincount(leaf_ids),
        leaf_ids,
    )


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(7)
    a, b, c = rng.integers(0, [[9], [4], [30]], (3, 1500))
    label = np.exp(a / 3) + (b == 2) * c / 5 + rng.normal(0, 0.5, 1500)
    return pd.DataFrame(
        {"a": a, "b": b, "c": c, "copy": a, "constant": 1, "label": label}
    )


@pytest.mark.parametrize(("budget", "trees"), [(1_000_000, 40), (150, 4)])
def test_trees_match_reference_regardless_of_budget(spark, table, budget, trees):
    params = LeafwiseBoostingParams(trees, learning_rate=0.1, leaves=7)
    features = list(table.columns[:-1])
    df = spark.createDataFrame(table)
    model = fit_leafwise(df, features, "label", params, budget)
    predicted = np.full(1500, table.label.mean())
    for tree in model.trees:
        splits, leaf_values, leaf_ids = reference_tree(
            table[features].to_numpy(), table.label.to_numpy() - predicted, params
        )
        assert list(
            zip(*tree[:3], strict=True)
        ) == splits and tree.leaf_values == pytest.approx(leaf_values, abs=1e-10)
        predicted += leaf_values[leaf_ids]
    assert [row[0] for row in df.select(model.prediction()).collect()] == pytest.approx(
        predicted
    )
    assert model.passes < trees if budget > 1000 else model.passes > trees


@pytest.mark.parametrize("fan_in", [16, 1])
def test_over_budget_training_limits_passes_and_checkpoints(
    spark, table, monkeypatch, fan_in
):
    monkeypatch.setattr(box_histograms, "CHECKPOINT_TREES", 8)
    monkeypatch.setattr(box_histograms, "FAN_IN", fan_in)
    params = LeafwiseBoostingParams(15, leaves=12)
    features = list(table.columns[:-1])
    checkpoints_before = list_checkpoints(spark)
    model = fit_leafwise(
        spark.createDataFrame(table), features, "label", params, budget=150
    )
    assert (
        model.passes < 3 * params.trees
        and len(list_checkpoints(spark) - checkpoints_before) < params.trees
    )
    predicted = np.full(1500, table.label.mean())
    for tree in model.trees:
        splits, leaf_values, leaf_ids = reference_tree(
            table[features].to_numpy(), table.label.to_numpy() - predicted, params
        )
        assert list(
            zip(*tree[:3], strict=True)
        ) == splits and tree.leaf_values == pytest.approx(leaf_values, abs=1e-10)
        predicted += leaf_values[leaf_ids]
    assert len(model.trees) == params.trees


def test_high_cardinality_feature_splits_at_quantiles_until_no_gain(spark):
    df = spark.range(1000).selectExpr("id * id AS x", "double(id div 250) AS label")
    [tree] = fit_leafwise(
        df, ["x"], "label", LeafwiseBoostingParams(1, learning_rate=1.0, bins=8)
    ).trees
    assert tree[:3] == ([0, 0, 1], [0, 0, 0], [499**2, 249**2, 749**2])
    assert tree.leaf_values == pytest.approx([-1.5, 0.5, -0.5, 1.5])


def test_store_boosting_job_returns_leafwise_trees_and_held_out_rmse(
    spark, awkward_dir
):
    history = sql_to_pandas(awkward_dir, HISTORY).replace([np.inf, -np.inf], np.nan)
    is_train = (
        history.sales_date <= history.sales_date.max() - pd.Timedelta(days=7)
    ).to_numpy()
    label = np.log1p(history.turnover)
    categories = {
        name: sorted(history[name][is_train].dropna().unique())
        for name in CATEGORICAL_FEATURES
    }
    columns = {
        "store_id": history.store_id,
        "is_open": history.is_open.fillna(0),
        **history[list(NUMERIC_FEATURES)].fillna(-1),
    }
    columns |= {
        f"{name}={category}": history[name] == category
        for name in CATEGORICAL_FEATURES
        for category in categories[name]
    }
    feature_matrix = pd.DataFrame(columns).to_numpy(float)
    predicted = np.full(len(history), label[is_train].mean())
    trees = sorted(
        store_leafwise_boosting(
            spark, awkward_dir, trees=6, learning_rate=0.2
        ).collect()
    )
    assert [tree.tree_no for tree in trees] == [1, 2, 3, 4, 5, 6]
    for tree in trees:
        residuals = (label - predicted).to_numpy()
        leaf_ids = np.zeros(len(history), int)
        splits, leaf_values, _ = reference_tree(
            feature_matrix[is_train],
            residuals[is_train],
            LeafwiseBoostingParams(learning_rate=0.2),
        )
        assert list(zip(*tree[1:4], strict=True)) == [
            (parent_leaf, list(columns)[feature], threshold)
            for parent_leaf, feature, threshold in splits
        ]
        for new_leaf, (parent_leaf, feature, threshold) in enumerate(splits, 1):
            leaf_ids[
                (leaf_ids == parent_leaf) & (feature_matrix[:, feature] > threshold)
            ] = new_leaf
        predicted += leaf_values[leaf_ids]
        rmse = np.sqrt(np.square(np.maximum(predicted, 0) - label)[~is_train].mean())
        assert tree.leaf_values == pytest.approx(leaf_values, abs=1e-9)
        assert tree[5:] == pytest.approx(
            (is_train.sum(), (~is_train).sum(), rmse), abs=1e-9
        )


def test_only_first_over_budget_tree_rematerializes_rows(spark, table, monkeypatch):
    df = spark.createDataFrame(table)
    materialize = region_histograms.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        region_histograms,
        "materialize",
        lambda input_df: materialized_dfs.append(input_df) or materialize(input_df),
    )

    def count_materializations(num_trees):
        materialized_dfs.clear()
        fit_leafwise(
            df,
            ["a", "b", "c"],
            "label",
            LeafwiseBoostingParams(num_trees, learning_rate=1.0, leaves=3),
            budget=1,
        )
        return len(materialized_dfs)

    assert count_materializations(3) == count_materializations(1) > 1
