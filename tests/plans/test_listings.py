import numpy as np
import pytest

from millrace.functions.sampling import is_sampled
from millrace.plans.listings import models, prices, sql
from millrace.sources.tables import read_table
from tests.support import assert_matches_sql, sql_to_pandas, read_output_csv


@pytest.mark.parametrize(
    "name",
    [
        "listing_category_prices",
        "listing_leaders",
        "brand_price_tiers",
        "listing_features",
        "listing_price_density",
    ],
)
def test_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(prices, name)(spark, data_dir), data_dir, getattr(sql, name.upper())
    )


def test_random_forest_predicts_price_for_every_listing(spark, data_dir, tmp_path):
    scored = models.listing_price_forest(spark, data_dir, str(tmp_path)).toPandas()
    held_out = scored[scored.held_out]
    assert sorted(scored.listing_id) == sorted(
        sql_to_pandas(data_dir, "FROM listings").listing_id
    )
    assert sorted(scored.dropna().listing_id) == sorted(
        sql_to_pandas(data_dir, sql.PRICED).listing_id
    )
    assert (
        np.isfinite(scored.predicted_price).all() and scored.predicted_price.ge(0).all()
    )
    log_errors = np.log1p(held_out.price.to_numpy()) - np.log1p(
        held_out.predicted_price.to_numpy()
    )
    assert scored.rmsle.unique() == pytest.approx([np.sqrt((log_errors**2).mean())])
    assert (
        scored.price.count() < 1000
        or scored.rmsle[0] < 0.85 * np.log1p(scored.price).std()
    )
    assert sorted(read_output_csv(tmp_path / "suggested_prices").listing_id) == sorted(
        scored[scored.price.isna()].listing_id
    )


def test_mean_baseline_matches_reference_and_models_outperform_it(spark, medium_dir):
    metrics = (
        models.listing_price_model_comparison(spark, medium_dir)
        .toPandas()
        .set_index("model")
    )
    priced_df = read_table(spark, medium_dir, "listings").where(prices.is_priced())
    rows = priced_df.select(
        "price",
        is_sampled("listing_id", share=models.VALIDATION_FRACTION).alias("held_out"),
    ).toPandas()
    train_mean = rows.price[~rows.held_out].mean()
    y_true = rows.price[rows.held_out]
    expected = [
        len(rows),
        np.sqrt(((y_true - train_mean) ** 2).mean()),
        np.sqrt(((np.log1p(y_true) - np.log1p(train_mean)) ** 2).mean()),
    ]
    assert len(metrics) == 9 and metrics.loc["mean"].tolist() == pytest.approx(expected)
    assert metrics.rmsle[["bagging", "tree_5"]].max() < 0.85 * metrics.rmsle["mean"]
    assert metrics.rmse.idxmax() == "mean"


def test_boosting_search_finds_hyperparameters_that_beat_baseline(
    spark, large_dir, tmp_path
):
    trials = models.listing_price_boosting_search(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    assert (
        trials.trial.tolist() == list(range(1, 11))
        and not trials.duplicated(["max_depth", "rounds", "learning_rate"]).any()
    )
    assert trials.cv_mse[trials.is_best].tolist() == [trials.cv_mse.min()]
    assert trials.cv_mse.min() < 0.85 * trials.price_variance[0]
    assert len(read_output_csv(tmp_path / "suggested_prices")) + trials.priced_count[
        0
    ] == len(sql_to_pandas(large_dir, "FROM listings"))


def test_forests_bootstrap_individual_listings_with_low_cardinality_features(
    spark, table_dir
):
    rows = [
        {"listing_id": n, "category_name": "abcd"[n % 4], "price": 5.0 ** (1 + n % 4)}
        for n in range(4000)
    ]
    data_dir = table_dir("listings", rows)
    scored = models.listing_price_forest(spark, data_dir).toPandas()
    assert scored.predicted_price.to_numpy() == pytest.approx(scored.price.to_numpy())
    rmse = (
        models.listing_price_model_comparison(spark, data_dir)
        .toPandas()
        .set_index("model")
        .rmse
    )
    assert (
        rmse["bagging"] == pytest.approx(rmse["tree_3"], abs=1e-6)
        and rmse["mean"] > 200
    )


def test_returns_every_listing_when_all_prices_are_null(spark, table_dir):
    scored = models.listing_price_forest(
        spark, table_dir("listings", [{"listing_id": 1}])
    )
    assert scored.collect() == [(1, None, False, 0.0, None)]
