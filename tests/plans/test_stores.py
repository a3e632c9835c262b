import numpy as np
import pytest

from millrace.plans.stores import forecasts, history, sql
from tests.support import assert_matches_sql, sql_to_pandas, read_output_csv


@pytest.mark.parametrize(
    "name",
    [
        "store_lag_features",
        "store_month_lags",
        "store_lag_gap_fill",
        "store_naive_backtest",
        "store_promo_effect",
        "store_turnover_box_stats",
        "store_coverage_check",
        "store_calendar_gaps",
    ],
)
def test_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(history, name)(spark, data_dir), data_dir, getattr(sql, name.upper())
    )


def test_forecast_is_plausible_for_every_forecast_day(spark, data_dir, tmp_path):
    days = sql_to_pandas(data_dir, sql.DAYS)
    forecast_days = days[~days.is_history & days.forecast_id.notna()]
    forecast = (
        forecasts.store_sales_forecast(spark, data_dir, str(tmp_path))
        .toPandas()
        .merge(forecast_days)
    )
    assert (
        len(forecast)
        == len(forecast_days)
        == len(read_output_csv(tmp_path / "forecast"))
    )
    assert (
        np.isfinite(forecast.predicted_turnover).all()
        and forecast.predicted_turnover.ge(0).all()
    )
    mean_turnover = (
        days[days.is_history & (days.turnover > 0)].groupby("store_id").turnover.mean()
    )
    open_days = forecast[forecast.is_open == 1]
    closed_days = forecast[forecast.is_open == 0]
    assert (
        open_days.predicted_turnover / open_days.store_id.map(mean_turnover)
    ).dropna().between(0.5, 2).mean() > 0.8
    assert (
        closed_days.predicted_turnover.mean() < open_days.predicted_turnover.mean() / 10
    )


@pytest.mark.parametrize("model", ["linear", "boosted"])
def test_alternative_models_forecast_without_lag_features(spark, awkward_dir, model):
    forecast = forecasts.store_sales_forecast(
        spark, awkward_dir, model=model, without_lags=True
    ).toPandas()
    median_by_is_open = (
        forecast.merge(sql_to_pandas(awkward_dir, sql.DAYS))
        .groupby("is_open")
        .predicted_turnover.median()
    )
    assert median_by_is_open[0] < median_by_is_open[1] / 10


def test_backtest_trains_only_on_earlier_days(spark, medium_dir):
    days = sql_to_pandas(medium_dir, sql.HISTORY)
    scores = forecasts.store_walk_forward(spark, medium_dir).toPandas()
    assert len(scores) == 21
    for row in scores.itertuples():
        y_train, y_test = (
            np.log1p(days.turnover[mask])
            for mask in (
                days.sales_date < row.sales_date,
                days.sales_date == row.sales_date,
            )
        )
        assert (row.train_rows, row.test_rows) == (len(y_train), len(y_test))
        assert row.baseline_rmsle == pytest.approx(
            np.sqrt(((y_test - y_train.mean()) ** 2).mean())
        )
    assert (
        scores.groupby("model").rmsle.mean() < scores.baseline_rmsle.mean() / 2
    ).all()


def test_lag_configurations_are_compared_on_same_days(spark, medium_dir):
    scores = forecasts.store_lag_backtest(spark, medium_dir).toPandas()
    assert (
        len(scores) == 9
        and len(scores.drop_duplicates(["sales_date", "train_rows", "test_rows"])) == 3
    )
    assert (
        scores.groupby("model").rmsle.mean() < scores.baseline_rmsle.mean() / 2
    ).all()
