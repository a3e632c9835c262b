from millrace.plans.stores import history
from millrace.plans.stores.sql import STORE_MONTH_LAGS
from tests.support import assert_matches_sql, physical_plan


def test_month_lags_on_large_input_use_single_shuffle_with_bounded_partitions(
    spark, data_dir, monkeypatch
):
    row_count = spark.read.parquet(f"{data_dir}/store_days.parquet").count()
    monkeypatch.setattr(history, "TASK_DAYS", row_count // 20)
    lagged_df = history.store_month_lags(spark, data_dir)
    assert (
        physical_plan(lagged_df).count("Exchange") == 1
        and lagged_df.rdd.getNumPartitions() > 20
    )
    assert_matches_sql(lagged_df, data_dir, STORE_MONTH_LAGS)
