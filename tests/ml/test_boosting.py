from pyspark.sql.functions import col, lit

from millrace.ml import boosting
from tests.support import assert_same_rows, list_checkpoints, work_done


def test_distributed_split_finding_matches_driver_and_collects_less_data(
    spark, monkeypatch
):
    features = [f"x{i}" for i in range(6)]
    train_df = spark.range(6000).selectExpr(
        "id", *(f"pmod(hash(id, '{name}'), 500) / 7D AS {name}" for name in features)
    )
    train_df = train_df.selectExpr(
        "*", "int(id % 2) AS split", "1 AS weight", "x0 * x1 + 99 * sin(x5) AS label"
    )

    def fit_and_predict():
        with work_done(spark) as metrics:
            model = boosting.fit_boosting(
                train_df, features, [boosting.BoostingParams(7, 3, 0.5)]
            )
        return (
            train_df.select("id", model.predict(col("split"), features)),
            metrics["collected"],
        )

    monkeypatch.setattr(boosting, "_JUDGED_BINS", 30_000)
    distributed_df, distributed_bytes = fit_and_predict()
    monkeypatch.setattr(boosting, "COLLECTED_BINS", 10**9)
    driver_df, driver_bytes = fit_and_predict()
    assert_same_rows(distributed_df, driver_df.collect())
    assert 0 < distributed_bytes < driver_bytes / 10


def test_fit_cleans_up_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_STEPS_PER_SAVE", 2)
    train_df = spark.range(200).selectExpr(
        "id", "0 AS split", "1 AS weight", "double(id % 2) AS x", "id % 2 AS label"
    )
    checkpoints_before = list_checkpoints(spark)
    model = boosting.fit_boosting(train_df, ["x"], [boosting.BoostingParams(1, 4, 0.5)])
    assert list_checkpoints(spark) <= checkpoints_before
    assert_same_rows(
        train_df.select("x", model.predict(lit(0), ["x"])).distinct(),
        [(0.0, 1 / 32), (1.0, 31 / 32)],
    )
