"""Incrementally train a logistic regression model of promotion days, with one gradient step per month of store sales."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, collect_set, trunc

from millrace.execution import create_local_dataframe
from millrace.functions.numbers import is_finite
from millrace.ml.descent import apply_gradient_step
from millrace.ml.linear import LinearModel
from millrace.streaming.arrivals import (
    process_available_batches,
    get_latest_records,
    read_parquet_stream,
    read_row_versions,
    upsert,
)

DAY_SCHEMA = (
    "store_id bigint, sales_date date, turnover double, customers int, promo int"
)
STEP_SCHEMA = "month_start date, row_count bigint, intercept double, w_turnover double, w_customers double, mean_loss double"

# Scale features by fixed constants, since statistics computed from the data would drift from month to month.
FEATURE_SCALES = {"turnover": 10_000, "customers": 1000}


def update_promotion_model(
    spark: SparkSession, incoming: str, output: str, rate: float = 0.5
) -> DataFrame:
    """Resume training the saved model on each new month and return its parameters after every month.

    Each month contributes exactly one gradient step, regardless of the order of its daily records or how they are split
    across files and runs. Records are partitioned by month. When late data arrives for a month already trained on, that
    step and all later steps are recomputed.
    """
    steps_path = f"{output}/promotion_model"
    days_path = f"{output}/usable_days"

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (affected_months := batch_df.agg(collect_set("month_start")).first()[0]):
            return
        upsert(batch_df, days_path, batch_id, ["month_start"])
        all_days_df = read_row_versions(
            spark, days_path, f"{DAY_SCHEMA}, month_start date"
        ).drop("batch")

        # Safe to collect, since there is only one row per month.
        saved_steps = get_latest_records(
            read_row_versions(spark, steps_path, STEP_SCHEMA), ["month_start"]
        ).collect()
        steps_by_month = {step.month_start: step for step in saved_steps}
        first_affected_month = min(affected_months)
        last_unaffected_month = max(
            (month for month in steps_by_month if month < first_affected_month),
            default=None,
        )
        model = _restore_model(steps_by_month.get(last_unaffected_month))
        new_steps = []
        for month in sorted(
            month
            for month in {*steps_by_month, *affected_months}
            if month >= first_affected_month
        ):
            training_df = _build_training_examples(
                all_days_df.filter(col("month_start") == month)
            )
            model, row_count, loss = apply_gradient_step(
                model, training_df, "promo", rate
            )
            new_steps.append((month, row_count, model.intercept, *model.weights, loss))
        upsert(
            create_local_dataframe(spark, new_steps, STEP_SCHEMA).coalesce(1),
            steps_path,
            batch_id,
        )

    process_available_batches(
        _filter_valid_days(read_parquet_stream(spark, incoming, DAY_SCHEMA)),
        output,
        train_on_batch,
    )
    return get_latest_records(
        read_row_versions(spark, steps_path, STEP_SCHEMA), ["month_start"]
    )


def _restore_model(step: Row | None) -> LinearModel:
    intercept, *weights = (
        (step.intercept, step.w_turnover, step.w_customers) if step else (0.0, 0.0, 0.0)
    )
    return LinearModel(list(FEATURE_SCALES), intercept, weights)


def _filter_valid_days(days_df: DataFrame) -> DataFrame:
    valid_df = days_df.filter(
        "promo IN (0, 1) AND turnover > 0 AND customers > 0"
    ).filter(is_finite("turnover"))
    return valid_df.dropna(subset="sales_date").withColumn(
        "month_start", trunc("sales_date", "month")
    )


def _build_training_examples(days_df: DataFrame) -> DataFrame:
    return days_df.distinct().selectExpr(
        "promo",
        *(f"{name} / {scale} AS {name}" for name, scale in FEATURE_SCALES.items()),
    )
