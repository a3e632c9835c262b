"""Reports and lag features for daily store turnover."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    last,
    lit,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from millrace.execution import materialize
from millrace.functions.numbers import is_finite
from millrace.functions.times import year_month
from millrace.ml.metrics import rmsle
from millrace.operators.joins import with_global_aggregates
from millrace.operators.series import fill_gaps, find_date_gaps, with_lags
from millrace.operators.statistics import box_stats
from millrace.sources.tables import read_table

STORE_DAY = ("store_id", "sales_date")
DAY_LAGS = ("last_turnover", "last_diff")
MONTH_LAGS = ("last_month_mean", "last_month_diff")
FILL_SPAN = 14

# Target rows per partition. The table compresses so well that partitions sized by bytes would hold many millions of rows.
TASK_DAYS = 250_000

# Box plot grouping columns, each mapped to whether zero-turnover days are included.
BOX_FACTORS = {
    "day_of_week": False,
    "promo": False,
    "school_holiday": True,
    "is_open": True,
}


def store_days(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read one row per store and day with turnover and `columns`, assuming repeated rows are exact duplicates."""
    daily_df = read_table(spark, data_dir, "store_days").select(
        *STORE_DAY, "turnover", *columns
    )
    if num_partitions := daily_df.count() // TASK_DAYS:
        daily_df = daily_df.repartition(
            max(num_partitions + 1, spark.sparkContext.defaultParallelism), "store_id"
        )
    return daily_df.distinct()


def is_history() -> Column:
    """Return true for days with a known turnover: non-null, non-negative and finite."""
    return col("turnover").isNotNull() & (col("turnover") >= 0) & is_finite("turnover")


def is_forecast_day() -> Column:
    """Return true for days that have a `forecast_id` and no known turnover."""
    return ~is_history() & col("forecast_id").isNotNull()


def with_day_lags(history_df: DataFrame) -> DataFrame:
    """Add each store's previous known turnover and its first difference; both are null until there is enough history."""
    return with_lags(history_df, *STORE_DAY, "turnover", *DAY_LAGS)


def with_month_lags(history_df: DataFrame) -> DataFrame:
    """Add each store's monthly mean turnover, the mean of its previous observed month, and that mean's first difference."""
    month_window, (lag_col, diff_col) = (
        Window.partitionBy("store_id").orderBy("year_month"),
        MONTH_LAGS,
    )
    prior_months_window = month_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        history_df.withColumn("year_month", year_month("sales_date"))
        .withColumn(
            "month_mean",
            avg("turnover").over(
                month_window.rangeBetween(Window.currentRow, Window.currentRow)
            ),
        )
        .withColumn(lag_col, last("month_mean").over(prior_months_window))
        .withColumn(diff_col, col(lag_col) - last(lag_col).over(prior_months_window))
        .dropna(subset=["store_id", "year_month"])
    )


def impute_forecast_lags(
    days: DataFrame, span: int = FILL_SPAN, lagged: DataFrame | None = None
) -> DataFrame:
    """Return the forecast days, imputing their lag features with a moving average of the preceding values.

    Pass `lagged` to reuse history whose daily lags have already been computed.
    """
    history_df = (
        with_day_lags(days.filter(is_history())) if lagged is None else lagged
    ).dropna(subset=DAY_LAGS)
    series_df = history_df.unionByName(
        days.filter(is_forecast_day()), allowMissingColumns=True
    )
    return fill_gaps(series_df.drop("turnover"), *STORE_DAY, DAY_LAGS, span)


def store_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged turnover and its first difference, starting from each store's third day of history."""
    return with_day_lags(store_days(spark, data_dir).filter(is_history())).dropna(
        subset=DAY_LAGS
    )


def store_month_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean and monthly lag features per store and day, starting from each store's third month."""
    lagged_df = with_month_lags(
        store_days(spark, data_dir).filter(is_history())
    ).dropna(subset=MONTH_LAGS)
    return lagged_df.select(*STORE_DAY, "year_month", "month_mean", *MONTH_LAGS)


def store_lag_gap_fill(
    spark: SparkSession, data_dir: str, span: int = FILL_SPAN
) -> DataFrame:
    """Impute lag features for forecast days with a recursive moving average that includes earlier imputed values."""
    return impute_forecast_lags(store_days(spark, data_dir, "forecast_id"), span)


def store_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSLE of the naive previous-day forecast for each date, as a baseline for trained models."""
    metrics = [
        count("*").alias("store_count"),
        rmsle("turnover", "last_turnover").alias("rmsle"),
    ]
    scores_df = materialize(
        store_lag_features(spark, data_dir).groupBy("sales_date").agg(*metrics)
    )
    return with_global_aggregates(
        scores_df,
        scores_df,
        min_rmsle=F.min("rmsle"),
        max_rmsle=F.max("rmsle"),
        mean_rmsle=avg("rmsle"),
    )


def store_promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend per customer with and without promotions, and fit a log-log regression of turnover on customers."""
    turnover = col("turnover")
    customers = col("customers")
    promo = col("promo")
    day_groups = array(
        lit("all"), when(promo == 1, "promo").when(promo == 0, "no_promo")
    )
    regression_cols = (log(turnover), log(customers))
    has_variance = F.min(customers) < F.max(customers)
    return (
        store_days(spark, data_dir, "customers", "promo")
        .filter((turnover > 0) & is_finite(turnover) & (customers > 0))
        .withColumn("day_group", explode(day_groups))
        .dropna(subset="day_group")
        .groupBy("day_group")
        .agg(
            count("*").alias("day_count"),
            avg(turnover / customers).alias("mean_basket"),
            when(has_variance, regr_slope(*regression_cols)).alias("slope"),
            when(has_variance, regr_intercept(*regression_cols)).alias("intercept"),
        )
    )


def store_turnover_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily turnover by weekday, promotion, school holiday and open status."""
    history_df = store_days(spark, data_dir, *BOX_FACTORS).filter(is_history())
    factor_includes_zeros = col("factor").isin(
        [factor for factor, include_zeros in BOX_FACTORS.items() if include_zeros]
    )
    unpivoted_df = history_df.unpivot(
        "turnover", list(BOX_FACTORS), "factor", "factor_value"
    )
    filtered_df = unpivoted_df.filter(factor_includes_zeros | (col("turnover") > 0))
    return box_stats(
        filtered_df, ["factor", "factor_value"], "turnover"
    ).withColumnRenamed("count", "day_count")


def store_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stores lack history or forecast days, or have date gaps, as a check before forecasting."""
    history_date = when(is_history(), col("sales_date"))
    has_history = col("history_days") > 0
    has_forecast = col("forecast_days") > 0
    coverage = (
        when(has_history & has_forecast, "both")
        .when(has_history, "history_only")
        .when(has_forecast, "forecast_only")
        .otherwise("neither")
    )
    return (
        store_days(spark, data_dir, "forecast_id")
        .groupBy("store_id")
        .agg(
            count(history_date).alias("history_days"),
            count_if(is_forecast_day()).alias("forecast_days"),
            F.min(history_date).alias("first_date"),
            F.max(history_date).alias("last_date"),
        )
        .withColumn(
            "missing_days",
            datediff("last_date", "first_date") + 1 - col("history_days"),
        )
        .withColumn("coverage", coverage)
    )


def store_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges missing from each store's history. These matter because lag features span such gaps."""
    return find_date_gaps(store_days(spark, data_dir).filter(is_history()), *STORE_DAY)
