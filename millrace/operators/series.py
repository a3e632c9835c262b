"""Operators on daily time series, with one series per entity.

Inputs must have at most one row per entity and day. This bounds the length of each series, so plain window
functions are safe. For event streams of unbounded length, see `millrace.operators.ordering`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
)

from millrace.functions.arrays import array_mean


def with_lags(
    rows: DataFrame,
    entity_col: str,
    time_col: str,
    value_col: str,
    lag_col: str,
    diff_col: str,
) -> DataFrame:
    """Add the previous row's value as `lag_col`, and its difference from the value before that as `diff_col`."""
    window = Window.partitionBy(entity_col).orderBy(time_col)
    lag_1 = lag(value_col, 1).over(window)
    lag_2 = lag(value_col, 2).over(window)
    return rows.withColumns({lag_col: lag_1, diff_col: lag_1 - lag_2})


def fill_gaps(
    rows: DataFrame,
    entity_col: str,
    time_col: str,
    columns: Sequence[str],
    window_size: int,
) -> DataFrame:
    """Return the rows whose `columns` are null, imputed with the mean of the preceding `window_size` values.

    Imputed values feed into later means, which a window frame cannot express, so each series is folded as an
    array. Only the gaps and the `window_size` rows before each are collected. Leading gaps stay null.
    """
    is_gap = col(columns[0]).isNull()
    lookahead_window = (
        Window.partitionBy(entity_col)
        .orderBy(time_col)
        .rowsBetween(Window.currentRow, window_size)
    )
    other_cols = [
        name for name in rows.columns if name not in (entity_col, time_col, *columns)
    ]

    def append_imputed(acc: Column, value: Column) -> Column:
        recent = F.slice(
            acc, greatest(size(acc) - window_size + 1, lit(1)), window_size
        )
        return concat(acc, array(coalesce(value, array_mean(array_compact(recent)))))

    empty_array = array().cast("array<double>")
    imputed_cols = [
        aggregate(col("days")[name], empty_array, append_imputed).alias(name)
        for name in columns
    ]
    return (
        rows.withColumn("_needed", F.max(is_gap).over(lookahead_window))
        .filter("_needed")
        .groupBy(entity_col)
        .agg(
            sort_array(collect_list(struct(time_col, *other_cols, *columns))).alias(
                "days"
            )
        )
        .select(entity_col, "days", *imputed_cols)
        .select(entity_col, inline(arrays_zip("days", *columns)))
        .filter(col("days")[columns[0]].isNull())
        .select(
            entity_col,
            *(col("days")[name].alias(name) for name in (time_col, *other_cols)),
            *columns
        )
    )


def find_date_gaps(rows: DataFrame, entity_col: str, date_col: str) -> DataFrame:
    """Return the ranges of missing calendar days between each entity's first and last row."""
    previous_date = lag(date_col).over(Window.partitionBy(entity_col).orderBy(date_col))
    return rows.select(
        entity_col,
        date_add(previous_date, 1).alias("from_date"),
        date_sub(date_col, 1).alias("to_date"),
        (datediff(date_col, previous_date) - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)
