"""Exact descriptive statistics: quartiles, box plots, histograms, densities, covariances and profiles."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from millrace.execution import create_local_dataframe, materialize
from millrace.functions.numbers import equal_width_bucket, finite_or_null, is_finite
from millrace.operators.joins import join_lookup
from millrace.operators.ordering import with_window_columns

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class _ValueCounts:
    """The frequency (`copies`) of each finite `value` in every group with a non-null key."""

    counts: DataFrame
    by: Sequence[str]
    groups: int
    most_values: int

    @classmethod
    def of(cls, rows: DataFrame, by: Sequence[str], value_col: str) -> "_ValueCounts":
        counts = materialize(
            rows.groupBy(*by, finite_or_null(value_col).alias("value"))
            .agg(F.count("*").alias("copies"))
            .dropna()
        )
        return cls(
            counts,
            by,
            *counts.groupBy(*by)
            .count()
            .selectExpr("count(*)", "nvl(max(count), 0)")
            .first(),
        )

    def joined(self, rows: DataFrame, group_stats: DataFrame) -> DataFrame:
        return join_lookup(rows, group_stats, self.by, self.groups)

    def summary(self) -> DataFrame:
        def quantile(name: str) -> Column:
            position = f"({QUARTILES[name]}D * (count - 1))"
            lower, upper = (
                f"min(value) FILTER (WHERE reached > {round_fn}{position})"
                for round_fn in ("floor", "ceil")
            )
            return expr(f"{lower} + {position} % 1 * ({upper} - {lower}) AS {name}")

        totals = self.counts.groupBy(*self.by).agg(
            expr("sum(copies) AS count"),
            expr("sum(value * copies) / sum(copies) AS mean"),
        )
        cumulative_counts = with_window_columns(
            self.counts,
            self.by,
            ["value"],
            running={"reached": "copies"},
            largest_group=self.most_values,
        )
        return (
            self.joined(cumulative_counts, totals)
            .groupBy(*totals.columns)
            .agg(
                expr(
                    "sqrt(try_divide(sum(copies * pow(value - mean, 2)), count - 1)) AS std"
                ),
                F.min("value").alias("min"),
                *map(quantile, QUARTILES),
                F.max("value").alias("max"),
            )
        )


def describe(rows: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute `count`, `mean`, sample `std`, `min`, `q1`, `q2`, `q3` and `max` for each group with a non-null key.

    Quartiles are exact and linearly interpolated. They are computed from cumulative counts over the sorted distinct
    values, because the built-in exact percentile holds all of a group's values in one task.
    """
    return _ValueCounts.of(rows, by, value_col).summary()


def box_stats(rows: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's quartiles, whiskers (within 1.5 interquartile ranges) and outlier count."""
    value_counts = _ValueCounts.of(rows, by, value_col)
    quartiles = value_counts.summary().select(*by, "count", *QUARTILES)
    is_inlier = expr("value BETWEEN q1 - 1.5D * (q3 - q1) AND q3 + 1.5D * (q3 - q1)")
    return (
        value_counts.joined(value_counts.counts, quartiles)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("copies"))).alias("outlier_count"),
        )
    )


def histogram(rows: DataFrame, value_col: str, num_bins: int, count: str) -> DataFrame:
    """Count finite values in equal-width bins, including empty bins, and compute each bin's `density`.

    The last bin includes the maximum. If there is only one distinct value, the bins span a range of 1 centred on it.
    """
    values = rows.filter(is_finite(value_col)).select(col(value_col).cast("double"))
    row_count, low, high = values.agg(
        F.count("*"), F.min(value_col), F.max(value_col)
    ).first()
    if not row_count:
        low = high = 0.0
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / num_bins
    bin_no = least(
        equal_width_bucket(value_col, lit(low), lit(high), num_bins), lit(num_bins - 1)
    )
    empty_bins = rows.sparkSession.range(0, num_bins if row_count else 0, 1, 1).select(
        col("id").cast("int"), lit(0)
    )
    binned = values.select(bin_no.alias("bin_no"), lit(1).alias(count)).union(
        empty_bins
    )
    bin_low = low + col("bin_no") * width
    return (
        binned.groupBy("bin_no")
        .agg(F.sum(count).alias(count))
        .select(
            "bin_no",
            bin_low.alias("bin_low"),
            (bin_low + width).alias("bin_high"),
            count,
            try_divide(count, lit(row_count * width)).alias("density"),
        )
    )


def kernel_density(
    rows: DataFrame, by: Sequence[str], value_col: str, num_points: int
) -> DataFrame:
    """Evaluate each group's Gaussian kernel density estimate on an evenly spaced grid, with Scott's bandwidth.

    The grid extends three bandwidths beyond the group's range. Groups with only one distinct value are omitted.
    """
    values = rows.filter(is_finite(value_col))
    bandwidth = stddev_samp(value_col) * F.pow(F.count("*"), -0.2)
    kde_params = materialize(
        values.groupBy(*by)
        .agg(
            F.count("*").alias("size"),
            bandwidth.alias("bandwidth"),
            (F.min(value_col) - 3 * bandwidth).alias("start"),
            (F.max(value_col) + 3 * bandwidth).alias("stop"),
            (F.min(value_col) < F.max(value_col)).alias("varies"),
        )
        .filter("varies")
    )
    step = (col("stop") - col("start")) / (num_points - 1)
    z = (col("grid_value") - col(value_col)) / col("bandwidth")
    contribution = (
        col("count")
        * exp(-0.5 * z * z)
        / (col("size") * col("bandwidth") * math.sqrt(2 * math.pi))
    )
    return (
        join_lookup(
            values.groupBy(*by, value_col).count(), kde_params, by, kde_params.count()
        )
        .withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("grid_value", col("start") + col("point_no") * step)
        .groupBy(*by, "point_no")
        .agg(
            F.max("grid_value").alias("grid_value"),
            F.sum(contribution).alias("density"),
            F.max("bandwidth").alias("bandwidth"),
        )
    )


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns, using rows where all `columns` are finite."""
    pair_exprs = ", ".join(f"""struct(
            '{col_a}' AS feature_a,
            '{col_b}' AS feature_b,
            try_divide(covar_pop(`{col_a}`, `{col_b}`), sqrt(var_pop(`{col_a}`) * var_pop(`{col_b}`))) AS correlation
        )""" for col_a, col_b in combinations_with_replacement(columns, 2))
    matrix = rows.filter(is_finite(*columns)).selectExpr(
        f"array({pair_exprs}) AS cells", "count(*) AS row_count"
    )
    ordered_pairs = expr(
        "array_distinct(array(array(feature_a, feature_b), array(feature_b, feature_a)))"
    )
    return (
        matrix.select(inline("cells"), "row_count")
        .withColumn("pair", explode(ordered_pairs))
        .selectExpr(
            "pair[0] AS feature_a", "pair[1] AS feature_b", "correlation", "row_count"
        )
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, range and mode in a single scan.

    NaN and infinite values count as null, and ties for the mode go to the smallest value. Non-numeric columns are
    profiled as text.
    """
    numeric_flags = {
        field.name: isinstance(field.dataType, NumericType) for field in rows.schema
    }
    unpivot_structs = [
        struct(
            lit(name).alias("column_label"),
            (finite_or_null(name) if is_numeric else lit(None))
            .cast("double")
            .alias("number"),
            (lit(None) if is_numeric else col(name)).cast("string").alias("text"),
        )
        for name, is_numeric in numeric_flags.items()
    ]
    # Zero-count placeholder rows keep every column in the profile even when the input is empty.
    placeholders = create_local_dataframe(
        rows.sparkSession,
        [(name, None, None, 0) for name in numeric_flags],
        "column_label string, number double, text string, count bigint",
    )
    value_counts = (
        rows.select(inline(array(*unpivot_structs)))
        .groupBy("column_label", "number", "text")
        .count()
    )
    is_not_null = col("number").isNotNull() | col("text").isNotNull()
    non_null_count = when(is_not_null, col("count"))
    mode = F.min(when(is_not_null, struct(-col("count"), "number", "text")))
    is_numeric = col("column_label").isin(
        [name for name in numeric_flags if numeric_flags[name]]
    )
    return (
        value_counts.union(placeholders)
        .groupBy(
            "column_label",
            when(is_numeric, "number").otherwise("text").alias("column_kind"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(~is_not_null, col("count"))).alias("null_count"),
            F.count(non_null_count).alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            mode["number"].alias("mode_number"),
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
            mode["text"].alias("mode_text"),
            (F.max(non_null_count) / F.sum(non_null_count)).alias("mode_share"),
        )
    )
