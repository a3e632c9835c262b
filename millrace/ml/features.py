"""Feature imputation, scaling, encoding and projection.

Each `fit_` function learns only from the rows it is given, and its result can be applied to any DataFrame, which
prevents data leakage from held-out rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, lit, zeroifnull

from millrace.functions.arrays import linear_map
from millrace.functions.columns import ColumnOrName, indicator
from millrace.functions.numbers import finite_or_null
from millrace.operators.joins import join_lookup
from millrace.operators.ordering import with_row_numbers

MAX_ONE_HOT_LEVELS = 1000


@dataclass(frozen=True)
class ColumnStats:
    """Statistics of a numeric column after mean imputation."""

    column: str
    mean: float
    deviation: float
    low: float
    high: float

    def filled(self) -> Column:
        """Return the column with nulls, NaNs and infinities replaced by the mean."""
        return coalesce(finite_or_null(self.column), lit(self.mean))

    def standard(self) -> Column:
        """Return (x - mean) / population standard deviation, or 0 for a constant column."""
        return (
            (self.filled() - self.mean) / self.deviation if self.deviation else lit(0.0)
        )

    def minmax(self) -> Column:
        """Return (x - min) / (max - min) without clipping, or 0 for a constant column."""
        return (
            (self.filled() - self.low) / (self.high - self.low)
            if self.low < self.high
            else lit(0.0)
        )


def fit_column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnStats]:
    """Compute statistics for several columns in one pass. A column with no finite values is treated as constant 0."""
    finite_df = df.select(*(finite_or_null(name).alias(name) for name in columns))
    agg_exprs = (
        f"struct(count(`{c}`), avg(`{c}`), var_pop(`{c}`), min(`{c}`), max(`{c}`))"
        for c in columns
    )
    row_count, *aggregates = finite_df.selectExpr("count(*)", *agg_exprs).first()
    stats = {}
    for name, (non_null_count, mean, variance, low, high) in zip(
        columns, aggregates, strict=True
    ):
        if low == high:
            stats[name] = ColumnStats(name, low or 0.0, 0.0, low or 0.0, low or 0.0)
        else:
            stats[name] = ColumnStats(
                name, mean, math.sqrt(variance * non_null_count / row_count), low, high
            )
    return stats


def scale_columns(stats: Mapping[str, ColumnStats], scaler: str) -> dict[str, Column]:
    """Return 'standard' or 'minmax' scaling expressions for every column in `stats`, for use with `withColumns`."""
    scale_fn = {"standard": ColumnStats.standard, "minmax": ColumnStats.minmax}[scaler]
    return {name: scale_fn(col_stats) for name, col_stats in stats.items()}


@dataclass(frozen=True)
class CategoryLevels:
    """The distinct values of a low-cardinality column in ascending order, and its mode."""

    values: Sequence[str]
    commonest: str | None

    def indicators(self, column: Column) -> list[Column]:
        """Return one 0/1 column per level. Null and unseen values are encoded as all zeros."""
        return [indicator(column == value) for value in self.values]


def fit_category_levels(df: DataFrame, column: str) -> CategoryLevels:
    """Collect the levels for one-hot encoding. Ties for the mode go to the smallest value."""
    counts = dict(
        df.groupBy(column).count().dropna().limit(MAX_ONE_HOT_LEVELS + 1).collect()
    )
    if len(counts) > MAX_ONE_HOT_LEVELS:
        raise ValueError(
            f"{column} has too many levels for one indicator each; use label or target codes."
        )
    values = sorted(counts)
    return CategoryLevels(values, max(values, key=counts.get, default=None))


def with_label_encoding(
    df: DataFrame, train_df: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Encode non-null string columns as each value's zero-based index among the sorted distinct training values.

    `column_map` maps output columns to input columns. Unseen values are encoded as the number of distinct values.
    """
    values = train_df.unpivot(
        [], list(column_map.values()), "_column", "_value"
    ).distinct()
    levels = with_row_numbers(values, ["_column", "_value"], "_place")
    spans = {
        column: span
        for column, *span in levels.groupBy("_column")
        .agg(F.min("_place"), F.count("*"))
        .collect()
    }
    for output_col, column in column_map.items():
        offset, num_levels = spans.get(column, (0, 0))
        lookup_df = levels.filter(col("_column") == column).select(
            col("_value").alias(column), "_place"
        )
        index = coalesce(col("_place") - offset, lit(num_levels)).cast("int")
        df = (
            join_lookup(df, lookup_df, [column], num_levels, "left")
            .withColumn(output_col, index)
            .drop("_place")
        )
    return df


def with_target_encoding(
    df: DataFrame, column_map: Mapping[str, Sequence[str]], prior_weight: float = 5.0
) -> DataFrame:
    """Encode hierarchical categories by their mean training label, which gives the ordering that tree splits need.

    `df` has `split`, `held_out`, `weight` and `label`; each split is fitted independently. `column_map` maps output
    columns to progressively longer lists of non-null category columns. Rare categories are smoothed towards a prior:
    the previous level's encoding, or the global mean for the first level. Unseen categories fall back to that prior.
    """
    train_df = df.filter(~col("held_out"))
    sums = [
        F.sum(col("weight") * col("label")).alias("_sum"),
        F.sum("weight").alias("_weight"),
    ]
    means_df = (
        train_df.groupBy("split")
        .agg(*sums)
        .select("split", (col("_sum") / col("_weight")).alias("_overall"))
    )
    encoded_df = df.join(broadcast(means_df), "split", "left")
    prior = coalesce("_overall", lit(0.0))
    for output_col, keys in column_map.items():
        mean = (zeroifnull("_sum") + prior_weight * prior) / (
            zeroifnull("_weight") + prior_weight
        )
        sums_df = train_df.groupBy("split", *keys).agg(*sums)
        encoded_df = (
            encoded_df.join(sums_df, ["split", *keys], "left")
            .withColumn(output_col, mean)
            .drop("_sum", "_weight")
        )
        prior = col(output_col)
    return encoded_df.drop("_overall")


def assemble_features(columns: Sequence[ColumnOrName]) -> Column:
    """Assemble numeric columns into the dense `features` vector that MLlib expects."""
    vector = array_to_vector(array(*columns).cast("array<double>"))
    # Declare the vector size in metadata so MLlib does not run a job to infer it from the first row.
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": len(columns)}})


def class_label(column: str, num_classes: int) -> Column:
    """Return the `label` column for an MLlib classifier, with metadata declaring classes 0 to `num_classes` - 1."""
    return (
        col(column)
        .cast("double")
        .alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
        )
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit eigenvectors (one per row of `loadings`) of standardised features, in descending order of variance."""

    scales: Mapping[str, ColumnStats]
    loadings: np.ndarray
    variances: np.ndarray

    def project(self, df: DataFrame, count: int, output_col: str) -> DataFrame:
        """Add an array column with each row's coordinates on the first `count` components."""
        scaled_cols = {
            f"_standard_{index}": stats.standard()
            for index, stats in enumerate(self.scales.values())
        }
        coordinates = array(*linear_map(list(scaled_cols), self.loadings[:count].T))
        return (
            df.withColumns(scaled_cols)
            .withColumn(output_col, coordinates)
            .drop(*scaled_cols)
        )

    def restore(self, coordinates: np.ndarray) -> np.ndarray:
        """Inverse-transform coordinates on the leading components to the original feature units."""
        means, stddevs = np.array(
            [(stats.mean, stats.deviation) for stats in self.scales.values()]
        ).T
        return means + stddevs * (coordinates @ self.loadings[: coordinates.shape[-1]])


def fit_principal_components(
    df: DataFrame, columns: Sequence[str]
) -> PrincipalComponents:
    """Fit PCA on mean-imputed, standardised columns. Each component's largest-magnitude entry is made positive."""
    stats = fit_column_stats(df, columns)
    lower_idx = np.tril_indices(len(columns))
    cov_exprs = [
        f"nvl(avg(`{columns[row]}` * `{columns[column]}`), 0)"
        for row, column in zip(*lower_idx, strict=True)
    ]
    covariance = np.zeros((len(columns), len(columns)))
    covariance[lower_idx] = (
        df.withColumns(scale_columns(stats, "standard")).selectExpr(*cov_exprs).first()
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    loadings = eigenvectors.T[::-1]
    largest_entries = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
    )
    return PrincipalComponents(
        stats, loadings * np.sign(largest_entries), np.maximum(variances[::-1], 0)
    )
