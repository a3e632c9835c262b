"""Model evaluation metrics. Most are aggregate expressions, so they can be grouped and combined in one aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    grouping_id,
    least,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)

from millrace.functions.columns import ColumnOrName, as_column

# Probabilities are clipped to [epsilon, 1 - epsilon] to keep their logarithms finite.
PROBABILITY_EPSILON = 1e-14


def accuracy(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the fraction of correct predictions among labelled rows."""
    return avg((as_column(label) == as_column(prediction)).cast("int"))


def mae(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(as_column(prediction) - as_column(label)))


def rmse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the root mean squared error."""
    return sqrt(avg((as_column(prediction) - as_column(label)) ** 2))


def rmsle(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the root mean squared error of ln(1 + x), with negative predictions clipped to 0."""
    return rmse(log1p(label), log1p(clip_negative(prediction)))


def clip_negative(prediction: ColumnOrName) -> Column:
    """Clip negative predictions to 0."""
    return greatest(prediction, lit(0.0))


def pooled_mse(
    prediction: Column,
    mean: str = "label",
    variance: str = "variance",
    weight: str = "weight",
) -> Column:
    """Return the mean squared error from pre-aggregated groups whose rows share one prediction."""
    return F.sum(col(weight) * (col(variance) + (prediction - col(mean)) ** 2)) / F.sum(
        weight
    )


def log_loss(label: ColumnOrName, probability: Column) -> Column:
    """Return the mean binary cross-entropy in nats, given the predicted probability of label 1."""
    clipped = least(
        greatest(probability, lit(PROBABILITY_EPSILON)), lit(1 - PROBABILITY_EPSILON)
    )
    return avg(-log(when(as_column(label) == 1, clipped).otherwise(1 - clipped)))


def adjusted_rand_index(
    df: DataFrame,
    group_cols: Sequence[str],
    label: str,
    cluster: str,
    weight: Column | None = None,
) -> DataFrame:
    """Compute the adjusted Rand index of two labelings per group, as `adjusted_rand` (Hubert and Arabie, 1985).

    Null is treated as a regular label. `weight` is the number of points a row represents. Returns 1 where the
    index is undefined, such as when both labelings have a single cluster.
    """
    count = F.sum(lit(1) if weight is None else weight).cast("double")
    grouping_sets = [
        [*group_cols, label, cluster],
        [*group_cols, label],
        [*group_cols, cluster],
        list(group_cols),
    ]
    pair_counts_df = df.groupingSets(grouping_sets, *group_cols, label, cluster).agg(
        (count * (count - 1) / 2).alias("pairs"), grouping_id().alias("margin")
    )
    joint_pairs, label_pairs, cluster_pairs, total_pairs = (
        F.sum(when(col("margin") == n, col("pairs"))) for n in range(4)
    )
    expected_pairs = label_pairs * try_divide(cluster_pairs, total_pairs)
    index = try_divide(
        joint_pairs - expected_pairs, (label_pairs + cluster_pairs) / 2 - expected_pairs
    )
    return pair_counts_df.groupBy(*group_cols).agg(
        coalesce(index, lit(1.0)).alias("adjusted_rand")
    )
