"""Expressions on numeric array columns. Indices are zero-based."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_position,
    expr,
    forall,
    lit,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from millrace.functions.columns import ColumnOrName
from millrace.functions.numbers import is_finite


def is_finite_vector(vector: ColumnOrName, length: int) -> Column:
    """Return true for arrays of exactly `length` finite numbers."""
    return (size(vector) == length) & forall(vector, lambda x: is_finite(x))


def array_sum(vector: ColumnOrName) -> Column:
    """Return the sum of the elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def array_mean(vector: ColumnOrName) -> Column:
    """Return the mean of the elements, or null for an empty array."""
    return try_divide(array_sum(vector), size(vector))


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(zip_with(left, right, lambda x, y: x * y))


def nonzero_indices(vector: ColumnOrName) -> Column:
    """Return the indices of the non-zero elements in ascending order."""
    return array_compact(transform(vector, lambda x, i: when(x != 0, i)))


def array_argmax(vector: ColumnOrName) -> Column:
    """Return the index of the first occurrence of the maximum."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def zero_at(vector: ColumnOrName, index: Column) -> Column:
    """Return the array with the element at `index` set to 0."""
    return transform(vector, lambda x, i: when(i == index, 0.0).otherwise(x))


def weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the weighted sum of the columns. Weights must be finite constants."""
    return expr(
        " + ".join(
            f"`{name}` * {float(weight)!r}D"
            for name, weight in zip(columns, weights, strict=True)
        )
    )


def linear_map(
    columns: Sequence[str], matrix: Sequence[Sequence[float]]
) -> list[Column]:
    """Multiply the columns, as a row vector, by a small constant matrix with one row per input column."""
    return [weighted_sum(columns, weights) for weights in zip(*matrix, strict=True)]
