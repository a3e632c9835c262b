"""Expressions for parsing numbers from text and binning numeric values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    exp,
    floor,
    greatest,
    least,
    lit,
    nullif,
    regexp_extract,
    translate,
    try_divide,
    when,
)

from millrace.functions.columns import ColumnOrName, all_of, as_column


def is_finite(*columns: ColumnOrName) -> Column:
    """Return true where no column is NaN or infinite; nulls propagate."""
    # Spark orders NaN above infinity, so this comparison rejects it too.
    return all_of(
        F.abs(call_function("double", column)) < math.inf for column in columns
    )


def finite_or_null(column: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    return when(is_finite(column), call_function("double", column))


def extract_number(text: ColumnOrName, pattern: str, number_type: str) -> Column:
    """Parse the first capture group as a number; return null if there is no match or the cast fails."""
    # A failed cast throws internally in Spark, which is slow, so convert non-matches to null first.
    return nullif(regexp_extract(text, pattern, 1), lit("")).try_cast(number_type)


def plain_number(text: ColumnOrName) -> Column:
    """Parse a decimal with an optional sign and fractional part; return null for `N/A`, `0,25` or `1e3`."""
    return extract_number(text, r"\A *([+-]?[0-9]+(?:\.[0-9]+)?) *\z", "double")


def whole_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal and truncate it to an integer; return null on 32-bit overflow."""
    return extract_number(text, r"\A *([+-]?[0-9]+)(?:\.[0-9]+)? *\z", "int")


def parse_amount(text: ColumnOrName, symbols: str = "$,)%") -> Column:
    """Parse a price or percentage after stripping the formatting characters in `symbols`."""
    return plain_number(translate(text, symbols, ""))


def extract_first_integer(text: ColumnOrName) -> Column:
    """Extract the first sequence of digits as an integer."""
    return extract_number(text, r"([0-9]+)", "int")


def extract_first_decimal(text: ColumnOrName) -> Column:
    """Extract the first number, including any fractional part."""
    return extract_number(text, r"([0-9]+(?:\.[0-9]+)?)", "double")


def bracketed_integer(text: ColumnOrName) -> Column:
    """Extract the first parenthesised integer, allowing spaces as digit separators: `(12 345)` gives 12345."""
    return extract_number(translate(text, " \u00a0", ""), r"\(([0-9]+)\)", "bigint")


def bucketize(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the bucket defined by `edges`, or null if the value is out of range.

    Buckets are right-inclusive, and the first bucket also includes its lower edge.
    """
    value = as_column(value)
    bucket_index = coalesce(
        *(when(value <= edge, i) for i, edge in enumerate(edges[1:]))
    )
    return when(value >= edges[0], bucket_index)


def equal_width_bucket(
    value: ColumnOrName, low: Column, high: Column, num_buckets: int
) -> Column:
    """Return the zero-based equal-width bucket between `low` and `high`; `high` itself maps to `num_buckets`."""
    position = try_divide(num_buckets * (as_column(value) - low), high - low)
    return coalesce(floor(position), lit(0)).cast("int")


def equal_size_tier(offset: Column, extent: Column, num_tiers: int) -> Column:
    """Assign zero-based offsets to tiers of size `extent // num_tiers`; the last tier includes the remainder."""
    tier_size = greatest(floor(extent / num_tiers), lit(1))
    return least(floor(offset / tier_size), lit(num_tiers - 1)).cast("int")


def sigmoid(score: Column) -> Column:
    """Map a score to a probability with the logistic function."""
    return 1 / (1 + exp(-score))
