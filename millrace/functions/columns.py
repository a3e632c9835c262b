"""Column helpers shared by the other expression modules."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms."""
    return reduce(add, terms)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array that is sent to the JVM as a single literal, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
