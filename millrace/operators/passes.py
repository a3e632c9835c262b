"""Aggregation for one pass of an iterative fit: each task computes a partial sum with numpy, then these are reduced."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from millrace.execution import cached, task_count
from millrace.operators.matrices import to_matrix

# Maximum number of partial sums combined by one task or by the driver.
FAN_IN = 16

PARTIAL = "total binary"


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging, so its result is unreliable."""


@dataclass(frozen=True)
class TrainingRows:
    """Cached training data with one numeric array column, which tasks process as matrices of bounded row count."""

    rows: DataFrame
    count: int
    tasks: int

    def total(self, batch_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum `batch_fn(matrix)` over all batches and return a flat array."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield serialize_partial(
                sum(batch_fn(to_matrix(batch[0])) for batch in batches)
            )

        return tree_sum(self.rows.mapInArrow(sum_partition, PARTIAL), self.tasks)


def tree_sum(
    partials: DataFrame, count: int, collected: int | None = None
) -> np.ndarray:
    """Sum `count` rows from `serialize_partial` by tree reduction, collecting at most `collected` on the driver."""
    return sum(
        np.frombuffer(row.total)
        for row in _reduce_partials(partials, count, collected or FAN_IN).collect()
    )


def tree_sum_and_finalize(
    partials: DataFrame, count: int, judge: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Like `tree_sum`, but apply the finalizer `judge` to the sum in the last task and collect only its flat result."""
    single_partition = _reduce_partials(partials, count, FAN_IN).repartition(1)
    return np.frombuffer(
        single_partition.mapInArrow(partial(_sum_partials, judge=judge), PARTIAL)
        .collect()[0]
        .total
    )


def _reduce_partials(partials: DataFrame, count: int, most: int) -> DataFrame:
    while count > most:
        count = math.ceil(count / FAN_IN)
        partials = partials.repartition(count).mapInArrow(_sum_partials, PARTIAL)
    return partials


@contextmanager
def training_rows(
    rows: DataFrame, values: Column, task_rows: int = 20_000
) -> Iterator[TrainingRows]:
    """Cache the array column `values` for repeated passes, with roughly `task_rows` or more rows per task."""
    count = rows.count()
    num_tasks = task_count(rows.sparkSession, count, task_rows)
    with cached(
        rows.select(values.alias("values")).repartition(num_tasks)
    ) as cached_rows:
        yield TrainingRows(cached_rows, count, num_tasks)


def serialize_partial(total: np.ndarray | int) -> pa.RecordBatch:
    """Serialize a partial sum as a single-row batch with the `PARTIAL` schema."""
    return pa.record_batch({"total": [np.asarray(total, np.float64).tobytes()]})


def _sum_partials(
    batches: Iterator[pa.RecordBatch], judge: Callable = np.asarray
) -> Iterator[pa.RecordBatch]:
    yield serialize_partial(
        judge(
            sum(
                np.frombuffer(value.as_buffer())
                for batch in batches
                for value in batch["total"]
            )
        )
    )
