"""Helpers for checkpointing, caching, partitioning and running Spark jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import session_setting
from millrace.sources.folders import Folder
from millrace.sources.tables import save_new_table
from millrace.workspace import allocate_new_folder, ensure_shared_folder

MAX_CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_CACHE_REF_COUNTS: Counter[int] = Counter()
_CACHE_LOCK = threading.Lock()

# Checkpoints created by the current thread inside the innermost `only_last_checkpoint` block.
_CHECKPOINTS: ContextVar[list[Folder]] = ContextVar("checkpoints")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage.

    Filtering a large table often leaves many nearly empty partitions. These are coalesced on read, much as Spark
    combines small files into one task.
    """
    spark = rows.sparkSession
    ensure_shared_folder(spark)
    (checkpoint_df, folder, num_partitions), num_cores = (
        _checkpoint(rows),
        spark.sparkContext.defaultParallelism,
    )
    if num_partitions <= 2 * num_cores:
        return checkpoint_df
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return checkpoint_df.coalesce(
        max(2 * num_cores, folder.size() // max_partition_bytes)
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and let Spark clean up the intermediate shuffle files."""
    return materialize(_with_shuffle_cleanup(rows))


def materialize_partitioned(
    rows: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    """Like `settle`, but partition and sort by `keys`, so a cogroup on them shuffles only the other side."""
    spark = rows.sparkSession
    ensure_shared_folder(spark)
    # Disable AQE: checkpointing an adaptive plan loses its output partitioning.
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        return _checkpoint(
            _with_shuffle_cleanup(
                rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
            )
        )[0]


@contextmanager
def only_last_checkpoint() -> Iterator[None]:
    """Delete all checkpoints created in the `with` block except the last, which must hold the block's result.

    Spark only cleans up checkpoints after garbage collection, which rarely runs in applications with a large heap.
    """
    token = _CHECKPOINTS.set(checkpoints := [])
    try:
        yield
    finally:
        _CHECKPOINTS.reset(token)
    for folder in checkpoints[:-1]:
        folder.remove()
    _CHECKPOINTS.get([]).extend(checkpoints[-1:])


def _checkpoint(rows: DataFrame) -> tuple[DataFrame, Folder, int]:
    """Checkpoint `rows` and return the resulting DataFrame, its new directory and its partition count."""
    checkpoint_df = rows.checkpoint()
    checkpoint_rdd = checkpoint_df._jdf.queryExecution().logical().rdd()
    folder = Folder(rows.sparkSession, checkpoint_rdd.getCheckpointFile().get())
    _CHECKPOINTS.get([]).append(folder)
    return checkpoint_df, folder, checkpoint_rdd.getNumPartitions()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete the shuffle files of each query created in the `with` block as soon as that query finishes."""
    return session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def _with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    with eager_shuffle_cleanup(rows.sparkSession):
        # A query reads the setting when it is created, not when it runs.
        return rows.select("*")


def materialize_iteration(rows: DataFrame) -> DataFrame:
    """Materialize the state of a long-running loop as Parquet, so the optimiser sees its actual size.

    A checkpoint inherits its plan's size estimate. Joins multiply these estimates, so their number of digits would
    grow exponentially across iterations.
    """
    return save_new_table(rows, allocate_new_folder(rows.sparkSession, "round"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors for the duration of the `with` block; lost cache blocks are recomputed.

    Equivalent plans share one Spark cache entry, so entries are reference-counted and unpersisted by their last user.
    """
    plan_hash = rows.semanticHash()
    with _CACHE_LOCK:
        _CACHE_REF_COUNTS[plan_hash] += 1
        if _CACHE_REF_COUNTS[plan_hash] == 1:
            rows.persist()
    try:
        yield rows
    finally:
        with _CACHE_LOCK:
            _CACHE_REF_COUNTS[plan_hash] -= 1
            if not _CACHE_REF_COUNTS[plan_hash]:
                del _CACHE_REF_COUNTS[plan_hash]
                rows.unpersist()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to one partition per core; larger scans are returned unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that should not be coalesced: as configured, at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_count(spark: SparkSession, row_count: int, min_rows_per_task: int) -> int:
    """Choose the number of tasks for an iterative job.

    Use one task per `min_rows_per_task` rows, and at least two, since every iteration pays the task launch overhead.
    Once all cores are busy, tasks grow to 50 times that size before more are added.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        2,
        min(num_cores, row_count // min_rows_per_task),
        row_count // (50 * min_rows_per_task),
    )


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model parameters, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
