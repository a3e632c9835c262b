"""Skew-resistant ranks, running totals and lag values that stay parallel for groups of any size.

A plain window sorts each group in a single task. Here, a group larger than a task's fair share of the rows is
range-partitioned instead. Each partition is processed independently, and the state carried over from preceding
partitions comes from a summary table with one row per partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from millrace.execution import materialize, num_shuffle_partitions
from millrace.functions.columns import ColumnOrName, array_literal, as_column

# Groups up to this size are never split across partitions.
SMALL_GROUP_ROWS = 100_000

# `monotonically_increasing_id` stores a row's position within its partition in the lower 33 bits.
_POSITION_BITS = 2**33 - 1


def top_rows(rows: DataFrame, order: Sequence[ColumnOrName], count: int) -> DataFrame:
    """Return the first `count` rows in the given order, with a 1-based rank in `place`.

    Each task keeps its local top `count`, which avoids a global sort. Only the result is numbered in a single task.
    """
    limited = rows.orderBy(*order).limit(count).coalesce(1).sortWithinPartitions(*order)
    return limited.select(
        (monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def paginate_ranking(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    length: int,
    offset: int = 0,
    from_end: bool = False,
    reverse: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Return `length` rows of a ranking, skipping `offset` rows from the start, or from the end if `from_end` is set.

    `place` is the 1-based overall rank and `ranked_count` is the total row count. Pages near the start need only a
    count and `top_rows`, as do pages near the end if the `reverse` order is given. Others need a distributed sort.
    """
    if offset + length <= SMALL_GROUP_ROWS and (reverse or not from_end):
        row_count = lit(rows.count()).cast("bigint")
        page = top_rows(rows, reverse if from_end else order, offset + length).filter(
            col("place") > offset
        )
        rank = row_count + 1 - col("place") if from_end else col("place").cast("bigint")
        return page.select(
            *rows.columns, rank.alias("place"), row_count.alias("ranked_count")
        )
    rank = col("ranked_count") + 1 - col("place") if from_end else col("place")
    return with_row_numbers(rows, order, "place", "ranked_count").filter(
        rank.between(offset + 1, offset + length)
    )


def top_per_group(
    rows: DataFrame,
    by: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    count: int,
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based rank in `place`.

    Spark also applies small limits before the shuffle, which makes skew harmless. For larger limits, skewed groups are
    ranked across range partitions.
    """
    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_window_columns(
            rows.withColumn("_ranked_in", struct(*by)),
            ["_ranked_in"],
            order,
            place="place",
        )
        return (
            ranked.filter(col("place") <= count)
            .withColumn("place", col("place").cast("int"))
            .drop("_ranked_in")
        )
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= count)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the last row in `order`. Uses partial aggregation before the shuffle."""
    non_key_cols = [name for name in rows.columns if name not in key]
    latest = max_by(struct(*non_key_cols), struct(*order)).alias("_latest")
    return rows.groupBy(*key).agg(latest).select(*key, "_latest.*")


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort globally and add each row's partition id (`_slice`) and its order within that partition (`_sequence`).

    The source partition id breaks ties, which lets a run of equal rows span partitions and is stable across task
    retries. The result is materialised because range boundaries are resampled on each evaluation.
    """
    partitioned = rows.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order, "_source"
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_sequence": monotonically_increasing_id(),
    }
    return materialize(
        partitioned.drop("_source")
        .sortWithinPartitions(*order)
        .withColumns(position_cols)
    )


def with_row_numbers(
    rows: DataFrame, order: Sequence[ColumnOrName], place: str, total: str | None = None
) -> DataFrame:
    """Add consecutive 1-based row numbers as column `place` and, if `total` is given, the row count as that column."""
    partitioned = _range_partition_and_sort(rows, order)
    partition_sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
    )
    offset = array_literal(offsets, "bigint")[col("_slice")]
    new_cols = {place: offset + col("_sequence").bitwiseAND(_POSITION_BITS)}
    if total:
        new_cols[total] = lit(sum(partition_sizes.values())).cast("bigint")
    return partitioned.withColumns(new_cols).drop("_slice", "_sequence")


def with_window_columns(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    place: str | None = None,
    running: Mapping[str, ColumnOrName] | None = None,
    previous: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add row numbers, running totals and lag values within each ordered group.

    Args:
        place: output column for the 1-based row number within the group.
        running: maps output columns to the values to sum, up to and including the current row. Nulls are ignored.
        previous: columns to read from the preceding row, returned as the struct `previous`; null on the first row.
        largest_group: an upper bound on the group size, if known. A small bound skips skew detection.
    """
    sums = {name: as_column(value) for name, value in (running or {}).items()}
    if place:
        sums[place] = lit(1)
    skip_skew_check = largest_group is not None and largest_group <= SMALL_GROUP_ROWS
    skewed_groups = None if skip_skew_check else find_skewed_groups(rows, by)
    if skewed_groups is None:
        return _apply_window(rows, by, order, sums, previous)
    skewed_rows, other_rows = split_by_groups(rows, by, skewed_groups)
    return _apply_window(other_rows, by, order, sums, previous).unionByName(
        _apply_partitioned_window(skewed_rows, by, order, sums, previous)
    )


def find_skewed_groups(rows: DataFrame, by: Sequence[str]) -> DataFrame | None:
    """Return the groups that exceed a task's fair share of the rows, or None. There are fewer of them than tasks."""
    group_sizes = rows.groupBy(*by).agg(F.count("*").alias("_rows"))
    total_rows, max_group_size = group_sizes.agg(F.sum("_rows"), F.max("_rows")).first()
    skew_threshold = max(
        SMALL_GROUP_ROWS, (total_rows or 0) // num_shuffle_partitions(rows.sparkSession)
    )
    if not total_rows or max_group_size <= skew_threshold:
        return None
    return materialize(
        group_sizes.filter(col("_rows") > skew_threshold).select(
            struct(*by).alias("_group")
        )
    )


def split_by_groups(
    rows: DataFrame, by: Sequence[str], skewed_groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Separate rows in the groups from `find_skewed_groups` from the rest, without a shuffle. Null keys match too."""
    is_skewed = struct(*by) == col("_group")
    return rows.join(broadcast(skewed_groups), is_skewed, "left_semi"), rows.join(
        broadcast(skewed_groups), is_skewed, "left_anti"
    )


def _apply_window(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    previous: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new_cols = {name: F.sum(value).over(running_window) for name, value in sums.items()}
    if previous:
        new_cols["previous"] = lag(struct(*previous)).over(window)
    return rows.withColumns(new_cols)


def _apply_partitioned_window(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    previous: Sequence[str],
) -> DataFrame:
    partitioned = _range_partition_and_sort(rows, [*by, *order]).withColumn(
        "_group", struct(*by)
    )
    partition_keys = ["_group", "_slice"]
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)

    summary_aggs = [F.sum(value).alias(name) for name, value in sums.items()]
    carry_cols = [
        coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
        for name in sums
    ]
    final_cols = {name: col(name) + col("_inherited")[name] for name in sums}
    if previous:
        summary_aggs.append(max_by(struct(*previous), "_sequence").alias("previous"))
        carry_cols.append(lag("previous").over(summary_window).alias("previous"))
        final_cols["previous"] = coalesce("previous", "_inherited.previous")

    # Small enough to broadcast: at most one row per partition plus one per skewed group.
    carry_over = (
        partitioned.groupBy(*partition_keys)
        .agg(*summary_aggs)
        .select(*partition_keys, struct(*carry_cols).alias("_inherited"))
    )
    windowed = _apply_window(
        partitioned, partition_keys, ["_sequence"], sums, previous
    ).join(broadcast(carry_over), partition_keys)
    return windowed.withColumns(final_cols).drop(
        *partition_keys, "_sequence", "_inherited"
    )
