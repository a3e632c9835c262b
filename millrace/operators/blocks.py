"""Pairwise comparison of two DataFrames within each cell, in blocks of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.execution import materialize
from millrace.operators.joins import broadcast_if_small

BLOCK_ROWS = 4096
_BLOCK_PAIRS_PER_TASK = 32


def compare_blocks(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int = BLOCK_ROWS,
    pairs_per_task: int = _BLOCK_PAIRS_PER_TASK,
) -> DataFrame:
    """Apply `compare` to pairs of blocks, covering each pair of left and right rows in a `cell` exactly once.

    `compare` reduces a pair of blocks to a few rows, so the cross product is never materialized as rows. If a cell
    has more than about `block_rows` rows on one side, that side is salted by the hash of `id` and the other side is
    replicated to each block. Both inputs are evaluated twice, first to compute cell sizes. Each task processes up
    to about `pairs_per_task` block pairs.
    """
    spark = left.sparkSession
    tagged_df = left.select("cell", lit(True).alias("is_left")).union(
        right.select("cell", lit(False))
    )
    block_counts = tagged_df.groupBy("cell").agg(
        ceil(count_if("is_left") / block_rows).alias("left_blocks"),
        ceil(count_if(~col("is_left")) / block_rows).alias("right_blocks"),
    )
    pair_count = col("left_blocks") * col("right_blocks")
    total_pairs, num_skewed_cells = block_counts.agg(
        coalesce(F.sum(pair_count), lit(0)), count_if(pair_count > 1)
    ).first()
    group_keys = ["cell", "left_block", "right_block"] if num_skewed_cells else ["cell"]
    if num_skewed_cells:
        skewed_cells = broadcast_if_small(
            materialize(block_counts.where(pair_count > 1)), num_skewed_cells
        )
        left, right = _assign_block_pairs(
            left, skewed_cells, "left", "right"
        ), _assign_block_pairs(right, skewed_cells, "right", "left")
    else:
        single_block = {"left_block": lit(0), "right_block": lit(0)}
        left, right = left.withColumns(single_block), right.withColumns(single_block)

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_nonempty(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if left_block.num_rows and right_block.num_rows:
            return compare(left_block, right_block).cast(arrow_schema)
        return arrow_schema.empty_table()

    # The comparison is compute-heavy, so base the partition count on block pairs rather than shuffle size.
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        2, min(total_pairs, 2 * parallelism), total_pairs // pairs_per_task
    )
    left_groups, right_groups = (
        df.toDF(*df.columns)
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        for df in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(compare_nonempty, schema)


def _assign_block_pairs(
    df: DataFrame, skewed_cells: DataFrame, this_side: str, other_side: str
) -> DataFrame:
    num_blocks, num_other_blocks = (
        coalesce(f"{side}_blocks", lit(1)) for side in (this_side, other_side)
    )
    return (
        df.join(skewed_cells, "cell", "left")
        .withColumn(f"{this_side}_block", pmod(xxhash64("id"), num_blocks))
        .withColumn(
            f"{other_side}_block", explode(sequence(lit(0), num_other_blocks - 1))
        )
        .drop("left_blocks", "right_blocks")
    )
