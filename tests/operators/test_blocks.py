import pyarrow as pa

from millrace.operators.blocks import compare_blocks


def test_partition_count_respects_pairs_per_task(spark):
    num_cells = 12 * spark.sparkContext.defaultParallelism
    df = spark.range(2 * num_cells).selectExpr("id", f"id % {num_cells} AS cell")

    def count_pairs(left, right):
        return pa.table({"pairs": [len(left) * len(right)]})

    result_df = compare_blocks(df, df, count_pairs, "pairs bigint", pairs_per_task=4)
    assert (
        result_df.rdd.getNumPartitions() == num_cells // 4
        and result_df.groupBy().sum().first()[0] == 4 * num_cells
    )
