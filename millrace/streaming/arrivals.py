"""Helpers for streaming files from an input folder and upserting the results into a plain Parquet table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.operators.ordering import latest_per_key
from millrace.sources.folders import Folder


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under `input_path` as a streaming DataFrame."""
    # By default Spark skips files modified over a week before the newest file, even if they have only just arrived.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_path)


def process_available_batches(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `process_batch` with each micro-batch's new or updated rows until all available files are processed.

    Offsets and aggregation state are checkpointed under `output_path`. On restart, an incomplete micro-batch is
    replayed with the same batch ID and rows.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_path}/progress"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def upsert(
    updates_df: DataFrame,
    table_path: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Append new row versions tagged with `batch_id`. The version with the highest batch ID is current for each key.

    Existing data is never modified, and replaying a micro-batch after a restart only appends identical rows.
    """
    output_df = (
        updates_df.hint("rebalance", *partition_by) if partition_by else updates_df
    )
    output_df.withColumn("batch", lit(batch_id).cast("bigint")).write.parquet(
        table_path, "append", list(partition_by) or None
    )


def read_row_versions(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read all row versions written by `upsert`, with their `batch` column. The result is empty for a new table."""
    Folder(spark, table_path).create()
    return spark.read.schema(f"{schema}, batch bigint").parquet(table_path)


def get_latest_records(versions_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest version for each key among rows from `read_row_versions`."""
    return latest_per_key(versions_df, key_cols, ["batch"]).drop("batch")
