"""DataFrame helpers shared by the operators."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, max_by, struct, xxhash64

from millrace.functions.sampling import is_sampled
from millrace.workspace import get_job_folder


def unique_output_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for the job under the shared workspace folder."""
    return get_job_folder(spark, job_name, uuid.uuid4().hex)


def temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name, padded to be longer than every column name in `df` to avoid collisions."""
    return f"_{base_name}".ljust(max(map(len, df.columns)) + 1, "_")


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    Exploding a single-element array prevents Catalyst from inlining an expensive `struct_expr` at every reference.
    """
    temp_col = temp_column_name(df, "record")
    struct_df = df.withColumn(temp_col, explode(array(struct_expr)))
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def bounded_sample(df: DataFrame, key_cols: Sequence[str], size: int) -> DataFrame:
    """Sample about `size` rows, never more. Hashing `key_cols` makes it independent of partitioning and retries."""
    sampled_df = df.filter(
        is_sampled(*key_cols, share=min(1.0, size / max(df.count(), 1)))
    )
    return sampled_df.orderBy(xxhash64(*key_cols)).limit(size)


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and deduplicate the rest by `doc_id`, keeping the row with the greatest `text`.

    Duplicates are rare, so an initial check that reads only the ids skips the aggregation when there are none.
    """
    valid_df = docs_df.filter(col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return valid_df
    struct_df = valid_df.select("doc_id", "text", struct("*").alias("row"))
    max_row = max_by("row", struct("text", col("row").cast("string")))
    return struct_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
