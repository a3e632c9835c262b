"""Read binary files as rows of `file_path`, `saved_at` and `file_bytes`."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, substr

from millrace.sources.tables import save_table

FILE_SCHEMA = "file_path string, saved_at timestamp_ntz, file_bytes binary"

logger = logging.getLogger(__name__)


def read_files(spark: SparkSession, folder: str, name_glob: str = "*") -> DataFrame:
    """Recursively read the files under `folder` that match `name_glob`, one row per file."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=name_glob, recursiveFileLookup=True
    )
    return reader.load(folder).select(
        col("path").alias("file_path"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("saved_at"),
        col("content").alias("file_bytes"),
    )


def is_in_folder(folder: str, suffix: str) -> Column:
    """Return a predicate matching `folder/*suffix`. The prefix filter is pushed down to the Parquet scan."""
    path = col("file_path")
    relative_path = substr(path, lit(len(folder) + 2))
    return (
        path.startswith(f"{folder}/")
        & path.endswith(suffix)
        & ~relative_path.contains("/")
    )


def report_unreadable(unreadable_df: DataFrame, path: str) -> None:
    """Save the list of skipped files as a table and log a warning if it is not empty."""
    skipped_count = save_table(unreadable_df, path).count()
    if skipped_count:
        logger.warning(
            "Skipped %d unreadable files; they are listed in %s", skipped_count, path
        )
