"""Jobs that extract archives into a table of chunks.

Members are stored as rows rather than files. This prevents path traversal through member names, avoids
collisions between duplicate names, and avoids the small files problem in object storage.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from millrace.sources.folders import Folder
from millrace.sources.tar_stream import CHUNK_SCHEMA, read_tar_chunks

# Pointer file in the output folder that holds the subfolder name of the latest completed run.
_CURRENT_POINTER_FILE = "CURRENT"

logger = logging.getLogger(__name__)


def extract_archives(
    spark: SparkSession, archive_folder: str, output: str
) -> DataFrame:
    """Extract all gzipped tar archives under a folder and list each extracted file with its size and checksum.

    Unreadable archives are skipped and reported. A rerun replaces the previous output only once it completes, so an
    interrupted run leaves that output unchanged. The subfolders of previous runs are left for a retention job.
    """
    run_id = f"run-{uuid.uuid4().hex}"
    read_tar_chunks(spark, archive_folder).write.parquet(f"{output}/{run_id}")
    Folder(spark, output).write_note(_CURRENT_POINTER_FILE, run_id)
    chunks = read_extracted_chunks(spark, output)
    file_count, unreadable_count = chunks.agg(count("sha256"), count("damage")).first()
    logger.info("Extracted %d files into %s", file_count, output)
    if unreadable_count:
        logger.warning(
            "Skipped %d unreadable archives; the job unreadable_archives lists them.",
            unreadable_count,
        )
    return chunks.filter("sha256 IS NOT NULL").select(
        "archive_path", "member_no", "member_name", "byte_count", "sha256"
    )


def read_extracted_chunks(spark: SparkSession, output: str) -> DataFrame:
    """Read the chunks written by the latest completed run of `extract_archives`."""
    return spark.read.schema(CHUNK_SCHEMA).parquet(
        f"{output}/{spark.read.text(f'{output}/{_CURRENT_POINTER_FILE}').first().value}"
    )


def unreadable_archives(spark: SparkSession, output: str) -> DataFrame:
    """List the archives skipped by the latest completed run of `extract_archives`, with the error for each."""
    return (
        read_extracted_chunks(spark, output).select("archive_path", "damage").dropna()
    )
