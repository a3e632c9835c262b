"""Resolve checkpoint and output locations for jobs.

Everything is stored under the shared folder configured in `spark.checkpoint.dir`, so losing an executor
does not lose data.
"""

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

from millrace.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if none is set.

    The config is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="millrace-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def short_digest(text: str) -> str:
    """Return the first ten hex digits of the SHA-256 hash of `text`, for use in folder and database names."""
    return hashlib.sha256(text.encode()).hexdigest()[:10]


def get_job_folder(spark: SparkSession, job_name: str, source: str) -> str:
    """Return the default output folder for a job.

    The path is deterministic for a given application, job and source, so a rerun overwrites its previous
    output without affecting other applications.
    """
    return f"{ensure_shared_folder(spark)}/millrace/{spark.sparkContext.applicationId}/{job_name}-{short_digest(source)}"


def allocate_new_folder(
    spark: SparkSession, job_name: str, requested_path: str | None = None
) -> str:
    """Return `requested_path`, which must not exist yet, or a unique path under the shared folder if it is omitted."""
    if requested_path and Folder(spark, requested_path).exists():
        raise FileExistsError(
            f"{job_name} replaces nothing, and {requested_path} exists already."
        )
    return requested_path or get_job_folder(spark, job_name, uuid.uuid4().hex)
