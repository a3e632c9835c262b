"""Test helpers for reading tables and job outputs without Spark, and for comparing results."""

import io
import math
import tarfile
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.sources.folders import Folder
from millrace.workspace import ensure_shared_folder


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(df, as_tuples(expected))


def assert_same_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that `df` has the expected rows in any order, comparing floats within `tolerance`."""
    actual_rows = as_tuples(df.toArrow())
    expected_rows = list(map(tuple, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    if (
        "array" not in df.schema.simpleString()
        and Counter(actual_rows).items() == Counter(expected_rows).items()
    ):
        return
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key),
        sorted(expected_rows, key=_sort_key),
        strict=True,
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(_to_naive_utc(value))
        for value in row
        if not isinstance(value, float | list)
    ]
    float_values = [value + 0.0 for value in row if isinstance(value, float)]
    return exact_values, [
        f"{value:.{digits}g}" for digits in (6, 10) for value in float_values
    ]


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return _to_naive_utc(actual) == _to_naive_utc(expected)


def list_part_files(folder: Path) -> list[Path]:
    return sorted(folder.rglob("part-*"))


def read_output_lines(*paths: Path) -> list[str]:
    """Read lines from the given paths in order, expanding each directory to its part files."""
    files = [
        file
        for path in paths
        for file in (list_part_files(path) if path.is_dir() else [path])
    ]
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def read_output_csv(folder: Path, **options: object) -> pd.DataFrame:
    parts = [pd.read_csv(file, **options) for file in list_part_files(folder)]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect Spark metrics for a `with` block: job count (`jobs`), and bytes `shuffled` and `collected`."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    for stage in (
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if sc.statusTracker().getStageInfo(stage_id)
    ):
        metrics.update(shuffled=stage.shuffleWriteBytes(), collected=stage.resultSize())
    metrics["jobs"] = len(job_ids)


def list_checkpoints(spark: SparkSession) -> set[str]:
    """Return the RDD checkpoint directories currently on disk."""
    ensure_shared_folder(spark)
    return set(Folder(spark, spark.sparkContext.getCheckpointDir()).matches("rdd-*"))


def make_tar_gz(members: Mapping[str, str | bytes]) -> bytes:
    """Build an in-memory tar.gz archive from a mapping of file names to contents."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in members.items():
            data = content.encode() if isinstance(content, str) else content
            member = tarfile.TarInfo(name)
            member.size = len(data)
            archive.addfile(member, io.BytesIO(data))
    return buffer.getvalue()
