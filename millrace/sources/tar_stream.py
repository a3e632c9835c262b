"""A data source that streams gzipped tar archives of any size from storage as rows of bounded-size chunks.

Archives are read in parallel, with small ones packed into a single task. Gzip is not splittable, so each archive is
read by one task, but memory usage is independent of the archive's size and the number or size of its members.
"""

import gzip
import hashlib
import re
import tarfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import IO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.folders import Folder

ARCHIVE_SUFFIXES = (".tar.gz", ".tgz")
CHUNK_BYTES = 256 << 10
BATCH_BYTES = 4 << 20
TASK_BYTES = 64 << 20
_READ_BUFFER_BYTES = 64 << 10

CHUNK_SCHEMA = (
    "archive_path string, member_no bigint, member_name string, chunk_no bigint, content binary, "
    "byte_count bigint, sha256 string, damage string"
)

# Errors raised by corrupt archives. Storage failures are excluded so that they propagate and Spark retries the task.
_CORRUPT_ARCHIVE_ERRORS = (
    EOFError,
    ValueError,
    gzip.BadGzipFile,
    tarfile.TarError,
    zlib.error,
)


def read_tar_chunks(
    spark: SparkSession, folder: str, suffixes: Sequence[str] = ARCHIVE_SUFFIXES
) -> DataFrame:
    """Read the regular files in all archives under `folder` as `CHUNK_SCHEMA` rows.

    `archive_path` is relative to `folder`. Members are numbered from 1 in archive order, regardless of name, and chunks
    from 0. An empty member has one empty chunk. A member's last chunk includes its `byte_count` and `sha256`.
    Directories and links are skipped, and nested archives are not extracted. A corrupt or truncated archive produces a
    single row with only `archive_path` and the error message in `damage`.
    """
    spark.dataSource.register(TarChunksDataSource)
    options = {
        "suffixes": ",".join(suffixes),
        "least_tasks": spark.sparkContext.defaultParallelism,
    }
    return (
        spark.read.format(TarChunksDataSource.name())
        .options(**options)
        .load(Folder(spark, folder).uri())
    )


def iter_archive_chunks(open_archive: Callable[[], IO[bytes]]) -> Iterator[dict]:
    """Yield the chunks of one archive. A first pass validates it, retaining no data, before any row is emitted."""
    try:
        for _ in _iter_regular_files(open_archive):
            continue
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"damage": f"{type(error).__name__}: {error}"}
        return
    for member_no, (member, content) in enumerate(
        _iter_regular_files(open_archive), start=1
    ):
        member_fields = {
            "member_no": member_no,
            "member_name": member.name.encode(errors="replace").decode(),
        }
        digest = hashlib.sha256()
        last_chunk_no = max(member.size - 1, 0) // CHUNK_BYTES
        for chunk_no in range(last_chunk_no + 1):
            digest.update(chunk := content.read(CHUNK_BYTES))
            summary = (
                {"byte_count": member.size, "sha256": digest.hexdigest()}
                if chunk_no == last_chunk_no
                else {}
            )
            yield member_fields | summary | {"chunk_no": chunk_no, "content": chunk}


class TarChunksDataSource(DataSource):
    """The Python data source used by `read_tar_chunks`."""

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "tar_chunks"

    def schema(self) -> str:
        """Return the fixed output schema."""
        return CHUNK_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        """Return a reader for the folder given by the `path` option."""
        return _TarReader(dict(self.options), to_arrow_schema(schema))


class _TarReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: pa.Schema) -> None:
        self._storage, self._root = FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", options["path"])
        )
        self._suffixes = tuple(options["suffixes"].split(","))
        self._least_tasks = int(options["least_tasks"])
        self._schema = schema

    def partitions(self) -> list[InputPartition]:
        """Bin-pack archives into partitions, largest first, so that the longest tasks start earliest."""
        file_infos = self._storage.get_file_info(
            FileSelector(self._root, recursive=True)
        )
        archives = sorted(
            (file.size, file.path)
            for file in file_infos
            if file.is_file and file.path.endswith(self._suffixes)
        )
        target_bytes = min(
            TASK_BYTES, sum(size for size, _ in archives) // self._least_tasks
        )
        partition_paths, partition_bytes = [[]], 0
        for size, path in reversed(archives):
            if partition_bytes > target_bytes:
                partition_paths.append([])
                partition_bytes = 0
            partition_paths[-1].append(path)
            partition_bytes += size
        return [InputPartition(paths) for paths in partition_paths]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for path in partition.value:
            archive_fields = {"archive_path": path.removeprefix(self._root).lstrip("/")}
            for row in iter_archive_chunks(
                partial(self._storage.open_input_stream, path, compression=None)
            ):
                buffered_rows.append(archive_fields | row)
                buffered_bytes += tarfile.BLOCKSIZE + len(row.get("content", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, self._schema)
                    buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, self._schema)


def _iter_regular_files(
    open_archive: Callable[[], IO[bytes]],
) -> Iterator[tuple[tarfile.TarInfo, IO[bytes]]]:
    """Yield each regular file with its content stream, then read to EOF to verify the gzip checksum."""

    class StrictTarInfo(tarfile.TarInfo):
        """Raises on a corrupt header, which `tarfile` would treat as EOF, silently dropping the remaining members."""

        @classmethod
        def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
            try:
                return super().fromtarfile(archive)
            except (tarfile.InvalidHeaderError, tarfile.TruncatedHeaderError) as error:
                raise tarfile.ReadError(error) from error

    with open_archive() as compressed, gzip.open(compressed) as stream:
        with tarfile.open(
            None,
            "r|",
            stream,
            _READ_BUFFER_BYTES,
            tarinfo=StrictTarInfo,
            encoding="utf-8",
        ) as archive:
            while member := archive.next():
                archive.members.clear()
                if member.isfile():
                    yield member, archive.extractfile(member)
        while stream.read(CHUNK_BYTES):
            continue
