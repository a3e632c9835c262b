"""Streaming extraction of tar.gz archives in batches of members, parallelized across archives."""

import gzip
import tarfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# A batch is emitted once its extracted members total this many bytes.
BATCH_BYTES = 4 << 20


def iter_member_batches(
    archive_bytes: pa.Buffer | bytes, suffix: str
) -> Iterator[dict[str | None, bytes | None]]:
    """Yield batches mapping member name to content. Duplicate names keep the last member, as when extracting to disk.

    A first pass collects only names and offsets, validating the archive before any member is emitted.
    """
    try:
        with gzip.open(pa.BufferReader(archive_bytes)) as stream, tarfile.open(
            fileobj=stream, mode="r|"
        ) as archive:
            matching_members = (
                member
                for member in archive
                if member.isfile() and member.name.endswith(suffix)
            )
            offsets = {
                member.name.encode(errors="replace").decode(): member.offset
                for member in matching_members
            }
            # Read through to the trailing gzip checksum to detect a truncated archive.
            while stream.read(BATCH_BYTES):
                continue
    except (OSError, EOFError, tarfile.TarError, zlib.error):
        yield {None: None}
        return

    names_by_offset = {offset: name for name, offset in offsets.items()}
    members = {}
    batch_bytes = 0
    with gzip.open(pa.BufferReader(archive_bytes)) as stream, tarfile.open(
        fileobj=stream, mode="r|"
    ) as archive:
        for member in archive:
            if member.offset in names_by_offset:
                members[names_by_offset.pop(member.offset)] = archive.extractfile(
                    member
                ).read()
                batch_bytes += member.size
                if batch_bytes >= BATCH_BYTES or not names_by_offset:
                    yield members
                    members, batch_bytes = {}, 0


def unpack_archives(archives_df: DataFrame, suffix: str) -> DataFrame:
    """Explode `file_bytes` into one row of `member_name` and `member_bytes` per member ending in `suffix`.

    A corrupt or truncated archive produces a single row with both columns null.
    """
    metadata_schema = archives_df.drop("file_bytes").schema
    schema = (
        StructType(list(metadata_schema))
        .add("member_name", "string")
        .add("member_bytes", "binary")
    )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("file_bytes")
            for row_index, archive_bytes in enumerate(batch["file_bytes"]):
                for members in iter_member_batches(archive_bytes.as_buffer(), suffix):
                    yield (
                        metadata.take([row_index] * len(members))
                        .append_column(
                            "member_name", pa.array(members.keys(), pa.string())
                        )
                        .append_column(
                            "member_bytes", pa.array(members.values(), pa.binary())
                        )
                    )

    return archives_df.mapInArrow(unpack_batches, schema)
