"""Read and write web archives (WARC) as DataFrames with one row per record and chunk number.

Reads and writes are streamed, so only one chunk of a record is held in memory, regardless of record size. Each row
read includes the running SHA-256 of its payload. Executors open the files directly, on any file system that pyarrow
supports.
"""

import io
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substr,
    when,
)

from millrace.execution import settle
from millrace.llm.batches import arrow_schema, iterate_rows, rows_to_batches
from millrace.llm.warc_format import (
    GZIP_MAGIC,
    GzipMemberReader,
    HEADER_FIELDS,
    read_chunks,
    write_records,
)
from millrace.operators.joins import salted_join
from millrace.sources.folders import Folder

CHUNK_BYTES = 64 << 10
MIN_REVISIT_BYTES = 100

CHUNK_SCHEMA = (
    f"archive string, record_no bigint, {', '.join(f'{column} string' for column in HEADER_FIELDS)}, "
    "content_type string, payload_bytes bigint, chunk_no bigint, is_last boolean, data binary, "
    "running_digest string, problem string"
)


def pages_to_chunks(
    pages: DataFrame,
    date: str = "1970-01-01T00:00:00Z",
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each row of `page_id`, `url` and `html` into the chunks of one WARC record, captured at `date`.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the row with the smallest `page_id` becomes a response, and the others become revisit records that
    refer to it and store no payload. Null ids sort last, and rows that tie for the smallest id are all responses.
    Record ids are derived from the page id and the payload, so they are stable across reruns. A null URL becomes
    `about:blank`. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    eligible_df = captures.filter(length("payload") >= min_revisit_bytes)
    duplicates = eligible_df.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), count("*").alias("count")
    )
    duplicates = settle(duplicates.filter(col("count") > 1))
    joined_df = salted_join(
        captures, duplicates, ["digest"], ["page_id", "url"], "left", sizes=duplicates
    )

    is_revisit = col("first_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("first_id")
    )
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    records = joined_df.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(date).alias("date"),
        coalesce(nullif("url", lit("")), lit("about:blank")).alias("url"),
        when(is_revisit, _record_id("first_id")).alias("refers_to"),
        concat(lit("sha256:"), "digest").alias("declared_digest"),
        col("page_id").cast("string"),
        lit("text/html; charset=utf-8").alias("content_type"),
        length("payload").cast("bigint").alias("payload_bytes"),
        stored_payload.alias("stored"),
    )
    last_chunk_no = expr(f"greatest(length(stored) - 1, 0) div {chunk_bytes}")
    chunks = records.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
    data = substr(
        "stored", (col("chunk_no") * chunk_bytes + 1).cast("int"), lit(chunk_bytes)
    )
    return chunks.withColumns(
        {"is_last": col("chunk_no") == last_chunk_no, "data": data}
    ).drop("stored")


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload digest."""
    name_hash = md5(concat_ws(":", col(page_id_col).cast("string"), "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_archives(chunks: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Write one `.warc.gz` file per partition into a new folder, and return each `archive` with its `n_records`.

    A record's chunks must be contiguous and in order, as produced by `pages_to_chunks`. Each file is written to a
    temporary path and renamed when complete. The final name depends only on the partition id, so task retries are
    idempotent.
    """
    target = Folder(chunks.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{target} exists already.")
    target.create()
    write_partition = partial(_write_partition, folder=target.uri(), level=level)
    return settle(
        chunks.mapInArrow(write_partition, "archive string, n_records bigint")
    )


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    chunks = iterate_rows(batches)
    if first_chunk := next(chunks, None):
        file_system, root = _file_system(folder)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            record_count = write_records(chain([first_chunk], chunks), sink, level)
        file_system.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {"archive": [f"{folder}/{file_name}"], "n_records": [record_count]}
        )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under a folder into a DataFrame with `CHUNK_SCHEMA`.

    `archive` and `record_no` uniquely identify a record, even if record ids are duplicated. `running_digest` covers
    the payload up to and including the chunk. A digest mismatch sets `problem` on the record's last chunk. Other
    corruption, such as a header over 1 MiB, produces a row with `problem` set, and later records are still read.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = arrow_schema(CHUNK_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for file in iterate_rows(batches)
            for chunk in _read_file(file["file_path"], chunk_bytes)
        )
        return rows_to_batches(
            chunks, schema, lambda chunk: len(chunk.get("data", b""))
        )

    return (
        reader.load(folder)
        .select("_metadata.file_path")
        .mapInArrow(read_partition, CHUNK_SCHEMA)
    )


def _read_file(uri: str, chunk_bytes: int) -> Iterator[dict]:
    file_system, path = _file_system(uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), 1 << 20
    ) as stream:
        source = (
            io.BufferedReader(GzipMemberReader(stream))
            if stream.peek(3).startswith(GZIP_MAGIC)
            else stream
        )
        for chunk in read_chunks(source, chunk_bytes):
            yield chunk | {"archive": uri}


def list_captures(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the size and digest of the payload it contains or references.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the page id of the
    response that a revisit references), `url` and `problem`. Rows that report corruption are kept. If a revisit's
    response is missing from `chunks`, the columns taken from that response are null.
    """
    is_capture_or_error = (
        col("record_type").isin("response", "revisit") | col("problem").isNotNull()
    )
    payload = struct(
        "payload_bytes", col("running_digest").alias("payload_digest"), "page_id"
    )
    record_cols = "page_id", "record_id", "record_type", "refers_to", "url", "problem"
    records = settle(
        chunks.filter(col("is_last") & is_capture_or_error).select(
            *record_cols, payload.alias("payload")
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter(~is_revisit)
    originals = responses.groupBy(col("record_id").alias("refers_to")).agg(
        F.min("payload").alias("payload")
    )
    revisits = salted_join(
        records.filter(is_revisit).drop("payload"),
        originals,
        ["refers_to"],
        ["record_id"],
        "left",
    )
    return responses.unionByName(revisits).select(
        "page_id",
        "payload.payload_bytes",
        "payload.payload_digest",
        "record_type",
        when(is_revisit, col("payload.page_id")).alias("refers_to"),
        "url",
        "problem",
    )
