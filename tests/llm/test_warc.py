import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict
from random import Random

import pytest

from millrace.execution import create_local_dataframe
from millrace.llm import sql
from millrace.llm.queries import archived_pages
from millrace.llm.warc import (
    list_captures,
    pages_to_chunks,
    read_archives,
    write_archives,
)
from millrace.llm.warc_format import read_chunks, write_records
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows


def make_pages_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


def make_third_party_record(payload: bytes, digest_input: bytes) -> bytes:
    """Build a record as third-party crawlers write it: WARC 1.0, with a base32 SHA-1 digest of `digest_input`."""
    block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
    digest = base64.b32encode(hashlib.sha1(digest_input).digest())
    header = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Payload-Digest: sha1:%b\r\nContent-Type: application/http\r\n"
    return header % digest + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (
        len(block),
        block,
    )


def test_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        archived_pages(spark, medium_dir), medium_dir, sql.ARCHIVED_PAGES
    )


def test_deduplicates_payloads_of_at_least_100_bytes_as_revisits(
    spark, table_dir, tmp_path
):
    # The last payload is crafted to look like the start of another record.
    payloads = (
        ["é" * 50] * 600
        + ["x" * 99] * 2
        + [None, "", random_text(300_000, 1), "\r\n\r\nWARC/1.1\r\n"]
    )
    data_dir = table_dir(
        "pages", [{"page_id": 9 - i, "html": html} for i, html in enumerate(payloads)]
    )
    result_df = archived_pages(spark, data_dir, str(tmp_path / "an archive"))
    assert_matches_sql(result_df, data_dir, sql.ARCHIVED_PAGES)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "an archive").iterdir()
    )
    assert (
        archive_bytes.count(payloads[0].encode()) == 1
        and archive_bytes.count(b"WARC-Type: revisit\r\n") == 599
    )


def test_chunks_include_running_digest(spark, tmp_path):
    html = random_text(100, 2) + "😀"
    archive_dir = str(tmp_path / "archives")
    chunks_df = pages_to_chunks(
        make_pages_df(spark, [(1, "https://example.org/", html)]), chunk_bytes=70
    )
    assert (
        write_archives(chunks_df, archive_dir).first().n_records == 1
        and chunks_df.count() == 13
    )
    payload_prefix = b""
    for chunk in (
        read_archives(spark, archive_dir, chunk_bytes=129).orderBy("chunk_no").collect()
    ):
        payload_prefix += chunk.data
        assert (
            len(chunk.data) == 129
            and chunk.running_digest == hashlib.sha256(payload_prefix).hexdigest()
        )
        assert chunk.is_last == (payload_prefix == html.encode())
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, archive_dir)


def test_writes_one_record_per_edge_case_row(spark, tmp_path):
    # The URL is crafted to attempt header injection.
    html = "x" * 100
    injection_url = "http://a/\r\nWARC-Type: metadata"
    rows = [
        (1, None, html),
        (1, None, html),
        (None, "", html),
        (2, injection_url, None),
    ]
    pages_df = with_clashing_columns(
        make_pages_df(spark, rows), "digest", "payload", "count"
    )
    write_archives(pages_to_chunks(pages_df), f"{tmp_path}/odd")
    captures_df = list_captures(read_archives(spark, f"{tmp_path}/odd")).drop(
        "payload_digest", "problem"
    )
    duplicate_rows = [("1", 100, "response", None, "about:blank")] * 2
    escaped_row = ("2", 0, "response", None, "http://a/%0D%0AWARC-Type:%20metadata")
    assert_same_rows(
        captures_df,
        [*duplicate_rows, (None, 100, "revisit", "1", "about:blank"), escaped_row],
    )


def test_empty_input_returns_no_records(spark, table_dir):
    assert archived_pages(spark, table_dir("pages", [])).count() == 0


def test_reads_third_party_archives_and_reports_corruption(spark, tmp_path):
    # All but the first record are corrupted on purpose.
    valid_record = make_third_party_record(b"hello", b"hello")
    (tmp_path / "altered.warc").write_bytes(
        valid_record + make_third_party_record(b"jello", b"hello")
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(valid_record)[:-30])
    (tmp_path / "other.warc").write_bytes(b"no archive")
    captures_pdf = list_captures(read_archives(spark, str(tmp_path))).toPandas()
    assert captures_pdf[captures_pdf.problem.isna()].payload_digest.tolist() == [
        hashlib.sha256(b"hello").hexdigest()
    ]
    assert captures_pdf.problem.nunique() == 3


def test_reader_resumes_after_corrupt_records(spark, tmp_path):
    def make_record_with_cookie(cookie_size):
        http = b"HTTP/1.1 200 OK\r\nCookie: " + b"x" * cookie_size + b"\r\n\r\nbody"
        return (
            b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
            % (len(http), http)
        )

    valid = [
        gzip.compress(make_third_party_record(b"%d" % i, b"%d" % i)) for i in range(4)
    ]
    # These records are corrupted on purpose.
    corrupt = [
        valid[0][:20] + bytes(9) + valid[0][29:],
        b"??" + valid[0][2:],
        gzip.compress(make_record_with_cookie(1 << 20)),
        b"",
    ]
    members = [member for pair in zip(valid, corrupt, strict=True) for member in pair]
    (tmp_path / "mixed.warc.gz").write_bytes(
        b"".join(members) + gzip.compress(make_record_with_cookie(1_000_000))
    )
    chunks = read_archives(spark, str(tmp_path)).orderBy("record_no").collect()
    assert [row.data for row in chunks] == [
        b"0",
        None,
        b"1",
        None,
        b"2",
        None,
        b"3",
        b"body",
    ]
    assert [row.record_no for row in chunks if row.problem] == [1, 3, 5]
    assert chunks[5].problem == "the header is too long"


def test_job_matches_reference_on_random_pages(spark, table_dir):
    rng = Random(2)
    first_id_by_payload = {}
    expected = []
    shared_html = [None, "", "a" * 99, "é" * 50, "b" * 300_000]
    html_by_id = {i: rng.choice([*shared_html, f"{i:0100}"]) for i in range(90)}
    for page_id, html in html_by_id.items():
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    data_dir = table_dir(
        "pages",
        [
            {"page_id": page_id, "html": html}
            for page_id, html in reversed(html_by_id.items())
        ],
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert_same_rows(archived_pages(spark, data_dir).select(*columns), expected)


def test_streams_large_record_with_bounded_memory():
    data = b"0123456789abcdef" * 4096
    n_chunks = 1000
    sink = io.BytesIO()
    record = {
        "record_type": "response",
        "payload_bytes": n_chunks * len(data),
        "data": data,
    }
    tracemalloc.start()
    write_records(
        (
            defaultdict(str, record, chunk_no=n, is_last=n == n_chunks - 1)
            for n in range(n_chunks)
        ),
        sink,
        1,
    )
    sink.seek(0)
    bytes_read = sum(
        len(chunk["data"])
        for chunk in read_chunks(gzip.GzipFile(fileobj=sink), len(data))
    )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == record["payload_bytes"] and peak_memory < bytes_read / 20
