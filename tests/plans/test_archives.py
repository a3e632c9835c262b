import gzip
import io
import tarfile
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest

from millrace.plans.archives.jobs import (
    extract_archives,
    read_extracted_chunks,
    unreadable_archives,
)
from millrace.sources.tar_stream import CHUNK_BYTES, iter_archive_chunks
from tests.support import assert_same_rows, make_tar_gz

END_OF_ARCHIVE = bytes(1024)


def make_tar_header(name, size=0, kind=tarfile.REGTYPE):
    member = tarfile.TarInfo(name)
    member.size, member.type = size, kind
    return member.tobuf(encoding="utf-8")


def make_tar_entry(name, content):
    return make_tar_header(name, len(content)) + content + bytes(-len(content) % 512)


def test_extracts_members_reports_corrupt_archives_and_overwrites_on_rerun(
    spark, tmp_path
):
    random_bytes = np.random.default_rng(9).bytes(2 * CHUNK_BYTES)
    members = [
        ("a", b"1"),
        ("a", b""),
        ("../../é" * 30, random_bytes),
        ("/b", random_bytes + b"x"),
        ("c.tgz", make_tar_gz({"c": "2"})),
    ]
    non_file_entries = make_tar_header(
        "folder", kind=tarfile.DIRTYPE
    ) + make_tar_header("link", kind=tarfile.SYMTYPE)
    valid_archive = gzip.compress(
        non_file_entries
        + b"".join(make_tar_entry(*member) for member in members)
        + END_OF_ARCHIVE
    )
    # These archives are intentionally corrupt.
    corrupt_archives = {
        "cut.tgz": valid_archive[:-6],
        "altered.tgz": valid_archive[:9000] + bytes(50) + valid_archive[9050:],
        "short_member.tgz": gzip.compress(make_tar_entry("a", random_bytes)[:-600]),
        "bad_header.tgz": gzip.compress(
            make_tar_entry("a", b"1")
            + random_bytes[:512]
            + make_tar_entry("b", b"2")
            + END_OF_ARCHIVE
        ),
        "text.tar.gz": b"no archive",
        "nothing.tgz": b"",
    }
    (tmp_path / "in/deep er").mkdir(parents=True)
    input_files = corrupt_archives | {
        "deep er/_a.tar.gz": valid_archive,
        "empty.tgz": gzip.compress(END_OF_ARCHIVE),
        "b.zip": valid_archive,
    }
    for name, content in input_files.items():
        (tmp_path / "in" / name).write_bytes(content)

    output_dir = f"{tmp_path}/out"
    assert_same_rows(
        extract_archives(spark, f"{tmp_path}/in", output_dir),
        [
            (
                "deep er/_a.tar.gz",
                member_no,
                name,
                len(content),
                sha256(content).hexdigest(),
            )
            for member_no, (name, content) in enumerate(members, 1)
        ],
    )
    chunks = sorted(
        read_extracted_chunks(spark, output_dir)
        .select("member_no", "chunk_no", "content")
        .dropna()
        .collect()
    )
    for member_no, (_, content) in enumerate(members, 1):
        assert (
            b"".join(row.content for row in chunks if row.member_no == member_no)
            == content
        )
    assert sorted(
        row.archive_path for row in unreadable_archives(spark, output_dir).collect()
    ) == sorted(corrupt_archives)

    (tmp_path / "none").mkdir()
    assert (
        extract_archives(spark, f"{tmp_path}/none", output_dir).count()
        == read_extracted_chunks(spark, output_dir).count()
        == 0
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "none", "out"]


@pytest.mark.parametrize(("members", "megabytes"), [(1, 2100), (10_000, 0)])
def test_memory_is_bounded_regardless_of_member_size_or_count(members, megabytes):
    member = (
        gzip.compress(make_tar_header("x" * 99, megabytes << 20))
        + gzip.compress(bytes(1 << 20)) * megabytes
    )
    archive = member * members + gzip.compress(END_OF_ARCHIVE)
    tracemalloc.start()
    total = sum(
        1 + row["byte_count"]
        for row in iter_archive_chunks(lambda: io.BytesIO(archive))
        if "sha256" in row
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == members * (1 + (megabytes << 20)) and peak_bytes < 8 * CHUNK_BYTES
