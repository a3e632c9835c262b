"""Tests for data sources. All truncated and corrupt files used here are synthetic."""

import random
import struct
import time
from datetime import date

from millrace.execution import create_local_dataframe
from millrace.sources.archives import BATCH_BYTES, iter_member_batches, unpack_archives
from millrace.sources.catalog import create_database, create_table, overwrite_table
from millrace.sources.delimited import read_csv, write_csv
from millrace.sources.images import read_images
from millrace.sources.json_files import explode_keyed_records
from tests.support import assert_same_rows, make_tar_gz


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    texts = [None] * 20 + [
        "".join(rng.choices('a,"\\ \t\n\r#é😀', k=rng.randrange(5))) for _ in range(300)
    ]
    rows = [(None, None), *(tuple(rng.choices(texts, k=2)) for _ in range(2000))]
    write_csv(create_local_dataframe(spark, rows, "a string, b string"), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), "a string, b string"), rows)


def test_read_csv_supports_multichar_separators_null_markers_and_dates(spark, tmp_path):
    (tmp_path / "a.dat").write_text("1::NA::2023-05-01\n")
    df = read_csv(
        spark,
        str(tmp_path),
        "a int, b string, c date",
        sep="::",
        header=False,
        nullValue="NA",
    )
    assert_same_rows(df, [(1, None, date(2023, 5, 1))])


def test_json_truncated_at_any_byte_yields_null_record(spark):
    payload = '{"1": ["é", null], "2": [], "1": ["last"]}'.encode()
    files_df = create_local_dataframe(
        spark,
        [(end, payload[:end]) for end in range(len(payload) + 1)],
        "end int, content binary",
    )
    null_rows = [(end, None, None) for end in range(len(payload))]
    records_df = explode_keyed_records(files_df, "content", "id", "array<string>")
    assert_same_rows(
        records_df, [*null_rows, (len(payload), "1", ["last"]), (len(payload), "2", [])]
    )
    assert_same_rows(
        explode_keyed_records(
            files_df.filter(f"end < {len(payload)}"), "content", "id"
        ),
        null_rows,
    )


def test_archive_truncated_at_any_byte_yields_null_member(spark):
    archive = make_tar_gz({"a.json": "1", "notes.txt": "2", "deep/b.json": "3"})
    files_df = create_local_dataframe(
        spark,
        [(end, archive[:end]) for end in range(len(archive) + 1)],
        "end int, file_bytes binary",
    )
    null_rows = [(end, None, None) for end in range(len(archive))]
    assert_same_rows(
        unpack_archives(files_df, ".json"),
        [
            *null_rows,
            (len(archive), "a.json", b"1"),
            (len(archive), "deep/b.json", b"3"),
        ],
    )


def test_json_with_trailing_data_yields_null_record(spark):
    suffixes = [',{"2": 30}', '] junk {"4', "]", "}", ", null", ',"a": 1', " {}", "x"]
    payloads = [*('{"1": 20}' + suffix for suffix in suffixes), ' {"1": 20}\n', "{}"]
    records_df = explode_keyed_records(
        create_local_dataframe(
            spark, enumerate(payloads), "number int, content string"
        ),
        "content",
        "id",
    )
    assert_same_rows(
        records_df,
        [*((i, None, None) for i in range(len(suffixes))), (len(suffixes), "1", "20")],
    )


def test_duplicate_key_in_large_json_avoids_quadratic_runtime(spark):
    payload = "{" + "".join(f'"{i}": 1, ' for i in range(200_000)) + '"7": 2}'
    start_time = time.monotonic()
    records_df = explode_keyed_records(
        create_local_dataframe(spark, [(payload,)], "content string"),
        "content",
        "id",
        "int",
    )
    assert records_df.selectExpr("count(*)", "sum(record)").first() == (
        200_000,
        200_001,
    )
    assert time.monotonic() - start_time < 120


def test_archive_members_are_unpacked_in_batches():
    archive = make_tar_gz({f"{i}.json": bytes(BATCH_BYTES // 2) for i in range(9)})
    assert [len(batch) for batch in iter_member_batches(archive, ".json")] == [
        2,
        2,
        2,
        2,
        1,
    ]


def test_read_images_converts_to_greyscale_and_returns_no_pixels_for_corrupt_files(
    spark, tmp_path
):
    blue_green_red_white = bytes([255, 0, 0, 0, 255, 0, 0, 0, 255, 255, 255, 255])
    header = b"BM" + struct.pack("<IIIIiiHH24x", 66, 0, 54, 40, 4, 1, 1, 24)
    (tmp_path / "colours.bmp").write_bytes(header + blue_green_red_white)
    (tmp_path / "broken.png").write_bytes(b"not an image")
    expected = [("colours.bmp", 1, 4, [29, 150, 76, 255]), ("broken.png", -1, -1, [])]
    assert_same_rows(read_images(spark, str(tmp_path)), expected)


def test_catalog_identifiers_and_string_literals_are_quoted(spark, tmp_path):
    create_database(spark, "order", str(tmp_path / "it's"))
    create_table(spark, "order.table", "a int, b string", comment="it's \\ fine")
    table_df = overwrite_table(
        create_local_dataframe(spark, [("x", 1)], "b string, a int"), "order.table"
    )
    assert_same_rows(table_df, [(1, "x")])
    assert spark.catalog.getTable("`order`.`table`").description == "it's \\ fine"
