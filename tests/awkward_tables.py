"""Small copies of the tables with nulls, non-finite numbers, duplicate rows and edge-case strings.

All edge-case values and corrupt files here are synthetic test data.
"""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_tar_gz

NON_NULLABLE_COLUMNS = {
    "birth_names": {"file_name"},
    "book_orders": {"order_id", "item_id"},
    "clickstream": {"dump_month"},
    "conversations": {"conv_id"},
    "crawl_files": {"file_path", "saved_at", "file_bytes"},
    "digit_scans": {"scan_id", "scan_kind", "height", "width"},
    "documents": {"doc_id"},
    "embeddings": {"vec_id"},
    "game_sales": set(),
    "listings": {"listing_id"},
    "pages": {"page_id"},
    "passengers": {"passenger_id", "pclass", "sex"},
    "questions": {"question_id"},
    "rating_lines": {"file_name", "line_text"},
    "store_days": {"store_id", "sales_date", "day_of_week"},
    "telemetry": {"oid", "opid", "tm"},
    "wall_posts": {"post_id", "fetched_at"},
}
TABLES_WITH_UNIQUE_ID = {
    "digit_scans",
    "documents",
    "embeddings",
    "listings",
    "pages",
    "passengers",
    "questions",
}

EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 0.0, -1.5]
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "null",
    "\\N",
    '"',
    '""',
    'a "b", c\\',
    "#1",
    "a\tb",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "É😀",
    "Ａ",
]
EDGE_CASES_BY_COLUMN = {
    "births": [0, -3],
    "category_name": ["/", "a//c/d"],
    "click_count": [2**40, 0, -7],
    "date_insert": [
        "2023-02-30 10:00:00",
        "2023-05-01 24:00:00",
        "2023-5-1 10:00:00",
        "2023-05-01 10:00:00\n",
    ],
    "digit": [-1, 10],
    "discount_value": [" 12.5% ", "-5%", "1e1%", "5 %", "NaN%"],
    "embedding": [[], [0.5], [0.0] * 64, [math.nan] * 64, [0.25] * 63 + [None]],
    "eu_sales": ["1e3", ".5", "5.", "+1.5", "NaN", "1\n"],
    "file_name": ["names_19500.txt", "v2_1950.txt", "1950 b/c.txt"],
    "html": ["a<b", "<p\n>Wor1d wor_lds</p> walking WALK walked &amp;"],
    "label": [-1, 10],
    "ntm": [-5, 1686100000000, 300_000_000_000_000],
    "pixels": [[], [256] * 784, [0] * 783 + [None], [0] * 784],
    "survived": [2],
    "tag_list": ["java java", "java  python", "Java", "c++"],
    "text": [
        "One! two two? three.\r\n four",
        "ЁЖ и Кот кот " * 40,
        " ".join(f"w{n % 90}" for n in range(400)),
    ],
    "url": [
        "http://m.example.com//a/?b",
        "https://www.m.a.example.net/%41#x",
        "http://a.example.com",
        "http://a.example.com/b\nc",
    ],
    "year_of_release": ["2147483648", "-0.9", " 2004.7 ", "٢٠٠٤"],
}

LATE_TIMESTAMP = datetime(2024, 1, 1)
EXTRA_ROWS = {
    "clickstream": [
        (None, None, None, None, "2023-11"),
        ("", "", "", None, "2023-12"),
        ("a", "b", "link", 1, "2024-01"),
    ],
    "crawl_files": [
        ("films/empty.html", LATE_TIMESTAMP, b""),
        ("profiles/age/cut.json", LATE_TIMESTAMP, b'{"1000": 1.0, "1001": 2'),
        (
            "profiles/age/late.json",
            LATE_TIMESTAMP,
            b'{"1002": 19, "1003": null, "1004": 200.5}',
        ),
        ("profiles/extra/list.json", LATE_TIMESTAMP, b'[{"1000": {"tv": "x"}}]'),
        ("profiles/extra/tail.json", LATE_TIMESTAMP, b'{"1000": {"tv": "x"}} and more'),
        ("profiles/info/empty.json", LATE_TIMESTAMP, b""),
        (
            "profiles/info/latin.json",
            LATE_TIMESTAMP,
            b'{"1000": {"first_name": "\xe9"}}',
        ),
        (
            "profiles/info/late.json",
            LATE_TIMESTAMP,
            b'{"1001": {"sex": 1}, "1001": {"personal": [], "verified": 1}, "1005": {}}',
        ),
        (
            "profiles/posts/cut.tar.gz",
            LATE_TIMESTAMP,
            make_tar_gz({"a.json": '{"1000": ["lost"]}'})[:-4],
        ),
        (
            "profiles/posts/late.tar.gz",
            LATE_TIMESTAMP,
            make_tar_gz(
                {
                    "b.json": '{"1002": ["b", null, ""], "1006": []}',
                    "a.json": '{"1002": ["a"]}',
                }
            ),
        ),
        (
            "profiles/posts/stray.tar.gz",
            LATE_TIMESTAMP,
            make_tar_gz(
                {
                    "a.json": "[1]",
                    "b.json": '{"1000": ["cut',
                    "c.json": '{"1000": "text"}',
                }
            ),
        ),
    ],
    "rating_lines": [
        ("users.dat", "1000::A::x::1234567890::007"),
        ("users.dat", "999999999999999998::F::1::2::3"),
        ("movies.dat", '77777::A: "B":::C'),
        ("ratings.dat", "999999999999999998::77777::5::1"),
        ("ratings.dat", "01000::77777::5::1"),
        ("ratings.dat", "1000::77777::5::1\n"),
        ("ratings.dat", "1000::77777::5::1234567890123456789"),
    ],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for table_name in NON_NULLABLE_COLUMNS:
        table, rng = pq.read_table(source_dir / f"{table_name}.parquet"), random.Random(
            table_name
        )
        rows = table.to_pylist()
        if table_name != "crawl_files":
            _inject_edge_cases(table_name, table.schema, rows, rng)
            rows += _make_duplicate_rows(table_name, table.schema, rows, rng)
        rows += [
            dict(zip(table.column_names, row, strict=True))
            for row in EXTRA_ROWS.get(table_name, [])
        ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )


def _inject_edge_cases(
    table_name: str, schema: pa.Schema, rows: list[dict], rng: random.Random
) -> None:
    for field in schema:
        values = list(EDGE_CASES_BY_COLUMN.get(field.name, []))
        if field.name not in NON_NULLABLE_COLUMNS[table_name]:
            values += [
                None,
                None,
                *{pa.float64(): EDGE_CASE_NUMBERS, pa.string(): EDGE_CASE_STRINGS}.get(
                    field.type, []
                ),
            ]
        for row, value in zip(rng.sample(rows, len(values)), values, strict=True):
            row[field.name] = value


def _make_duplicate_rows(
    table_name: str, schema: pa.Schema, rows: list[dict], rng: random.Random
) -> list[dict]:
    """Duplicate a few rows once and one row many times, assigning new ids where ids must be unique."""
    duplicates = [
        dict(row)
        for row in rng.sample(rows, len(rows) // 20)
        + [rng.choice(rows)] * (len(rows) // 5)
    ]
    if table_name in TABLES_WITH_UNIQUE_ID:
        for i, row in enumerate(duplicates):
            row[schema.names[0]] = 10**12 + i
    return duplicates
