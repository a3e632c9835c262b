import os

import pyarrow.orc
import pytest

from millrace.plans.games import jobs, sql
from millrace.plans.games.warehouse import RAW_COLUMNS, GameWarehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_part_files,
    physical_plan,
)


def make_raw_df(spark, *rows):
    records = [
        [
            dict(game_name=name, platform="P", year_of_release=year, eu_sales="1").get(
                c
            )
            for c in RAW_COLUMNS
        ]
        for name, year in rows
    ]
    return spark.createDataFrame(
        records, ", ".join(f"{name} string" for name in RAW_COLUMNS)
    )


@pytest.mark.parametrize(
    "name", ["platform_dimension", "eu_sales_mart", "best_seller_per_year"]
)
def test_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, data_dir), data_dir, getattr(sql, name.upper())
    )


def test_rerun_overwrites_all_layers_and_keeps_ties(spark, table_dir, tmp_path):
    def run_report(*rows):
        columns = ("game_name", "platform", "year_of_release", "eu_sales")
        input_dir = table_dir(
            "game_sales", [dict(zip(columns, row, strict=True)) for row in rows]
        )
        return jobs.best_seller_per_year(spark, input_dir, str(tmp_path / "warehouse"))

    assert_same_rows(run_report(("old", "Z", "1990", "9")), [("old", "Z", 1990, 9.0)])
    assert_same_rows(
        run_report(
            ("a", "X", "2001", "2"),
            ("b", "Y", "2001.0", "2.0"),
            ("c", "X", "2001", "1"),
            (None, "X", "2002", "0"),
        ),
        [("a", "X", 2001, 2.0), ("b", "Y", 2001, 2.0), (None, "X", 2002, 0.0)],
    )


def test_csv_load_casts_columns_and_writes_partitioned_zlib_orc(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    header = ",".join(RAW_COLUMNS)
    (tmp_path / "csv/a.csv").write_text(
        f'{header}\n"A, ""B""",X,2004.0,"",,1,"0,25",,,,,,8.3,tbd,,\n'
    )
    (tmp_path / "csv/b.csv").write_text(f"{header}\nC,X ,N/A,,,, 2 ,,,,,,,,,\n")
    typed_df = jobs.load_game_sales(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    assert_same_rows(
        typed_df.select(
            "game_name", "platform", "genre", "eu_sales", "user_score", "release_year"
        ),
        [('A, "B"', "X", "", None, 8, 2004), ("C", "X ", None, 2.0, None, None)],
    )
    (part_file,) = list_part_files(tmp_path / "out/typed/sales/release_year=2004")
    assert pyarrow.orc.ORCFile(part_file).compression == "ZLIB"
    assert "PartitionFilters: [isnotnull(release_year" in physical_plan(
        typed_df.filter("release_year = 2004")
    )


def test_relative_paths_resolve_against_working_directory(spark, table_dir, tmp_path):
    input_dir = table_dir(
        "game_sales",
        [
            {
                "game_name": "a",
                "platform": "X",
                "year_of_release": "2001",
                "eu_sales": "1",
            }
        ],
    )
    report_df = jobs.best_seller_per_year(
        spark, os.path.relpath(input_dir), os.path.relpath(tmp_path / "my warehouse")
    )
    assert_same_rows(report_df, [("a", "X", 2001, 1.0)])
    assert list_part_files(tmp_path / "my warehouse/mart")


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.load_game_sales(spark, str(tmp_path / "mistyped"), str(tmp_path / "out"))


def test_dynamic_partition_overwrite_preserves_other_years(spark, tmp_path):
    warehouse = GameWarehouse(spark, str(tmp_path))
    warehouse.load_typed(make_raw_df(spark, ("a", "2001"), ("b", "2002"), ("c", None)))
    original_files = list_part_files(tmp_path / "typed/sales/release_year=2001")
    # A new namespace simulates a later Spark application where the files exist but the table is not in the catalog.
    for loader in (warehouse, GameWarehouse(spark, str(tmp_path), "later_games")):
        typed_df = loader.load_typed(
            make_raw_df(spark, ("new", "2002")), only_delivered_years=True
        )
        assert_same_rows(
            typed_df.select("game_name", "release_year"),
            [("a", 2001), ("new", 2002), ("c", None)],
        )
    assert list_part_files(tmp_path / "typed/sales/release_year=2001") == original_files
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


def test_append_is_idempotent_and_preserves_existing_files_and_ids(spark, tmp_path):
    warehouse = GameWarehouse(spark, str(tmp_path))
    warehouse.append_delivery(make_raw_df(spark, ("a", "1999"), ("a", "1999")), 1)
    original_files = set(list_part_files(tmp_path))
    second_batch_df = make_raw_df(spark, ("b", "2005")).union(
        make_raw_df(spark, ("c", None)).replace("P", "A", "platform")
    )
    # A new namespace simulates a later Spark application that starts with an empty catalog.
    reopened_warehouse = GameWarehouse(spark, str(tmp_path), "later_application")
    for _ in range(2):
        reopened_warehouse.append_delivery(second_batch_df, 2)
    expected = [(1, "P", 1, 1, 2, 2.0), (2, "P", 1, 1, 1, 1.0), (2, "A", 2, 2, 0, None)]
    assert_same_rows(reopened_warehouse.delivery_summary(), expected)
    assert original_files < set(list_part_files(tmp_path))
