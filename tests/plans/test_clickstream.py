import gzip

import pytest

from millrace.plans.clickstream import dumps, pairs, sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_part_files,
    sql_to_pandas,
    read_output_lines,
)


def write_dump(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(text.encode()))


@pytest.mark.parametrize(
    "name",
    ["clickstream_pair_totals", "clickstream_top_pairs", "clickstream_carry_over"],
)
def test_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(pairs, name)(spark, data_dir), data_dir, getattr(sql, name.upper())
    )


def test_broadcast_and_shuffle_joins_write_identical_sorted_output(
    spark, awkward_dir, tmp_path
):
    for task in ("broadcast_join", "shuffle_join"):
        df = pairs.clickstream_carry_over(spark, awkward_dir, str(tmp_path), task)
        assert_matches_sql(df, awkward_dir, sql.CLICKSTREAM_CARRY_OVER)
        assert read_output_lines(tmp_path / "carry_over") == [
            f"{a} {b}\t{n}" for a, b, n in sorted(df.collect())
        ]
    top_pairs = sql_to_pandas(
        awkward_dir, f"{sql.CLICKSTREAM_TOP_PAIRS} ORDER BY place"
    )
    assert read_output_lines(tmp_path / "top_pairs") == [
        f"{a} {b}\t{n}" for _, a, b, n in top_pairs.to_numpy()
    ]


def test_totals_are_partitioned_by_month_and_sorted_within_files(
    spark, awkward_dir, tmp_path
):
    totals = pairs.clickstream_carry_over(
        spark, awkward_dir, str(tmp_path), "totals"
    ).collect()
    partition_dir = tmp_path / "pair_totals/dump_month=2023-12"
    assert sorted(read_output_lines(partition_dir)) == sorted(
        f"{a} {b}\t{n}" for month, a, b, n in totals if month == "2023-12"
    )
    assert all(
        read_output_lines(file) == sorted(read_output_lines(file))
        for file in list_part_files(partition_dir)
    )


def test_unknown_task_raises(spark, awkward_dir):
    with pytest.raises(ValueError, match="Unknown task"):
        pairs.clickstream_carry_over(spark, awkward_dir, task="sideways_join")


def test_approximate_summary_is_within_error_bounds(spark, data_dir):
    groups = sql_to_pandas(data_dir, sql.GOOD_CLICKS).groupby(
        ["dump_month", "link_type"]
    )
    summary = pairs.clickstream_summary_approx(spark, data_dir).collect()
    assert len(summary) == len(groups)
    for row in summary:
        group = groups.get_group((row.dump_month, row.link_type))
        assert (row.row_count, row.total_clicks) == (
            len(group),
            group.click_count.sum(),
        )
        distinct_counts = [
            len(group.drop_duplicates(key))
            for key in ("referrer", "page_title", list(pairs.PAIR))
        ]
        assert [row.referrers, row.page_titles, row.pairs] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
        for quantile, value in ((0.5, row.median_clicks), (0.99, row.p99_clicks)):
            assert (
                (group.click_count < value).mean() - 0.001
                <= quantile
                <= (group.click_count <= value).mean() + 0.001
            )


def test_table_load_preserves_raw_values_and_is_idempotent(spark, tmp_path):
    write_dump(tmp_path / "first/a.tsv.gz", '"Q"\tnull\t a\\ \t5000000000\n\t\t\t\n')
    write_dump(tmp_path / "first/empty.tsv.gz", "")
    write_dump(tmp_path / "second/a.tsv.gz", "#x\tNaN\tlink\t1\n#x\tNaN\tlink\t1\n")
    paths = [str(tmp_path / name) for name in ("first", "second", "out")]
    external_rows = [
        ("external", '"Q"', "null", " a\\ ", 5_000_000_000),
        ("external", None, None, None, None),
    ]
    # A new namespace simulates a later Spark application where the files exist but the tables are not in the catalog.
    for namespace in (None, None, "later_clicks"):
        df = dumps.load_click_tables(spark, *paths, namespace)
        assert_same_rows(df, external_rows + [("managed", "#x", "NaN", "link", 1)] * 2)
    assert [table.tableType for table in spark.catalog.listTables("later_clicks")] == [
        "EXTERNAL",
        "MANAGED",
    ]


def test_mixed_folder_routes_lines_by_field_count(spark, tmp_path):
    write_dump(tmp_path / "in/1.gz", "a\tb\tlink\t3\ne\tf\tlink\t9\na b\t99\n")
    write_dump(
        tmp_path / "in/2.gz",
        "a\tb\tother\t4\ne\tf\tlink\t9\na\tb\t\t5\nc d\t98\na b\t1\n",
    )
    assert_same_rows(
        dumps.join_mixed_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")),
        [("a", "b", 7)],
    )
