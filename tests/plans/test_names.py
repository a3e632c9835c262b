import pytest

from millrace.plans.names import jobs, sql
from millrace.session import session_setting
from tests.support import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    "name",
    [
        "top_name_trends",
        "name_period_leaders",
        "name_diversity",
        "name_letter_distribution",
    ],
)
def test_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, data_dir), data_dir, getattr(sql, name.upper())
    )


def test_name_diversity_half_of_births_threshold_is_inclusive(spark, table_dir):
    births_by_year = {"1900": [5, 3, 2], "1901": [1, 1, 1, 1, 1]}
    rows = [
        {"file_name": year, "first_name": f"n{n}", "births": births}
        for year in births_by_year
        for n, births in enumerate(births_by_year[year])
    ]
    assert_same_rows(
        jobs.name_diversity(spark, table_dir("birth_names", rows)),
        [(1900, 10, 3, 1), (1901, 5, 5, 3)],
    )


def test_year_is_parsed_from_file_name(spark, tmp_path):
    files = {
        "y1950.txt": "Ann,F,3\nBo,M,4\nCy,,1\n,F,9\n",
        "1950_2.txt": "Ann,F,2\r\n",
        "y1951.txt": "Bo,M,1",
        "y19510.txt": "Bo,M,1",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert_same_rows(
        jobs.total_name_files(spark, str(tmp_path)),
        [(1950, 5, 4, 10), (1951, None, 1, 1)],
    )


def test_namesake_births_are_labelled_before_during_and_after_lifetime(
    spark, table_dir, tmp_path
):
    records = [
        (1900, "Ada", "F", 1),
        (1910, "Ada", "F", 2),
        (1910, "Ada", None, 3),
        (1920, "Ada", "M", 4),
    ]
    records.append((1910, "ADA", "F", 9))
    rows = [
        {"file_name": f"{year}.txt", "first_name": name, "gender": g, "births": n}
        for year, name, g, n in records
    ]
    # These people are fictional.
    (tmp_path / "people.csv").write_text(
        "person,born,died\nAda One,1910,1910\nAda Two,1905,\nNobody,1900,\n"
    )
    namesakes_df = jobs.follow_namesakes(
        spark, table_dir("birth_names", rows), str(tmp_path / "people.csv")
    )
    ada_one_rows = [
        ("Ada One", 1900, 1, "before"),
        ("Ada One", 1910, 5, "during"),
        ("Ada One", 1920, 4, "after"),
    ]
    ada_two_rows = [
        ("Ada Two", 1900, 1, "before"),
        ("Ada Two", 1910, 5, "during"),
        ("Ada Two", 1920, 4, "during"),
    ]
    assert_same_rows(namesakes_df.drop("first_name"), ada_one_rows + ada_two_rows)


def test_splittable_file_is_aggregated_across_splits(spark, tmp_path):
    (tmp_path / "1950.txt").write_text("Ada,F,1\n" * 1000)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        assert_same_rows(
            jobs.total_name_files(spark, str(tmp_path), splittable=True),
            [(1950, 1000, None, 1000)],
        )
