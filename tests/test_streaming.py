import math
import os
from collections import Counter
from datetime import date

import pytest

from millrace.execution import create_local_dataframe
from millrace.sources.tables import read_table
from millrace.streaming import (
    accelerations,
    click_totals,
    latest_profiles,
    promotion_model,
)
from tests import crawler_dumps
from tests.support import assert_same_rows, list_part_files


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a stream's input and run it twice, simulating a crash just before the last batch is committed."""

    def run_with_replay(update_fn, df):
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        update_fn(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        last_commit = max(
            (tmp_path / "out/progress/commits").glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        return update_fn(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    return run_with_replay


def test_click_batch_does_not_read_table_or_rewrite_other_pairs(spark, tmp_path):
    def ingest(*pages):
        rows = [("a", page, "link", 1, "2023-12") for page in pages]
        create_local_dataframe(spark, rows, click_totals.CLICK_SCHEMA).coalesce(
            1
        ).write.mode("append").parquet(f"{tmp_path}/in")
        return click_totals.update_click_totals(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )

    ingest("b", "c")
    # Corrupt the existing table while the second batch is ingested, so any read of it fails.
    backups = {
        file: file.read_bytes()
        for file in list_part_files(tmp_path / "out/click_totals")
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    totals_df = ingest("b")
    for file, content in backups.items():
        file.write_bytes(content)
    assert_same_rows(
        totals_df.select("page_title", "total_clicks"), [("b", 2), ("c", 1)]
    )
    assert spark.read.parquet(f"{tmp_path}/out/click_totals").count() == 3


def test_late_ping_reads_only_adjacent_day_partitions(spark, tmp_path):
    def ingest(*days):
        rows = [
            (
                7,
                1,
                day * accelerations.MILLIS_PER_DAY,
                0,
                True,
                1.0,
                1.0,
                311.04 * day**2,
                *[None] * 3,
            )
            for day in days
        ]
        create_local_dataframe(spark, rows, accelerations.PING_SCHEMA).coalesce(
            1
        ).write.mode("append").parquet(f"{tmp_path}/in")
        return accelerations.update_accelerations(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )

    ingest(0, 10, 30, 40)
    # Corrupt the non-adjacent partitions while the late ping is ingested, so any read of them fails.
    backups = {
        file: file.read_bytes()
        for file in list_part_files(tmp_path / "out/accelerations/day=0")
    }
    backups |= {
        file: file.read_bytes()
        for file in list_part_files(tmp_path / "out/accelerations/day=40")
    }
    for file in backups:
        file.write_bytes(b"unreadable")
    ingest(20)
    for file, content in backups.items():
        file.write_bytes(content)
    assert len(backups) == 2
    assert_same_rows(
        ingest().select("accel"), [(None,), (0.01,), (0.03,), (0.05,), (0.07,)]
    )


def test_replayed_clicks_are_counted_once(spark, deliver):
    first_batch = [
        ("a", "b", "link", 1, "2023-12"),
        ("a", "b", "link", 1, "2023-12"),
        ("c", "d", "link", 5, "2023-11"),
    ]
    for rows in (
        first_batch,
        [("a", "b", "other", 2**40, "2023-11"), ("a", "b c", "link", 1, "2023-11")],
    ):
        totals_df = deliver(
            click_totals.update_click_totals,
            create_local_dataframe(spark, rows, click_totals.CLICK_SCHEMA),
        )
    assert_same_rows(
        totals_df, [("a", "b", 2**40 + 2, 3, "2023-12"), ("c", "d", 5, 1, "2023-11")]
    )


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    click_df = create_local_dataframe(
        spark, [("a", "b", "link", 1, "2023-12")], click_totals.CLICK_SCHEMA
    ).coalesce(1)
    for name, mtime in (("recent", 1_700_000_000), ("old", 1_600_000_000)):
        click_df.write.parquet(f"{tmp_path}/in/{name}")
        os.utime(*list_part_files(tmp_path / "in" / name), (mtime, mtime))
        totals_df = click_totals.update_click_totals(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", files_per_batch=1
        )
    assert_same_rows(totals_df, [("a", "b", 2, 2, "2023-12")])


def test_late_profile_files_do_not_overwrite_newer_records(spark, awkward_dir, deliver):
    files_df = read_table(spark, awkward_dir, "crawl_files")
    for year_filter in ("year(saved_at) > 2023", "year(saved_at) <= 2023"):
        profiles_df = deliver(
            latest_profiles.update_latest_profiles, files_df.filter(year_filter)
        )
    records = list(crawler_dumps.iter_records(awkward_dir, "info"))
    record_counts = Counter(user for _, _, user, _ in records)
    fields = ("first_name", "last_name", "sex", "followers_count")
    assert_same_rows(
        profiles_df,
        {
            user: (user, path, *map(profile.get, fields), record_counts[user])
            for path, _, user, profile in records
        }.values(),
    )


def test_late_and_resent_pings_update_subsequent_rows(spark, deliver):
    def ingest(*pings):
        rows = [
            (7, 1, second * 1000, received_at, True, 1.0, 1.0, speed, None, None, None)
            for second, received_at, speed in pings
        ]
        accelerations_df = deliver(
            accelerations.update_accelerations,
            create_local_dataframe(spark, rows, accelerations.PING_SCHEMA),
        )
        return accelerations_df.selectExpr("ntm div 1000", "spd", "accel")

    ingest((0, 1, 0.0), (10, 2, 36.0), (30, 3, 72.0), (40, 4, 72.0), (50, 4, 0.0))
    assert_same_rows(
        ingest((20, 5, 108.0), (20, 5, 3.0), (30, 0, 500.0), (40, 9, 36.0)),
        [
            (0, 0.0, None),
            (10, 36.0, 1.0),
            (20, 108.0, 2.0),
            (30, 72.0, -1.0),
            (40, 36.0, -1.0),
            (50, 0.0, -1.0),
        ],
    )


def test_promotion_model_takes_one_gradient_step_per_month_including_late_data(
    spark, deliver
):
    def ingest(*rows):
        return deliver(
            promotion_model.update_promotion_model,
            create_local_dataframe(spark, rows, promotion_model.DAY_SCHEMA),
        )

    january_row = (1, date(2023, 1, 5), 10_000.0, 2000, 1)
    ingest(january_row, january_row)
    p = 1 / (1 + math.exp(-1))
    assert_same_rows(
        ingest(
            january_row,
            (1, date(2023, 2, 5), 10_000.0, 1000, 0),
            (1, date(2023, 3, 5), 0.0, 0, 0),
        ),
        [
            (date(2023, 1, 1), 1, 0.25, 0.25, 0.5, math.log(2)),
            (
                date(2023, 2, 1),
                1,
                0.25 - p / 2,
                0.25 - p / 2,
                0.5 - p / 2,
                -math.log(1 - p),
            ),
        ],
    )
    # A row with the same features but no promotion cancels January's gradient, so February starts from zero weights.
    assert_same_rows(
        ingest((2, date(2023, 1, 6), 10_000.0, 2000, 0)),
        [
            (date(2023, 1, 1), 2, 0.0, 0.0, 0.0, math.log(2)),
            (date(2023, 2, 1), 1, -0.25, -0.25, -0.25, math.log(2)),
        ],
    )
