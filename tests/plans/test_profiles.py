import json
from datetime import datetime

import pandas as pd
import pytest

from millrace.plans.profiles import age_model, assembly
from tests import crawler_dumps
from tests.support import (
    assert_same_rows,
    make_tar_gz,
    list_part_files,
    read_output_csv,
    read_output_lines,
)


def test_posts_match_stdlib_reference(spark, data_dir):
    expected = [
        (*source, sum(map(bool, posts)), "\n".join(filter(None, posts)))
        for *source, posts in crawler_dumps.iter_records(data_dir, "posts")
    ]
    assert_same_rows(assembly.post_bundle_unpack(spark, data_dir), expected)


def test_post_output_limits_records_per_file(spark, table_dir, tmp_path):
    content = make_tar_gz(
        {"a.json": json.dumps({user_id: ["x"] for user_id in range(1200)})}
    )
    input_dir = table_dir(
        "crawl_files",
        [
            {
                "file_path": "profiles/posts/1.tar.gz",
                "saved_at": datetime(2023, 1, 1),
                "file_bytes": content,
            }
        ],
    )
    assembly.post_bundle_unpack(spark, input_dir, str(tmp_path / "out"))
    line_counts = [
        len(read_output_lines(file)) for file in list_part_files(tmp_path / "out/posts")
    ]
    assert (sum(line_counts), max(line_counts)) == (1200, 500)


def test_profiles_match_stdlib_reference(spark, data_dir, tmp_path):
    ages, infos, extras, posts = (
        crawler_dumps.get_latest_records(data_dir, folder)
        for folder in ("age", "info", "extra", "posts")
    )
    expected = []
    for user_id in (
        user_id
        for user_id in ages.keys() & infos & extras.keys() & posts.keys()
        if any(posts[user_id])
    ):
        info, personal = infos[user_id], infos[user_id].get("personal") or {}
        expected.append(
            (
                user_id,
                info.get("first_name"),
                info.get("last_name"),
                ages[user_id] and float(ages[user_id]),
                info.get("bdate"),
                info.get("sex"),
            )
            + tuple(info.get(field, {}).get("title") for field in ("country", "city"))
            + (info.get("relation"), info.get("university"))
            + tuple(
                map(
                    personal.get,
                    (
                        "political",
                        "langs",
                        "religion",
                        "life_main",
                        "smoking",
                        "alcohol",
                    ),
                )
            )
            + (
                info.get("verified"),
                *(extras[user_id].get(field, "") for field in assembly.INTEREST_FIELDS),
                "\n".join(filter(None, posts[user_id])),
            )
        )
    assert_same_rows(
        assembly.profile_assembly(spark, data_dir, str(tmp_path)), expected
    )
    assert len(read_output_csv(tmp_path / "profiles")) == len(expected)


def test_unreadable_files_are_reported(spark, awkward_dir, tmp_path):
    assembly.profile_assembly(spark, awkward_dir, str(tmp_path))
    reported_paths = set(pd.read_parquet(tmp_path / "unreadable").file_path)
    assert {
        "profiles/age/cut.json",
        "profiles/info/latin.json",
        "profiles/posts/cut.tar.gz",
    } <= reported_paths
    assert "profiles/info/late.json" not in reported_paths


def test_only_requested_fields_are_extracted(spark, data_dir):
    fields = ("sex", "first_name", "absent")
    infos = crawler_dumps.get_latest_records(data_dir, "info")
    expected = [
        (user_id, key, str(value))
        for user_id in infos
        for key, value in infos[user_id].items()
        if key in fields
    ]
    assert_same_rows(assembly.profile_field_extract(spark, data_dir, fields), expected)


def test_top_terms_are_computed_per_age_band(spark, table_dir):
    posts = {
        "1": ["<b>School</b> 42"],
        "2": ["school"],
        "3": ["to"],
        "4": ["garden", "roses"],
        "5": ["ghost"],
    }
    contents = {
        "age/1.json": json.dumps(
            {"1": 18, "2": 12, "3": 9, "4": 71, "5": 111}
        ).encode(),
        "posts/1.tar.gz": make_tar_gz({"a.json": json.dumps(posts)}),
        **dict.fromkeys(
            ("info/1.json", "extra/1.json"),
            json.dumps({user_id: {} for user_id in posts}).encode(),
        ),
    }
    saved_at = datetime(2023, 1, 1)
    files = [
        {
            "file_path": f"profiles/{path}",
            "saved_at": saved_at,
            "file_bytes": contents[path],
        }
        for path in contents
    ]
    assert_same_rows(
        age_model.profile_band_top_terms(spark, table_dir("crawl_files", files)),
        [
            (0, 1, "school", 2 / 3),
            (4, 1, "garden", 0.5**0.5),
            (4, 2, "roses", 0.5**0.5),
        ],
    )


def test_age_model_beats_majority_baseline(spark, large_dir, tmp_path):
    scored = age_model.profile_age_band_model(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    ages = scored.user_id.map(crawler_dumps.get_latest_records(large_dir, "age"))
    assert (
        pd.cut(ages, age_model.AGE_BIN_EDGES, labels=False, include_lowest=True)
        == scored.age_band
    ).all()
    assert scored.accuracy.unique() == pytest.approx(
        [(scored.age_band == scored.predicted)[scored.held_out].mean()]
    )
    assert scored.accuracy[0] > scored.age_band.value_counts(normalize=True).max() + 0.1
    assert set(pd.read_parquet(tmp_path / "training_features").user_id) == set(
        scored.user_id[~scored.held_out]
    )
