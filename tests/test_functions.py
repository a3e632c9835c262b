import math

import pytest
from pyspark.sql.functions import array, col, lit, unix_seconds

from millrace.execution import create_local_dataframe
from millrace.functions import numbers, sampling, text, times

TEXT_CASES = {
    "plain_number": (
        numbers.plain_number,
        {" +1.50 ": 1.5, "0,25": None, "1e3": None, ".5": None, "1\n": None},
    ),
    "whole_number": (
        numbers.whole_number,
        {"8.3": 8, "-8.9": -8, "2147483648": None, "tbd": None},
    ),
    "parse_amount": (
        numbers.parse_amount,
        {"$1,234.50 ": 1234.5, "15%": 15.0, "n/a": None},
    ),
    "bracketed_integer": (
        numbers.bracketed_integer,
        {"7.4 (1 334\u00a0105)": 1_334_105, "7.4": None},
    ),
    "utc_time": (
        lambda column: unix_seconds(times.utc_time(column)),
        {
            "1970-01-02 00:00:01": 86_401,
            "0000-00-00 00:00:00": None,
            "2023-02-29 00:00:00": None,
        },
    ),
    "sentences": (text.sentences, {"A 3.5\nb!? ": ["a 3", "5 b"], "": []}),
    "clean_words": (
        text.clean_words,
        {"Don't  -- ЁЖ é1": ["dont", "ж", "1"], None: []},
    ),
    "word_tokens": (text.word_tokens, {"A_b é Жук-42": ["a_b", "жук", "42"]}),
    "markup_free_tokens": (
        text.markup_free_tokens,
        {"one<br>tw0o_ to <x": ["one", "two"]},
    ),
    "path_levels": (
        lambda column: array(*text.path_levels(column, 3)),
        {"a": ["a", "", ""], "a//c/d": ["a", "", "c"], None: [None] * 3},
    ),
    "link_handle": (
        lambda column: text.link_handle(column, ["example.com"]),
        {
            "https://www.m.a.example.com//b/?c": "b/",
            "http://a.exampleXcom/": None,
            "http://a.example.com:80/": None,
        },
    ),
}


@pytest.mark.parametrize(("function", "expected"), TEXT_CASES.values(), ids=TEXT_CASES)
def test_string_column_functions(spark, function, expected):
    input_df = create_local_dataframe(
        spark, [(value,) for value in expected], "value string"
    )
    assert dict(input_df.select("value", function("value")).collect()) == expected


def test_bucketize_upper_bound_is_inclusive(spark):
    ages_df = create_local_dataframe(
        spark, [(age,) for age in (-1, 0, 18, 18.5, 110, 111, math.nan)], "age double"
    )
    buckets = ages_df.select(numbers.bucketize("age", (0, 18, 30, 110))).collect()
    assert [row[0] for row in buckets] == [None, 0, 0, 1, 2, None, None]


def test_equal_size_tier_assigns_remainder_to_last_tier(spark):
    tier_counts_df = (
        spark.range(11).groupBy(numbers.equal_size_tier(col("id"), lit(11), 3)).count()
    )
    assert dict(tier_counts_df.collect()) == {0: 3, 1: 3, 2: 5}


def test_sampling_and_fold_assignment_are_independent(spark):
    sampled_df = spark.range(50_000).filter(sampling.is_sampled("id", share=0.2))
    fold_counts_df = sampled_df.groupBy(sampling.assign_fold("id", folds=5)).count()
    assert dict(fold_counts_df.collect()) == pytest.approx(
        dict.fromkeys(range(5), 2000), rel=0.1
    )
