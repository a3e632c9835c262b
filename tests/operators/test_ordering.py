import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lag,
    percentile,
    row_number,
    spark_partition_id,
    stddev,
)

from millrace.execution import create_local_dataframe
from millrace.operators import joins, ordering
from millrace.operators.series import fill_gaps
from millrace.operators.statistics import describe, histogram
from millrace.session import session_setting
from tests.support import assert_same_rows, physical_plan


@pytest.fixture
def skewed(spark, monkeypatch):
    """Yield a DataFrame with one third null keys and one third identical rows, with skew thresholds lowered to match."""
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield spark.range(0, 900, 1, 9).selectExpr(
            "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 50 END AS key",
            "if(id % 3 = 0, 5, id * 7 % 101) AS value",
        )


def test_skew_aware_window_matches_native_window(skewed):
    window = Window.partitionBy("key").orderBy(desc("value"))
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    expected = skewed.select(
        "*",
        row_number().over(window),
        F.sum("value").over(cumulative),
        lag("value").over(window),
    )
    actual = ordering.with_window_columns(
        skewed,
        ["key"],
        [desc("value")],
        place="n",
        running={"sum": "value"},
        previous=["value"],
    )
    assert ordering.find_skewed_groups(skewed, ["key"]).count() == 2
    assert_same_rows(
        actual.select("key", "value", "n", "sum", "previous.value").toDF(*"abcde"),
        expected.collect(),
    )


def test_row_numbering_spreads_duplicates_across_partitions_without_window(skewed):
    numbered_df = ordering.with_row_numbers(skewed, ["value"], "place", total="total")
    expected = [
        (value, rank, 900)
        for rank, (value,) in enumerate(
            sorted(skewed.select("value").collect()), start=1
        )
    ]
    assert_same_rows(numbered_df.drop("key"), expected)
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 200
    )
    assert "Window" not in physical_plan(numbered_df)


@pytest.mark.parametrize("count", [3, 50])
def test_top_rows_are_ranked_even_when_limit_exceeds_row_count(spark, count):
    expected = [(rank, 20 - rank) for rank in range(1, min(count, 20) + 1)]
    assert_same_rows(
        ordering.top_rows(spark.range(0, 20, 1, 4), [desc("id")], count), expected
    )


def test_limits_are_applied_before_the_shuffle(skewed):
    assert "TakeOrderedAndProject" in physical_plan(
        ordering.top_rows(skewed, ["value"], 3)
    )
    assert "row_number(), 3, Partial" in physical_plan(
        ordering.top_per_group(skewed, ["key"], ["value"], 3)
    )


def test_top_per_group_splits_skewed_groups_when_limit_exceeds_pushdown_threshold(
    spark, skewed
):
    expected = ordering.top_per_group(skewed, ["key"], [desc("value")], 200)
    with session_setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", "100"):
        actual = ordering.top_per_group(skewed, ["key"], [desc("value")], 200)
    assert actual.dtypes == expected.dtypes
    assert (
        actual.filter("key IS NULL").select(spark_partition_id()).distinct().count() > 1
    )
    assert_same_rows(actual, expected.collect())


def test_max_per_group_keeps_hot_key_ties_spread_across_partitions(skewed):
    non_null_df = skewed.dropna()
    actual = joins.filter_max_per_group(non_null_df, ["key"], "value")
    expected = non_null_df.withColumn(
        "most", F.max("value").over(Window.partitionBy("key"))
    ).filter("value = most")
    assert "Union" in physical_plan(actual)
    assert actual.filter("key = -1").select(spark_partition_id()).distinct().count() > 1
    assert_same_rows(actual, expected.drop("most").collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_joins_hot_keys_separately(spark, skewed, how):
    lookup_df = spark.range(-1, 30).selectExpr("id AS key", "-id AS found")
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], 31, how)
    assert "Union" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how).collect())


def test_quartiles_of_skewed_groups_are_exact(skewed):
    value = col("value").cast("double")
    quantiles = (percentile(value, q) for q in (0.0, 0.25, 0.5, 0.75, 1.0))
    expected = (
        skewed.dropna()
        .groupBy("key")
        .agg(F.count("*"), avg(value), stddev(value), *quantiles)
    )
    assert_same_rows(describe(skewed, ["key"], "value"), expected.collect())


def test_histogram_of_constant_column_has_unit_range(spark):
    histogram_df = histogram(spark.range(3).selectExpr("4 AS value"), "value", 2, "n")
    assert_same_rows(histogram_df, [(0, 3.5, 4.0, 0, 0.0), (1, 4.0, 4.5, 3, 2.0)])


def test_fill_gaps_reuses_imputed_values_and_keeps_leading_nulls(spark):
    series = create_local_dataframe(
        spark,
        [(1, *point) for point in enumerate([None, 2.0, 4.0, None, None, 9.0, None])],
        "e int, t int, v double",
    )
    assert_same_rows(
        fill_gaps(series, "e", "t", ["v"], 2),
        [(1, 0, None), (1, 3, 3.0), (1, 4, 3.5), (1, 6, 6.25)],
    )


def test_pagination_offsets_from_start_or_end(spark):
    df = spark.range(100)
    assert_same_rows(
        ordering.paginate_ranking(df, [desc("id")], 2, offset=3),
        [(96, 4, 100), (95, 5, 100)],
    )
    assert_same_rows(
        ordering.paginate_ranking(df, ["id"], 5, offset=98, from_end=True),
        [(0, 1, 100), (1, 2, 100)],
    )


@pytest.mark.parametrize(
    ("offset", "from_end"), [(0, False), (3, True), (ordering.SMALL_GROUP_ROWS, True)]
)
def test_pagination_uses_full_sort_only_for_large_offsets(spark, offset, from_end):
    page = ordering.paginate_ranking(
        spark.range(150_000), [desc("id")], 2, offset, from_end, reverse=[F.abs("id")]
    )
    ranks = [150_000 - i if from_end else 1 + i for i in (offset, offset + 1)]
    assert_same_rows(page, [(150_000 - rank, rank, 150_000) for rank in ranks])
    assert ("TakeOrderedAndProject" in physical_plan(page)) == (offset < 10)


def test_salting_distributes_hot_key_and_preserves_join_result(spark):
    df = spark.range(9000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 500), 7) AS key"
    )
    lookup_df = spark.range(600).selectExpr("id div 2 AS key", "id AS value")
    salted_df, _ = joins.salt_keys(df, lookup_df, ["key"], ["id"])
    assert (
        salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0]
        < 1.5 * joins.ROWS_PER_SALT
    )
    joined_df = joins.salted_join(df, lookup_df, ["key"], ["id"], "left")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left").collect())
