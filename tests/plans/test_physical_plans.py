"""Tests for the physical plans and partitioning of the reporting jobs."""

import re

import pytest

from millrace.plans.books import orders
from millrace.plans.clickstream import pairs
from millrace.plans.listings import prices
from millrace.plans.names import jobs as names
from millrace.plans.passengers import classifiers
from millrace.plans.ratings import files, reports
from millrace.plans.stores import history
from millrace.plans.telemetry import motion
from millrace.session import session_setting
from millrace.sources.tables import read_table
from tests.support import physical_plan


@pytest.mark.parametrize(
    "job",
    [
        orders.best_selling_book_lines,
        prices.listing_features,
        names.name_diversity,
        classifiers.passenger_best_splits,
        reports.rater_bias,
        history.store_lag_gap_fill,
        motion.vehicle_tracks,
    ],
)
def test_reports_avoid_python_udfs_and_nested_loop_joins(spark, awkward_dir, job):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        physical_plan(job(spark, awkward_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        plan = physical_plan(motion.vehicle_acceleration(spark, awkward_dir))
    assert (
        "EqualTo(is_valid,true), GreaterThan(lat,0.0)" in plan and "obuid" not in plan
    )
    assert plan.count("Exchange") == 1


def test_broadcast_join_filters_pairs_before_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(pairs, "materialize", lambda df: df)
    clicks_df = read_table(spark, awkward_dir, "clickstream")
    plan = physical_plan(
        pairs.carry_over(clicks_df, clicks_df.hint("broadcast"), str(tmp_path))
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_hot_movie_ratings_are_joined_separately_to_avoid_skew(spark, monkeypatch):
    monkeypatch.setattr("millrace.operators.joins.BROADCAST_ROWS", 100)
    monkeypatch.setattr("millrace.operators.ordering.SMALL_GROUP_ROWS", 100)
    line_expr = "concat_ws('::', id, if(id % 3 = 0, 0, id), 5, id) AS line_text"
    lines_df = spark.range(6000, numPartitions=8).selectExpr(
        "'ratings.dat' AS file_name", line_expr
    )
    for file_name, line_suffix in ("users.dat", "::F::1::1::1"), (
        "movies.dat",
        "::Title::Genre",
    ):
        lines_df = lines_df.union(
            spark.range(6000).selectExpr(
                f"'{file_name}'", f"concat(id, '{line_suffix}')"
            )
        )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        partition_sizes = (
            files.RatingFiles(lines_df)
            .joined()
            .selectExpr("spark_partition_id()")
            .toPandas()
            .value_counts()
        )
    assert partition_sizes.sum() == 6000 and partition_sizes.max() < 1000
