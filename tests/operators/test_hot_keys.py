"""Skew tests: a key with a third of the rows must not go to a single task. Thresholds are lowered for the test data."""

import pytest
from pyspark.sql.functions import col

from millrace.ml.knn import compute_neighbour_votes
from millrace.operators import joins, ordering
from millrace.operators.top_items import recommend_unseen_items
from tests.support import assert_same_rows


@pytest.fixture
def split_keys(monkeypatch):
    """Record the hot keys that joins split off and process separately."""
    recorded_keys = set()

    def split_spy(df, by, hot_keys_df):
        recorded_keys.update((*by, *row[0]) for row in hot_keys_df.collect())
        return ordering.split_by_groups(df, by, hot_keys_df)

    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(joins, "split_by_groups", split_spy)
    return recorded_keys


def test_item_seen_by_all_users_is_split_as_hot_key(spark, split_keys):
    users = spark.range(60).selectExpr("id", "0D AS bias", "array(0D) AS factors")
    items = users.withColumn("bias", -col("id").cast("double"))
    seen_items = users.selectExpr(
        "id AS user", "explode(array(0, id, 59 - id)) AS item"
    )
    recommendations = recommend_unseen_items(users, items, seen_items, 1)
    assert_same_rows(
        recommendations.select("user", "item"),
        [(user, 2 if user in (1, 58) else 1) for user in range(60)],
    )
    assert split_keys == {("item", 0)}


def test_neighbour_shared_by_many_queries_is_split_as_hot_key(spark, split_keys):
    examples = spark.range(90).selectExpr(
        "id", "array(double(id)) AS vector", "int(id % 2) AS label"
    )
    queries = spark.range(90).selectExpr(
        "id + 100 AS id", "array(if(id % 3 = 0, -id, id) + 0.1D) AS vector"
    )
    votes = compute_neighbour_votes(queries, examples, [1]).select("id", "predicted")
    assert_same_rows(votes, [(i + 100, i % 2 if i % 3 else 0) for i in range(90)])
    assert split_keys == {("neighbour_id", 0)}
