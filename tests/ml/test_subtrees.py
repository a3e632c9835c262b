import pytest

from millrace.ml import trees
from tests.support import assert_same_rows, work_done


@pytest.mark.parametrize("criterion", trees.CRITERIA)
def test_task_local_subtrees_match_levelwise_splits_with_fewer_jobs(
    spark, monkeypatch, criterion
):
    feature_exprs = (
        "pmod(hash(id), 5) - 2 AS a",
        "pmod(hash(id, 1), 4) / 3 AS b",
        "0 AS c",
        "1 + id % 2 AS d",
    )
    df = spark.range(150).selectExpr(*feature_exprs, "pmod(hash(id, 2), 3) AS label")
    monkeypatch.setattr(trees, "SUBTREE_SHARE", 0.999)

    def grow_and_count_jobs():
        with work_done(spark) as metrics:
            tree = trees.grow_tree(
                df, list("abcd"), "label", criterion, max_depth=4, classes=3
            )
        return tree.nodes, metrics["jobs"]

    subtree_nodes, subtree_jobs = grow_and_count_jobs()
    monkeypatch.setattr(trees, "SUBTREE_VALUES", 0)
    levelwise_nodes, levelwise_jobs = grow_and_count_jobs()
    assert_same_rows(subtree_nodes, levelwise_nodes.collect())
    assert subtree_jobs < 0.6 * levelwise_jobs
