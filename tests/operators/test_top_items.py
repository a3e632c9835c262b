from millrace.operators.top_items import recommend_unseen_items
from tests.support import assert_same_rows, work_done


def test_seen_items_are_shuffled_only_for_item_pages_the_user_scans(spark):
    # Only user 0 has non-zero factors, which put that user's top item on the last page.
    users = spark.range(2000).selectExpr(
        "id", "0D AS bias", "array(if(id = 0, 2D, 0D)) AS factors"
    )
    items = spark.range(1600).selectExpr(
        "id", "double(-id) AS bias", "array(double(id)) AS factors"
    )
    seen_items = spark.range(400_000).selectExpr(
        "id div 200 AS user", "id % 200 * 8 + 7 - id div 200 % 8 AS item"
    )
    with work_done(spark) as metrics:
        recommendations = recommend_unseen_items(
            users, items, seen_items, 1, page_items=8
        ).select("user", "item")
        assert_same_rows(
            recommendations,
            [(0, 1598), *((user, int(user % 8 == 7)) for user in range(1, 2000))],
        )
    assert 0 < metrics["shuffled"] < 2 * 400_000
