"""Exact top-k recommendation of unseen items from a factor model, without scoring every user-item pair.

A pair's `lift` is the user bias plus the item bias plus the dot product of their factors. Items are sorted by
descending bias and split into pages. The first page is scored for every user. Later pages are pruned once an
upper bound on their lift, from the biases and the product of the factor norms, is below the user's k-th best.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    sequence,
    sqrt,
    transform,
    when,
)

from millrace.execution import materialize
from millrace.functions.arrays import dot
from millrace.functions.columns import array_literal
from millrace.operators.blocks import compare_blocks
from millrace.operators.joins import join_lookup, split_by_bitmap_filter
from millrace.operators.matrices import top_k_per_row, pieces, to_matrix
from millrace.operators.ordering import with_row_numbers, top_per_group

PAGE_ITEMS = 2048


def recommend_unseen_items(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    count: int,
    page_items: int = PAGE_ITEMS,
) -> DataFrame:
    """Return each user's top `count` items as `user`, `item`, `lift` and `place`, breaking ties by smaller item ID.

    `users` and `items` have `id`, `bias` and `factors`. `seen` holds the `user` and `item` pairs to exclude.
    """
    ranked_items = with_row_numbers(items, [desc("bias"), "id"], "place")
    pages = ranked_items.withColumn("cell", expr(f"(place - 1) div {page_items}")).drop(
        "place"
    )
    seen_with_page = join_lookup(
        seen, pages.selectExpr("id AS item", "cell"), ["item"], pages.count()
    )

    def score_pages(
        users_df: DataFrame, page: Column, excluded: DataFrame
    ) -> DataFrame:
        seen_by_page = excluded.groupBy(col("user").alias("id"), "cell").agg(
            collect_set("item").alias("seen")
        )
        user_pages = materialize(
            users_df.withColumn("cell", page).join(seen_by_page, ["id", "cell"], "left")
        )
        top_items_fn = partial(_top_items_for_page, count=count)
        return compare_blocks(
            user_pages,
            pages,
            top_items_fn,
            "user bigint, item bigint, lift double",
            page_items,
        )

    candidates = score_pages(
        users, lit(0).cast("bigint"), seen_with_page.filter("cell = 0")
    )
    if page_ranges := _summarise_page_ranges(pages.filter("cell > 0")):
        candidates = materialize(candidates)
        kth_best_lift = when(F.count("*") == count, F.min("lift")).alias("last_pick")
        pending_users = users.join(
            candidates.groupBy(col("user").alias("id")).agg(kth_best_lift), "id", "left"
        )
        pending_users = materialize(
            pending_users.withColumn(
                "last_page", _last_candidate_page(page_ranges)
            ).dropna(subset="last_page")
        )
        if max_page := pending_users.agg(F.max("last_page")).first()[0]:
            # Seen items are collected per user and page, so filter to the users and pages that may be scored first.
            pending_seen, _ = split_by_bitmap_filter(
                seen_with_page, pending_users.select(col("id").alias("user")), "user"
            )
            excluded = pending_seen.filter(col("cell").between(1, max_page))
            candidates = candidates.union(
                score_pages(
                    pending_users, explode(sequence(lit(1), "last_page")), excluded
                )
            )
    return top_per_group(candidates, ["user"], [desc("lift"), "item"], count)


def _factor_norm() -> Column:
    return sqrt(dot("factors", "factors"))


def _summarise_page_ranges(pages: DataFrame) -> list[dict]:
    """Collect upper bounds per page range. Each range is 20% longer than the last, so there are at most a few hundred."""
    page_ranges = pages.groupBy(floor(log(1.2, "cell")).alias("run")).agg(
        F.max("cell").alias("page"),
        F.max("bias").alias("bias"),
        F.max(_factor_norm()).alias("length"),
    )
    return [row.asDict() for row in page_ranges.collect()]


def _last_candidate_page(page_ranges: list[dict]) -> Column:
    """Return the last page that could hold an item whose lift reaches the user's `last_pick`, or null if none can."""

    def page_if_candidate(page_range: Column) -> Column:
        upper_bound = (
            col("bias")
            + page_range["bias"]
            + _factor_norm() * page_range["length"]
            + 1e-9
        )
        return when(
            col("last_pick").isNull() | (upper_bound >= col("last_pick")),
            page_range["page"],
        )

    range_bounds = array_literal(
        page_ranges, "struct<page: bigint, bias: double, length: double>"
    )
    return array_max(transform(range_bounds, page_if_candidate))


def _top_items_for_page(users: pa.Table, items: pa.Table, count: int) -> pa.Table:
    items = items.sort_by("id")
    batch_results = (
        _top_items_for_user_batch(users[batch], items, count)
        for batch in pieces(len(users), len(items))
    )
    return pa.concat_tables(batch_results)


def _top_items_for_user_batch(users: pa.Table, items: pa.Table, count: int) -> pa.Table:
    item_ids = items["id"].to_numpy()
    seen = users["seen"].combine_chunks()
    lift = to_matrix(users["factors"]) @ to_matrix(items["factors"]).T
    lift += np.add.outer(users["bias"].to_numpy(), items["bias"].to_numpy())
    lift[
        seen.value_parent_indices().to_numpy(),
        np.searchsorted(item_ids, seen.flatten().to_numpy()),
    ] = -np.inf

    kth = max(len(items) - count, 0)
    rows, columns = np.nonzero(
        (lift >= np.partition(lift, kth)[:, [kth]]) & np.isfinite(lift)
    )
    top_k = top_k_per_row(rows, [-lift[rows, columns], columns], count)
    rows, columns = rows[top_k], columns[top_k]
    return pa.table(
        {
            "user": users["id"].to_numpy()[rows],
            "item": item_ids[columns],
            "lift": lift[rows, columns],
        }
    )
