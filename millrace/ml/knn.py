"""Binary k-nearest-neighbour classification by majority vote. One neighbour search is reused for every k."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    size,
    when,
)

from millrace.execution import (
    create_local_dataframe,
    materialize,
    only_last_checkpoint,
    settle,
)
from millrace.functions.columns import array_literal, indicator
from millrace.ml.tuning import Trial
from millrace.operators.joins import join_summary
from millrace.operators.neighbours import find_nearest_labels, nearest_neighbours

# Above this many neighbours across all queries, keep them in arrays instead of exploding to one row each.
NEIGHBOUR_ROWS = 1_000_000


class NeighbourSetting(NamedTuple):
    """k-NN hyperparameters: the feature columns used for distances and the number of neighbours."""

    features: tuple[str, ...]
    neighbours: int


def compute_neighbour_votes(
    queries: DataFrame, examples: DataFrame, counts: Sequence[int]
) -> DataFrame:
    """Return `search`, `id`, `k`, the `votes` for label 1 and the `predicted` label per query and k in `counts`.

    The inputs have the schemas that `nearest_neighbours` expects, plus a 0/1 `label` on `examples`. If there are
    fewer than k examples, all of them vote. Ties predict 0.
    """
    if examples.isEmpty():
        search_expr = "search" if "search" in queries.columns else "0 AS search"
        exploded_df = queries.withColumn("k", explode(array_literal(counts, "int")))
        return exploded_df.selectExpr(
            search_expr, "id", "k", "0 AS votes", "0 AS predicted"
        )
    if queries.count() * max(counts) > NEIGHBOUR_ROWS:
        return _count_votes_from_label_arrays(queries, examples, counts)
    labels = examples.select(col("id").alias("neighbour_id"), "label").distinct()
    window = Window.partitionBy("id", "search").orderBy("place")
    rank = col("place")
    is_last = col("next_place").isNull()
    # The last neighbour's row also covers every k that exceeds the number of available examples.
    k_values = when(
        is_last, F.filter(array_literal(counts, "int"), lambda k: k >= rank)
    ).otherwise(array(rank))
    return (
        join_summary(
            materialize(nearest_neighbours(queries, examples, max(counts))),
            labels,
            ["neighbour_id"],
        )
        .withColumns(
            {
                "votes": F.sum("label").over(window).cast("int"),
                "next_place": lead(rank).over(window),
            }
        )
        .filter(rank.isin(*counts) | is_last)
        .withColumn("predicted", indicator(2 * col("votes") > rank))
        .select("search", "id", explode(k_values).alias("k"), "votes", "predicted")
    )


def _count_votes_from_label_arrays(
    queries: DataFrame, examples: DataFrame, counts: Sequence[int]
) -> DataFrame:
    with only_last_checkpoint():
        labels_df = settle(find_nearest_labels(queries, examples, max(counts)))
    exploded_df = labels_df.withColumn(
        "k", explode(array_literal(sorted(set(counts)), "int"))
    )
    top_k = F.slice("labels", 1, col("k"))
    votes_df = exploded_df.withColumn(
        "votes", size(array_remove(top_k, lit(0).cast("tinyint")))
    )
    return votes_df.select(
        "search",
        "id",
        "k",
        "votes",
        indicator(2 * col("votes") > size(top_k)).alias("predicted"),
    )


def neighbour_accuracies(
    rows: DataFrame, key: str, label: str, trials: Sequence[Trial]
) -> list[float | None]:
    """Return the accuracy of each `NeighbourSetting` trial, using a single nearest-neighbour join.

    Trials with the same features and the same overall set of folds share one search, in which a row's candidate
    neighbours are all rows outside its own test folds.
    """

    def get_search_key(trial: Trial) -> tuple:
        return trial.setting.features, frozenset(trial.train + trial.test)

    search_ids = {
        search: search_id
        for search_id, search in enumerate(dict.fromkeys(map(get_search_key, trials)))
    }
    # Folds that a trial tests together share a `part`; it is null for folds that are never tested.
    parts = {
        (search_id, fold): None
        for (_, folds), search_id in search_ids.items()
        for fold in folds
    }
    parts |= {
        (search_ids[get_search_key(trial)], fold): min(trial.test)
        for trial in trials
        for fold in trial.test
    }
    folds_df = create_local_dataframe(
        rows.sparkSession,
        ((*pair, parts[pair]) for pair in parts),
        "search int, fold int, part int",
    )
    # Zero-pad the vectors to the same length across searches; this does not affect distances.
    zeros = [lit(0)] * max(len(features) for features, _ in search_ids)
    vectors = array(
        *(
            array(*cols, *zeros[len(cols) :]).cast("array<double>")
            for cols, _ in search_ids
        )
    )
    examples = rows.join(broadcast(folds_df), "fold").select(
        "search", key, "part", vectors[col("search")], label
    )
    examples = examples.toDF("search", "id", "fold", "vector", "label")

    # Deduplicate the queries: identical rows in the same fold have the same neighbours.
    grouped = examples.filter("fold IS NOT NULL").groupBy(
        "search", "fold", "vector", "label"
    )
    queries = materialize(
        grouped.agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    votes = compute_neighbour_votes(
        queries, examples, sorted({trial.setting.neighbours for trial in trials})
    )
    accuracy = expr("sum(if(predicted = label, copies, 0)) / sum(copies)")
    scores_df = (
        votes.join(queries, ["id", "search"])
        .groupBy("search", "fold", "k")
        .agg(accuracy)
    )
    scores = {
        (search_id, part, k): score for search_id, part, k, score in scores_df.collect()
    }
    return [
        scores.get(
            (
                search_ids[get_search_key(trial)],
                min(trial.test),
                trial.setting.neighbours,
            )
        )
        for trial in trials
    ]
