"""Matrix factorisation with a global mean and user and item biases, fitted by alternating least squares.

MLlib's ALS has no bias terms and holds all of an id's ratings in one task. Here the bias is an extra coefficient, and a
hot id's normal equations are summed across blocks, so the solution is exact regardless of skew; see `rating_blocks`.
DataFrames have an integer `split` column: each split is a separate model, but all are fitted in the same passes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from millrace.execution import settle
from millrace.functions.arrays import dot
from millrace.functions.columns import array_literal, sum_of
from millrace.functions.sampling import SEED
from millrace.ml.rating_blocks import RidgePenalty, build_rating_blocks
from millrace.operators.joins import join_lookup
from millrace.operators.top_items import recommend_unseen_items

# Regularisation scales with an id's rating count plus this pseudo-count, which shrinks rarely rated ids to the mean.
PRIOR_RATINGS = 10.0


@dataclass(frozen=True)
class Recommender:
    """A fitted model: the mean rating per split, and `users` and `items` with their `id`, `bias` and `factors`."""

    means: Sequence[float | None]
    users: DataFrame
    items: DataFrame
    rank: int
    scale: tuple[float, float]

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `prediction` column to rows of `split`, `user` and `item`; unknown ids get zero bias and factors."""
        for side, factors_df in (("user", self.users), ("item", self.items)):
            lookup_df = factors_df.select(
                "split",
                col("id").alias(side),
                struct("bias", "factors").alias(f"_{side}"),
            )
            pairs = join_lookup(
                pairs, lookup_df, ["split", side], factors_df.count(), "left"
            )
        offset = sum_of(
            map(
                zeroifnull,
                ["_user.bias", "_item.bias", dot("_user.factors", "_item.factors")],
            )
        )
        return pairs.withColumn("prediction", self._rating(col("split"), offset)).drop(
            "_user", "_item"
        )

    def recommend(
        self, catalogue_df: DataFrame, rated_df: DataFrame, count: int
    ) -> DataFrame:
        """Return, for each `user` in `rated_df`, the top `count` catalogue items that they have not rated.

        The model must have a single split. Items without any ratings get zero bias and factors.
        """
        users_df = self.users.join(
            rated_df.select(col("user").alias("id")).distinct(), "id"
        ).drop("split")
        factors = coalesce("factors", array_repeat(lit(0.0), self.rank)).alias(
            "factors"
        )
        items_df = catalogue_df.select(col("item").alias("id")).join(
            self.items, "id", "left"
        )
        top_df = recommend_unseen_items(
            users_df,
            items_df.select("id", zeroifnull("bias").alias("bias"), factors),
            rated_df,
            count,
        )
        return top_df.select(
            "user",
            "place",
            "item",
            self._rating(lit(0), col("lift")).alias("prediction"),
        )

    def _rating(self, split: Column, offset: Column) -> Column:
        low, high = self.scale
        mean = coalesce(
            get(array_literal(self.means, "double"), split), lit((low + high) / 2)
        )
        return least(greatest(mean + offset, lit(low)), lit(high))


def fit_recommender(
    ratings_df: DataFrame,
    scale: tuple[float, float],
    passes: int,
    regularisation: float,
    rank: int = 10,
) -> Recommender:
    """Fit one model to rows of `user`, `item` and `rating`; predictions will be clipped to `scale`."""
    models = iter_recommender_models(
        ratings_df.withColumn("split", lit(0)), scale, [regularisation], rank
    )
    return next(islice(models, passes - 1, None))


def iter_recommender_models(
    ratings_df: DataFrame,
    scale: tuple[float, float],
    regularisations: Sequence[float],
    rank: int = 10,
) -> Iterator[Recommender]:
    """Yield the model after each ALS pass, indefinitely. Each split's regularisation applies to biases and factors."""
    pairs = settle(
        ratings_df.groupBy("split", "user", "item").agg(
            F.count("*").alias("weight"), avg("rating").alias("rating")
        )
    )
    stats = (
        pairs.groupBy("split")
        .agg(expr("sum(weight * rating) / sum(weight)"), F.count("*"))
        .collect()
    )
    mean_by_split = {split: mean for split, mean, _ in stats}
    max_split_rows = max((size for *_, size in stats), default=0)
    means = [mean_by_split.get(split) for split in range(len(regularisations))]
    centred_df = pairs.withColumn(
        "rating", col("rating") - get(array_literal(means, "double"), "split")
    )

    user_blocks, item_blocks, user_ids_df = build_rating_blocks(
        centred_df, len(regularisations), max_split_rows
    )
    init_factors = array(
        *(xxhash64(lit(SEED + dim), "id") / 2.0**64 for dim in range(rank))
    )
    users_df = user_ids_df.withColumns({"bias": lit(0.0), "factors": init_factors})
    ridge = RidgePenalty(regularisations, PRIOR_RATINGS)
    while True:
        items_df = item_blocks.solve(users_df, ridge)
        users_df = user_blocks.solve(items_df, ridge)
        yield Recommender(
            means, users_df.drop("needed_by"), items_df.drop("needed_by"), rank, scale
        )
