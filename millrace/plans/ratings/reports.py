"""Rating statistics and rankings for users and movies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, when

from millrace.execution import run_concurrently, materialize
from millrace.functions.sampling import SEED, random_sort_key
from millrace.operators.joins import union_all, with_global_aggregates
from millrace.operators.ordering import with_row_numbers, paginate_ranking, top_rows
from millrace.operators.statistics import describe, histogram
from millrace.plans.ratings.files import RatingFiles

# Mean rating thresholds. Users at or above HIGH, or below LOW, are flagged as extreme. Movies above LOVED or
# below DISLIKED have a consensus, provided they have more than RATING_COUNT_THRESHOLD ratings.
HIGH, LOW = 4.9, 1.5
LOVED, DISLIKED = 4.3, 2.0
RATING_COUNT_THRESHOLD = 10


def rater_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify users as generous or strict relative to the global mean rating, and flag those with extreme means."""
    ratings = RatingFiles.of(spark, data_dir).ratings()
    user_totals = materialize(
        ratings.groupBy("user_id").agg(
            count("*").alias("rating_count"), F.sum("stars").alias("stars")
        )
    )
    mean = col("stars") / col("rating_count")
    return with_global_aggregates(
        user_totals, user_totals, overall_mean=F.sum("stars") / F.sum("rating_count")
    ).select(
        "user_id",
        "rating_count",
        mean.alias("mean_stars"),
        "overall_mean",
        when(mean >= col("overall_mean"), "generous")
        .otherwise("strict")
        .alias("leaning"),
        when(mean >= HIGH, "high").when(mean < LOW, "low").alias("extreme"),
    )


def movie_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies with enough ratings by mean rating, and label each as `loved`, `disliked` or `mixed`."""
    return with_row_numbers(
        _aggregate_movie_ratings(RatingFiles.of(spark, data_dir)),
        [desc("mean_stars"), "movie_id"],
        "place",
    )


def cold_start_picks(
    spark: SparkSession, data_dir: str, picks: int = 20, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of highly rated movies for a user with no ratings."""
    top_rated = _aggregate_movie_ratings(RatingFiles.of(spark, data_dir)).filter(
        col("verdict") == "loved"
    )
    return top_rows(
        top_rated.select("movie_id", "title"),
        [random_sort_key("movie_id", seed)],
        picks,
    )


def rating_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the rating counts per user and per movie, to show how sparse the ratings are."""
    entity_stats = _aggregate_by_entity(RatingFiles.of(spark, data_dir))
    return describe(entity_stats, ["counted_by"], "rating_count").withColumnRenamed(
        "count", "id_count"
    )


def rating_count_histograms(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute histograms of the rating counts per movie and per user, to show how skewed they are."""
    entity_stats = materialize(_aggregate_by_entity(RatingFiles.of(spark, data_dir)))

    def build_histogram(entity_kind: str) -> DataFrame:
        bin_counts = histogram(
            entity_stats.filter(col("counted_by") == f"{entity_kind}_id"),
            "rating_count",
            bins,
            "entity_count",
        )
        return bin_counts.select(lit(entity_kind).alias("entity_kind"), "*").drop(
            "density"
        )

    return build_histogram("movie").union(build_histogram("user"))


def rating_leaderboards(
    spark: SparkSession,
    data_dir: str,
    length: int = 10,
    offset: int = 0,
    from_end: Sequence[str] = ("disliked",),
) -> DataFrame:
    """Return one page of each leaderboard: `most_rated` movies, `busiest` users, and `loved` and `disliked` movies.

    A page skips `offset` rows and returns up to `length`. Leaderboards in `from_end` are paginated from the bottom.
    """
    files = RatingFiles.of(spark, data_dir)
    titles = files.titles().selectExpr(
        "'movie_id' AS counted_by", "movie_id AS entity_id", "title"
    )
    entity_stats = materialize(
        _aggregate_by_entity(files).join(titles, ["counted_by", "entity_id"], "left")
    )
    is_movie = col("counted_by") == "movie_id"
    is_eligible_movie = is_movie & (col("rating_count") > RATING_COUNT_THRESHOLD)
    leaderboards = {
        "most_rated": (is_movie, "rating_count"),
        "busiest": (~is_movie, "rating_count"),
        "loved": (is_eligible_movie & (col("mean_stars") > LOVED), "mean_stars"),
        "disliked": (is_eligible_movie & (col("mean_stars") < DISLIKED), "mean_stars"),
    }

    def get_page(leaderboard: str) -> DataFrame:
        condition, metric = leaderboards[leaderboard]
        order = [desc(metric), "entity_id"]
        reverse_order = [metric, desc("entity_id")]
        page = paginate_ranking(
            entity_stats.filter(condition),
            order,
            length,
            offset,
            leaderboard in from_end,
            reverse_order,
        )
        columns = (
            "place",
            "entity_id",
            "title",
            "rating_count",
            "mean_stars",
            "ranked_count",
        )
        return page.select(lit(leaderboard).alias("board"), *columns)

    return union_all(run_concurrently(spark, get_page, leaderboards))


def _aggregate_by_entity(files: RatingFiles) -> DataFrame:
    unpivoted = files.ratings().unpivot(
        "stars", ["user_id", "movie_id"], "counted_by", "entity_id"
    )
    aggregates = count("*").alias("rating_count"), avg("stars").alias("mean_stars")
    return unpivoted.groupBy("counted_by", "entity_id").agg(*aggregates)


def _aggregate_movie_ratings(files: RatingFiles) -> DataFrame:
    mean = col("mean_stars")
    consensus_label = (
        when(mean > LOVED, "loved").when(mean < DISLIKED, "disliked").otherwise("mixed")
    )
    return (
        files.ratings()
        .groupBy("movie_id")
        .agg(count("*").alias("rating_count"), avg("stars").alias("mean_stars"))
        .filter(col("rating_count") > RATING_COUNT_THRESHOLD)
        .join(files.titles(), "movie_id")
        .select(
            "movie_id", "title", "rating_count", mean, consensus_label.alias("verdict")
        )
    )
