"""Daily post counts per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_from_unix_date, expr

from millrace.sources.tables import read_table

# The last second of the year 9999. Larger values are timestamps mistakenly recorded in milliseconds.
MAX_EPOCH_SECONDS = 253_402_300_799


def profile_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's posts per UTC day, deduplicating re-fetched posts by keeping the earliest timestamp."""
    raw_posts = read_table(spark, data_dir, "wall_posts")
    valid_posts = raw_posts.filter(
        col("user_id").isNotNull() & col("posted_seconds").between(0, MAX_EPOCH_SECONDS)
    )
    post_date = date_from_unix_date(expr("int(min(posted_seconds) div 86400)"))
    unique_posts = valid_posts.groupBy("user_id", "post_id").agg(
        post_date.alias("post_date")
    )
    return unique_posts.groupBy("user_id", "post_date").agg(
        count("*").alias("post_count")
    )
