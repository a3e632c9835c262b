"""DuckDB reference queries for the profile jobs that can be expressed in SQL."""

PROFILE_POSTS_PER_DAY = """
WITH posts AS (
    SELECT user_id, min(posted_seconds) AS seconds FROM wall_posts
    WHERE user_id IS NOT NULL AND posted_seconds BETWEEN 0 AND 253402300799 GROUP BY user_id, post_id
)
SELECT user_id, make_timestamp(seconds * 1000000)::DATE AS post_date, count(*) AS post_count FROM posts GROUP BY ALL
"""
