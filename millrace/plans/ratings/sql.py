"""DuckDB reference queries for the rating jobs."""

RATINGS_JOIN_LOAD = """
WITH lines AS (SELECT *, string_split(line_text, '::') AS fields FROM rating_lines),
listed AS (
    SELECT file_name, fields[1] AS id, arg_min(fields, line_text) AS fields FROM lines
    WHERE (file_name, len(lines.fields)) IN (('users.dat', 5), ('movies.dat', 3)) GROUP BY file_name, lines.fields[1]
),
ratings AS (
    SELECT fields FROM lines
    WHERE file_name = 'ratings.dat' AND regexp_full_match(line_text, '[0-9]{1,18}::[0-9]{1,18}::[1-5]::[0-9]{1,18}')
)
SELECT r.fields[1]::BIGINT AS user_id, r.fields[2]::BIGINT AS movie_id, r.fields[3]::INTEGER AS stars,
       r.fields[4]::BIGINT AS rated_seconds, u.fields[2] AS gender,
       CASE WHEN regexp_full_match(u.fields[3], '[0-9]{1,9}') THEN u.fields[3]::INTEGER END AS age,
       CASE WHEN regexp_full_match(u.fields[4], '[0-9]{1,9}') THEN u.fields[4]::INTEGER END AS occupation,
       u.fields[5] AS zip, m.fields[2] AS title, m.fields[3] AS genres
FROM ratings r
JOIN listed u ON u.file_name = 'users.dat' AND u.id = r.fields[1]
JOIN listed m ON m.file_name = 'movies.dat' AND m.id = r.fields[2]
"""

RATER_BIAS = f"""
WITH ratings AS ({RATINGS_JOIN_LOAD}),
raters AS (
    SELECT user_id, count(*) AS rating_count, sum(stars)::DOUBLE / count(*) AS mean_stars,
           (SELECT sum(stars)::DOUBLE / count(*) FROM ratings) AS overall_mean
    FROM ratings GROUP BY user_id
)
SELECT *, CASE WHEN mean_stars >= overall_mean THEN 'generous' ELSE 'strict' END AS leaning,
       CASE WHEN mean_stars >= 4.9 THEN 'high' WHEN mean_stars < 1.5 THEN 'low' END AS extreme
FROM raters
"""

MOVIE_CONSENSUS = f"""
WITH movies AS (
    SELECT movie_id, title, count(*) AS rating_count, sum(stars)::DOUBLE / count(*) AS mean_stars
    FROM ({RATINGS_JOIN_LOAD}) GROUP BY ALL HAVING rating_count > 10
)
SELECT *, CASE WHEN mean_stars > 4.3 THEN 'loved' WHEN mean_stars < 2 THEN 'disliked' ELSE 'mixed' END AS verdict,
       row_number() OVER (ORDER BY mean_stars DESC, movie_id) AS place
FROM movies
"""

COLD_START_PICKS = f"""
SELECT row_number() OVER (ORDER BY md5('42:' || movie_id))::INTEGER AS place, movie_id, title
FROM (SELECT movie_id, title FROM ({MOVIE_CONSENSUS}) WHERE verdict = 'loved')
QUALIFY place <= 20
"""

RATING_ACTIVITY_SUMMARY = f"""
WITH ids AS (
    SELECT unnest(['user_id', 'movie_id']) AS counted_by, unnest([user_id, movie_id]) AS id FROM ({RATINGS_JOIN_LOAD})
),
counts AS (SELECT counted_by, id, count(*)::DOUBLE AS ratings FROM ids GROUP BY ALL)
SELECT counted_by, count(*) AS id_count, avg(ratings) AS mean, stddev_samp(ratings) AS std, min(ratings) AS min,
       quantile_cont(ratings, 0.25) AS q1, quantile_cont(ratings, 0.5) AS q2, quantile_cont(ratings, 0.75) AS q3,
       max(ratings) AS max
FROM counts GROUP BY ALL
"""

_ENTITIES = f"""
SELECT entity_kind, entity_id, min(title) AS title, count(*) AS rating_count, sum(stars) / count(*) AS mean_stars
FROM (
    SELECT unnest(['movie', 'user']) AS entity_kind, unnest([movie_id, user_id]) AS entity_id,
           unnest([title, NULL]) AS title, stars
    FROM ({RATINGS_JOIN_LOAD})
) GROUP BY entity_kind, entity_id
"""

RATING_COUNT_HISTOGRAMS = f"""
WITH entities AS ({_ENTITIES}),
bins AS (
    SELECT entity_kind, min(rating_count) - margin AS lo, max(rating_count) + margin AS hi, unnest(range(30)) AS bin_no
    FROM (FROM entities SELECT *, if(count(DISTINCT rating_count) OVER (PARTITION BY entity_kind) = 1, 0.5, 0) margin)
    GROUP BY entity_kind, margin
)
SELECT entity_kind, bin_no::INTEGER AS bin_no, lo + (hi - lo) * bin_no / 30 AS bin_low,
       lo + (hi - lo) * (bin_no + 1) / 30 AS bin_high,
       count(*) FILTER (least(floor(30 * (rating_count - lo) / (hi - lo)), 29) = bin_no) AS entity_count
FROM bins JOIN entities USING (entity_kind) GROUP BY entity_kind, bin_no, lo, hi
"""

RATING_LEADERBOARDS = f"""
WITH entities AS ({_ENTITIES}),
boards AS (
    SELECT if(entity_kind = 'movie', 'most_rated', 'busiest') AS board, rating_count AS measure, * FROM entities
    UNION ALL
    SELECT if(mean_stars > 4.3, 'loved', 'disliked'), mean_stars, * FROM entities
    WHERE entity_kind = 'movie' AND rating_count > 10 AND mean_stars NOT BETWEEN 2 AND 4.3
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY measure DESC, entity_id) AS place, entity_id, title,
       rating_count, mean_stars, count(*) OVER (PARTITION BY board) AS ranked_count
FROM boards QUALIFY if(board = 'disliked', ranked_count + 1 - place, place) <= 10
"""
