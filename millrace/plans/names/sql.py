"""DuckDB SQL equivalents of the name reports."""

YEARLY_BIRTHS = """
SELECT TRY_CAST(regexp_extract(file_name, '[0-9]+') AS INTEGER) AS birth_year, first_name, gender, births
FROM birth_names
WHERE length(regexp_extract(file_name, '[0-9]+')) = 4 AND first_name <> '' AND births > 0
"""

TOP_NAME_TRENDS = f"""
WITH yearly AS ({YEARLY_BIRTHS}),
leaders AS (
    SELECT first_name, sum(births)::BIGINT AS all_time_births,
           row_number() OVER (ORDER BY sum(births) DESC, first_name)::INTEGER AS place
    FROM yearly GROUP BY first_name QUALIFY place <= 15
)
SELECT first_name, birth_year, place, sum(births)::BIGINT AS births, all_time_births
FROM yearly JOIN leaders USING (first_name) GROUP BY ALL
"""

NAME_PERIOD_LEADERS = f"""
WITH spanned AS (
    SELECT *, min(birth_year) OVER () AS lo, max(birth_year) OVER () AS hi FROM ({YEARLY_BIRTHS})
),
totals AS (
    SELECT lo, hi, greatest((hi - lo) // 10, 1) AS width, least((birth_year - lo) // width, 9) AS period_no,
           gender, first_name, sum(births)::BIGINT AS births
    FROM spanned WHERE gender IN ('F', 'M') GROUP BY ALL
)
SELECT period_no, gender, lo + period_no * width AS from_year,
       CASE WHEN period_no = 9 THEN hi ELSE from_year + width - 1 END AS to_year, first_name, births
FROM totals
QUALIFY row_number() OVER (PARTITION BY period_no, gender ORDER BY births DESC, first_name) = 1
"""

NAME_DIVERSITY = f"""
WITH totals AS (SELECT birth_year, first_name, sum(births) AS births FROM ({YEARLY_BIRTHS}) GROUP BY ALL),
running AS (
    SELECT birth_year, row_number() OVER leading_names AS names, sum(births) OVER leading_names AS covered,
           sum(births) OVER (PARTITION BY birth_year)::BIGINT AS all_births
    FROM totals WINDOW leading_names AS (PARTITION BY birth_year ORDER BY births DESC, first_name)
)
SELECT birth_year, all_births, count(*) AS name_count,
       min(names) FILTER (2 * covered >= all_births) AS names_for_half
FROM running GROUP BY ALL
"""

NAME_LETTER_DISTRIBUTION = f"""
SELECT birth_year, side, letter, sum(births)::BIGINT AS births
FROM (
    SELECT birth_year, births, unnest(['first', 'last']) AS side,
           unnest([left(lower(first_name), 1), right(lower(first_name), 1)]) AS letter
    FROM ({YEARLY_BIRTHS})
) GROUP BY ALL
"""
