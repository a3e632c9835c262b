"""DuckDB SQL equivalents of the game sales jobs."""


def number(column: str) -> str:
    """Return SQL that parses a string column as a double, or NULL if it is not a plain decimal number."""
    return rf"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN {column}::DOUBLE END"


def truncate_to_integer_sql(column: str) -> str:
    """Return SQL that parses a string column as a number and truncates it to an integer."""
    return f"TRY_CAST(trunc({number(column)}) AS INTEGER)"


SALES = f"""
SELECT game_name, platform, {truncate_to_integer_sql("year_of_release")} AS release_year, {number("eu_sales")} AS eu_sales
FROM game_sales
"""

PLATFORM_DIMENSION = """
SELECT platform, row_number() OVER (ORDER BY platform)::INTEGER AS platform_id
FROM (SELECT DISTINCT platform FROM game_sales WHERE platform IS NOT NULL)
"""

EU_SALES_MART = f"""
SELECT game_name, platform_id, release_year, eu_sales
FROM ({SALES}) JOIN ({PLATFORM_DIMENSION}) USING (platform)
WHERE release_year IS NOT NULL
"""

BEST_SELLER_PER_YEAR = f"""
SELECT * FROM ({SALES})
WHERE platform IS NOT NULL AND release_year IS NOT NULL AND eu_sales IS NOT NULL
QUALIFY eu_sales = max(eu_sales) OVER (PARTITION BY release_year)
"""
