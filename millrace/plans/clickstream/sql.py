"""DuckDB reference queries for the clickstream jobs."""

GOOD_CLICKS = r"""
SELECT * FROM clickstream
WHERE click_count IS NOT NULL
  AND regexp_full_match(referrer, '[^ \t\n\r]+')
  AND regexp_full_match(page_title, '[^ \t\n\r]+')
  AND regexp_full_match(link_type, '[^ \t\n\r]+')
"""

CLICKSTREAM_PAIR_TOTALS = f"""
SELECT dump_month, referrer, page_title, sum(click_count)::BIGINT AS total_clicks
FROM ({GOOD_CLICKS}) GROUP BY ALL
"""

CLICKSTREAM_TOP_PAIRS = f"""
SELECT row_number() OVER (ORDER BY total_clicks DESC, referrer, page_title)::INTEGER AS place,
       referrer, page_title, total_clicks
FROM ({CLICKSTREAM_PAIR_TOTALS}) WHERE dump_month = '2023-11'
QUALIFY place <= 10000
"""

CLICKSTREAM_CARRY_OVER = f"""
SELECT referrer, page_title, total_clicks
FROM ({CLICKSTREAM_PAIR_TOTALS}) SEMI JOIN ({CLICKSTREAM_TOP_PAIRS}) USING (referrer, page_title)
WHERE dump_month = '2023-12'
"""
