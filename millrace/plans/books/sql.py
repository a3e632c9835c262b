"""DuckDB reference queries for the book order reports."""

ORDER_LINES = r"""
SELECT *, count(*) AS copies,
       CASE WHEN regexp_full_match(replace(discount_value, '%', ''), ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN replace(discount_value, '%', '')::DOUBLE END AS discount_percent,
       CASE WHEN TRY_CAST(date_insert AS TIMESTAMP)::VARCHAR = date_insert AND length(date_insert) = 19
            THEN date_insert::TIMESTAMP END AS ordered_at,
       epoch(ordered_at)::BIGINT AS unix_time
FROM book_orders GROUP BY ALL
"""

BOOK_ORDERS_CLEAN = f"""
SELECT order_id, user_id, item_id, lower(book_name) AS book_name, unit_price, quantity, discount_percent,
       discount, ordered_item_count, order_price, ordered_at, unix_time, copies
FROM ({ORDER_LINES})
"""

BOOK_ENTITY_SUMMARY = """
WITH lines AS (SELECT DISTINCT * FROM book_orders),
amounts AS (
    SELECT 'user_spend' AS measure_name, user_id AS entity, order_price AS amount FROM lines
    UNION ALL SELECT 'user_items', user_id, ordered_item_count FROM lines
    UNION ALL SELECT 'item_copies', item_id, quantity FROM lines
),
sums AS (
    SELECT measure_name, entity, coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total
    FROM amounts WHERE entity IS NOT NULL GROUP BY ALL
)
SELECT measure_name, count(*) AS entity_count, avg(total) AS mean_sum, stddev_samp(total) AS std_sum,
       min(total) AS min_sum, quantile_cont(total, 0.25) AS q1_sum, quantile_cont(total, 0.5) AS median_sum,
       quantile_cont(total, 0.75) AS q3_sum, max(total) AS max_sum
FROM sums GROUP BY ALL
"""

BEST_SELLING_BOOK_LINES = """
WITH lines AS (SELECT DISTINCT * FROM book_orders),
sold AS (SELECT item_id, coalesce(sum(quantity) FILTER (isfinite(quantity)), 0) AS copies_sold FROM lines GROUP BY ALL),
leaders AS (
    SELECT *, row_number() OVER (ORDER BY copies_sold DESC, item_id)::INTEGER AS place FROM sold QUALIFY place <= 5
)
SELECT place, item_id, copies_sold, order_id, user_id, book_name, unit_price, quantity
FROM lines JOIN leaders USING (item_id)
"""

BOOK_CALENDAR_TOTALS = f"""
SELECT grain, period_key, count(*) AS line_count, sum(coalesce(ordered_item_count, 0))::BIGINT AS item_total
FROM (
    SELECT ordered_item_count, unnest(['day', 'month']) AS grain,
           unnest([strftime(ordered_at, '%Y-%m-%d'), strftime(ordered_at, '%m')]) AS period_key
    FROM ({ORDER_LINES}) WHERE ordered_at IS NOT NULL
) GROUP BY ALL
"""

BOOK_ORDER_CORRELATIONS = f"""
WITH complete AS (
    SELECT [discount_percent, unit_price, quantity, discount, ordered_item_count, order_price] AS amounts
    FROM ({ORDER_LINES}) WHERE len(list_filter(amounts, lambda amount: isfinite(amount))) = 6
),
features AS (
    SELECT unnest(range(1, 7)) AS slot,
           unnest(['discount_percent', 'unit_price', 'quantity', 'discount',
                   'ordered_item_count', 'order_price']) AS name
)
SELECT a.name AS feature_a, b.name AS feature_b,
       nullif(corr(amounts[a.slot], amounts[b.slot]), 'NaN'::DOUBLE) AS correlation, count(amounts) AS row_count
FROM features a JOIN features b ON true LEFT JOIN complete ON true
GROUP BY ALL
"""
