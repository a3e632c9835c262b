"""DuckDB SQL equivalents of the listing reports."""

PRICED = "SELECT * FROM listings WHERE price >= 0 AND isfinite(price)"

LISTING_CATEGORY_PRICES = f"""
SELECT string_split(category_name || '//', '/')[1] AS main_category,
       string_split(category_name || '//', '/')[2] AS second_category,
       string_split(category_name || '//', '/')[3] AS third_category,
       count(*) AS listing_count, min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price,
       first(listing_id ORDER BY price DESC, listing_id) AS dearest_listing_id
FROM ({PRICED}) GROUP BY ALL
"""

LISTING_LEADERS = f"""
WITH grouped AS (
    SELECT price, unnest(['brand_name', 'main_category']) AS group_kind,
           unnest([brand_name, string_split(category_name, '/')[1]]) AS group_name
    FROM ({PRICED})
),
measured AS (
    SELECT group_kind, group_name, unnest(['listing_count', 'mean_price', 'top_price']) AS measure,
           unnest([count(*), avg(price), max(price)]) AS amount
    FROM grouped WHERE group_name IS NOT NULL GROUP BY group_kind, group_name
)
SELECT group_kind, measure, row_number() OVER ranking::INTEGER AS place, group_name, amount
FROM measured WINDOW ranking AS (PARTITION BY group_kind, measure ORDER BY round(amount, 9) DESC, group_name)
QUALIFY place <= 10
"""

BRAND_PRICE_TIERS = f"""
WITH priced AS (SELECT *, min(price) OVER () AS lo, max(price) OVER () AS hi FROM ({PRICED})),
brands AS (
    SELECT brand_name, lo, hi, min(price) AS min_price, avg(price) AS mean_price, max(price) AS top_price
    FROM priced WHERE brand_name IS NOT NULL GROUP BY ALL
)
SELECT brand_name, min_price, mean_price, top_price,
       row_number() OVER (ORDER BY top_price DESC, brand_name) AS place,
       least((place - 1) // greatest(count(*) OVER () // 50, 1), 49)::INTEGER AS tier,
       CASE WHEN lo = hi THEN 0 ELSE floor(50 * (top_price - lo) / (hi - lo))::INTEGER END AS price_bucket
FROM brands
"""


def _scaled(column: str) -> str:
    mean, min_value, max_value = (
        f"(SELECT {agg_func}({column}) FROM fitted)"
        for agg_func in ("avg", "min", "max")
    )
    return f"coalesce((coalesce({column}, {mean}) - {min_value}) / nullif({max_value} - {min_value}, 0), 0)"


def _code(level: int) -> str:
    categories = (
        f"(SELECT coalesce(list_sort(list(DISTINCT levels[{level}])), []) FROM fitted)"
    )
    return f"coalesce(list_position({categories}, levels[{level}]) - 1, len({categories}))::INTEGER"


LISTING_FEATURES = f"""
WITH parted AS (SELECT *, string_split(coalesce(category_name, '') || '//', '/') AS levels FROM listings),
fitted AS (SELECT * FROM parted WHERE price >= 0 AND isfinite(price))
SELECT listing_id, {_scaled("item_condition_id")} AS condition_scaled, {_scaled("shipping")} AS shipping_scaled,
       {_code(1)} AS main_code, {_code(2)} AS second_code, {_code(3)} AS third_code,
       coalesce(place <= 25, false)::INTEGER AS top_brand, coalesce(tier, -1) AS brand_tier
FROM parted LEFT JOIN ({BRAND_PRICE_TIERS}) USING (brand_name)
"""

LISTING_PRICE_DENSITY = f"""
WITH prices AS (
    SELECT price, unnest(['all', CASE WHEN brand_name IS NULL THEN 'unbranded' ELSE 'branded' END]) AS price_group
    FROM ({PRICED})
),
curves AS (
    SELECT price_group, stddev_samp(price) * pow(count(*), -0.2) AS bandwidth,
           min(price) - 3 * bandwidth AS lo, max(price) + 3 * bandwidth AS hi, unnest(range(100)) AS point_no
    FROM prices GROUP BY price_group HAVING count(DISTINCT price) > 1
),
points AS (SELECT *, lo + point_no * ((hi - lo) / 99) AS grid_price FROM curves)
SELECT price_group, point_no::INTEGER AS point_no, grid_price,
       avg(exp(-pow((grid_price - price) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density, bandwidth
FROM points JOIN prices USING (price_group) GROUP BY ALL
"""
