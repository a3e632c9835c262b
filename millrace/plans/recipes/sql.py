"""DuckDB reference query for the saved feature recipes."""

from millrace.plans.listings.sql import LISTING_FEATURES, PRICED
from millrace.plans.passengers.sql import PASSENGER_FEATURES
from millrace.plans.stores.sql import DAYS


def _one_hot_sql(column: str, train_table: str) -> str:
    categories = f"(SELECT coalesce(list_sort(list_distinct(list({column}))), []) FROM {train_table})"
    return f"list_transform({categories}, lambda level: coalesce(level = {column}, false)::DOUBLE)"


def _min_max_scale_sql(column: str) -> str:
    min_value = f"(SELECT min({column}) FROM priced)"
    value_range = f"(SELECT max({column}) - min({column}) FROM priced)"
    return f"coalesce(({column} - {min_value}) / nullif({value_range}, 0), 0)"


_SCALED_CODES_SQL = ", ".join(
    map(_min_max_scale_sql, ("second_code", "third_code", "brand_tier"))
)
_IMPUTED_DAY_FEATURES_SQL = ", ".join(
    f"coalesce({name}, (SELECT avg({name}) FROM history), 0)"
    for name in ("store_id", "day_of_week", "is_open", "promo", "school_holiday")
)
_COMPETITION_FEATURES_SQL = ", ".join(
    f"if(isfinite({name}::DOUBLE), {name}, -1)"
    for name in (
        "competition_distance",
        "competition_since_year",
        "competition_since_month",
        "promo2",
    )
)

SAVED_FEATURE_RECIPES = f"""
WITH coded AS (
    SELECT f.*, split_part(coalesce(category_name, ''), '/', 1) AS main
    FROM ({LISTING_FEATURES}) f JOIN listings USING (listing_id)),
priced AS (SELECT * FROM coded WHERE listing_id IN (SELECT listing_id FROM ({PRICED}))),
days AS ({DAYS}),
history AS (SELECT * FROM days WHERE is_history)
SELECT 'passengers' AS recipe, passenger_id::VARCHAR AS row_key,
    [class_1, class_2, class_3, male, age, sibsp, parch, fare, relatives, parch_per_age] || port_flags::DOUBLE[]
        AS features
FROM ({PASSENGER_FEATURES}) WHERE scaler = 'standard'
UNION ALL
SELECT 'listings', listing_id::VARCHAR, [condition_scaled, shipping_scaled] || {_one_hot_sql("main", "priced")} || [{_SCALED_CODES_SQL}]
FROM coded
UNION ALL
SELECT 'store_days', store_id || ':' || sales_date,
    [{_IMPUTED_DAY_FEATURES_SQL}, {_COMPETITION_FEATURES_SQL}] || {_one_hot_sql("store_type", "history")} || {_one_hot_sql("assortment", "history")}
FROM days
"""
