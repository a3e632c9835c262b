"""Order line cleaning, and sales reports on the deduplicated lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    desc,
    explode,
    inline,
    lit,
    lower,
    struct,
    substring,
    unix_seconds,
    zeroifnull,
)

from millrace.functions.numbers import finite_or_null, parse_amount
from millrace.functions.times import utc_date, utc_time
from millrace.operators.joins import broadcast_if_small
from millrace.operators.ordering import top_rows
from millrace.operators.statistics import correlation_matrix, describe
from millrace.sources.tables import read_table

AMOUNTS = (
    "discount_percent",
    "unit_price",
    "quantity",
    "discount",
    "ordered_item_count",
    "order_price",
)

# Maps each measure to its entity key column and the column summed per entity.
ENTITY_MEASURES = {
    "user_spend": ("user_id", "order_price"),
    "user_items": ("user_id", "ordered_item_count"),
    "item_copies": ("item_id", "quantity"),
}


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated order lines, with the raw row count as `copies` and the discount and timestamp parsed."""
    orders = read_table(spark, data_dir, "book_orders")
    ordered_at = utc_time("date_insert")
    parsed_cols = {
        "discount_percent": parse_amount("discount_value", "%"),
        "ordered_at": ordered_at,
        "unix_time": unix_seconds(ordered_at),
    }
    return (
        orders.groupBy(*orders.columns)
        .agg(count("*").alias("copies"))
        .withColumns(parsed_cols)
    )


def book_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines, parse the discount percentage and timestamp, and lowercase the title."""
    return read_order_lines(spark, data_dir).select(
        "order_id",
        "user_id",
        "item_id",
        lower("book_name").alias("book_name"),
        "unit_price",
        "quantity",
        "discount_percent",
        "discount",
        "ordered_item_count",
        "order_price",
        "ordered_at",
        "unix_time",
        "copies",
    )


def book_entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise spending per buyer, books per buyer and copies per title, with exact quartiles."""
    measure_structs = (
        struct(
            lit(name).alias("measure_name"),
            col(entity_col).alias("entity"),
            finite_or_null(amount_col).alias("amount"),
        )
        for name, (entity_col, amount_col) in ENTITY_MEASURES.items()
    )
    entity_totals = (
        read_order_lines(spark, data_dir)
        .select(inline(array(*measure_structs)))
        .filter(col("entity").isNotNull())
        .groupBy("measure_name", "entity")
        .agg(zeroifnull(F.sum("amount")).alias("amount"))
    )
    column_renames = {
        statistic: f"{statistic}_sum"
        for statistic in ("mean", "std", "min", "q1", "q3", "max")
    }
    return describe(entity_totals, ["measure_name"], "amount").withColumnsRenamed(
        column_renames | {"count": "entity_count", "q2": "median_sum"}
    )


def best_selling_book_lines(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return all order lines of the books that sold the most copies."""
    orders = read_table(spark, data_dir, "book_orders")
    item_sales = (
        orders.distinct()
        .groupBy("item_id")
        .agg(zeroifnull(F.sum(finite_or_null("quantity"))).alias("copies_sold"))
    )
    best_sellers = broadcast_if_small(
        top_rows(item_sales, [desc("copies_sold"), "item_id"], top), top
    )
    lines = orders.join(best_sellers, "item_id").distinct()
    return lines.select(
        "place",
        "item_id",
        "copies_sold",
        "order_id",
        "user_id",
        "book_name",
        "unit_price",
        "quantity",
    )


def book_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines and ordered books by day, and by month of the year across all years."""
    daily_totals = (
        read_order_lines(spark, data_dir)
        .groupBy(utc_date(col("ordered_at")).alias("day"))
        .agg(
            count("*").alias("lines"),
            F.sum(zeroifnull("ordered_item_count")).alias("items"),
        )
        .filter(col("day").isNotNull())
    )
    date_str = col("day").cast("string")
    period_keys = create_map(
        lit("day"), date_str, lit("month"), substring(date_str, 6, 2)
    )
    return (
        daily_totals.select(
            explode(period_keys).alias("grain", "period_key"), "lines", "items"
        )
        .groupBy("grain", "period_key")
        .agg(F.sum("lines").alias("line_count"), F.sum("items").alias("item_total"))
    )


def book_order_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric order line features."""
    return correlation_matrix(read_order_lines(spark, data_dir), AMOUNTS)
