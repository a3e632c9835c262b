"""Price statistics by category and brand, and feature encoding for listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from millrace.functions.columns import indicator
from millrace.functions.numbers import equal_size_tier, equal_width_bucket, is_finite
from millrace.functions.text import path_levels
from millrace.ml.features import fit_column_stats, with_label_encoding
from millrace.operators.joins import join_lookup, with_global_aggregates
from millrace.operators.ordering import with_row_numbers, top_per_group
from millrace.operators.statistics import kernel_density
from millrace.sources.tables import read_table

LEVELS = ("main", "second", "third")
CATEGORIES = tuple(f"{level}_category" for level in LEVELS)
TIERS = 50
TOP_BRANDS = 25


def is_priced() -> Column:
    """Return a predicate that matches listings with a finite, non-negative price."""
    return col("price").isNotNull() & (col("price") >= 0) & is_finite("price")


def with_categories(listings: DataFrame, missing: str | None) -> DataFrame:
    """Split the category path into its first three levels. A null path yields `missing` at every level."""
    levels = path_levels(coalesce("category_name", lit(missing)), len(CATEGORIES))
    return listings.withColumns(dict(zip(CATEGORIES, levels, strict=True)))


def rank_brands(priced: DataFrame) -> DataFrame:
    """Return each brand's price statistics, 1-based rank by maximum price (`place`) and equal-frequency `tier`."""
    brands = (
        priced.filter(col("brand_name").isNotNull())
        .groupBy("brand_name")
        .agg(
            F.min("price").alias("min_price"),
            avg("price").alias("mean_price"),
            F.max("price").alias("top_price"),
        )
    )
    ranked = with_row_numbers(
        brands, [desc("top_price"), "brand_name"], "place", total="brands"
    )
    return ranked.withColumn(
        "tier", equal_size_tier(col("place") - 1, col("brands"), TIERS)
    ).drop("brands")


def with_brand_ranks(listings: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add `top_brand` and `brand_tier`, fitted on the priced listings in `train_df`. Unseen brands get 0 and -1."""
    brands = rank_brands(train_df).select("brand_name", "place", "tier")
    return (
        join_lookup(listings, brands, ["brand_name"], brands.count(), "left")
        .withColumns(
            {
                "top_brand": indicator(col("place") <= TOP_BRANDS),
                "brand_tier": coalesce("tier", lit(-1)),
            }
        )
        .drop("place", "tier")
    )


def listing_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics and the most expensive listing for each three-level category."""
    priced = read_table(spark, data_dir, "listings").filter(is_priced())
    return (
        with_categories(priced, missing=None)
        .groupBy(*CATEGORIES)
        .agg(
            count("*").alias("listing_count"),
            F.min("price").alias("min_price"),
            avg("price").alias("mean_price"),
            F.max("price").alias("max_price"),
            min_by("listing_id", struct(-col("price"), "listing_id")).alias(
                "dearest_listing_id"
            ),
        )
    )


def listing_leaders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top brands and main categories by listing count, mean price and maximum price."""
    priced = with_categories(
        read_table(spark, data_dir, "listings").filter(is_priced()), missing=None
    )
    group_cols = ["group_kind", "group_name"]
    metrics = (
        priced.unpivot("price", ["brand_name", "main_category"], *group_cols)
        .dropna()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("listing_count"),
            avg("price").alias("mean_price"),
            F.max("price").alias("top_price"),
        )
        .unpivot(group_cols, None, "measure", "amount")
    )
    top_groups = top_per_group(
        metrics,
        ["group_kind", "measure"],
        [F.round("amount", 9).desc(), "group_name"],
        top,
    )
    return top_groups.select("group_kind", "measure", "place", "group_name", "amount")


def brand_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by maximum price and assign them to equal-frequency tiers and equal-width price buckets."""
    priced = read_table(spark, data_dir, "listings").filter(is_priced())
    brands = with_global_aggregates(
        rank_brands(priced), priced, low=F.min("price"), high=F.max("price")
    )
    bucket = equal_width_bucket("top_price", col("low"), col("high"), TIERS)
    return brands.withColumn("price_bucket", bucket).drop("low", "high")


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every listing using min-max scaling, label encoding and brand ranks fitted on the priced listings."""
    listings = with_categories(read_table(spark, data_dir, "listings"), missing="")
    priced = listings.filter(is_priced())
    condition_stats, shipping_stats = fit_column_stats(
        priced, ["item_condition_id", "shipping"]
    ).values()
    encoding_cols = {
        f"{level}_code": category
        for level, category in zip(LEVELS, CATEGORIES, strict=True)
    }
    return with_label_encoding(
        with_brand_ranks(listings, priced), priced, encoding_cols
    ).select(
        "listing_id",
        condition_stats.minmax().alias("condition_scaled"),
        shipping_stats.minmax().alias("shipping_scaled"),
        *encoding_cols,
        "top_brand",
        "brand_tier",
    )


def listing_price_density(
    spark: SparkSession, data_dir: str, points: int = 100
) -> DataFrame:
    """Compute kernel density estimates of price for all, branded and unbranded listings."""
    price_groups = array(
        lit("all"), when(col("brand_name").isNull(), "unbranded").otherwise("branded")
    )
    prices = (
        read_table(spark, data_dir, "listings")
        .filter(is_priced())
        .select(explode(price_groups).alias("price_group"), "price")
    )
    return kernel_density(prices, ["price_group"], "price", points).withColumnRenamed(
        "grid_value", "grid_price"
    )
