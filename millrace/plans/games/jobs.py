"""Jobs that build the game sales warehouse, one layer at a time or end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from millrace.plans.games.warehouse import (
    GameWarehouse,
    get_best_sellers,
    cast_sales_columns,
)
from millrace.sources.tables import read_table, table_path
from millrace.workspace import get_job_folder


def load_game_sales(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    namespace: str | None = None,
    only_delivered_years: bool = False,
    splittable: bool = False,
) -> DataFrame:
    """Load a delivery of CSV files into the year-partitioned typed table via an external table.

    Overwrites the whole table, or with `only_delivered_years` only the year partitions present in the delivery. Set
    `splittable` to read large files in parallel; this is only safe if no field contains a line break.
    """
    warehouse = GameWarehouse(spark, output, namespace)
    return warehouse.load_typed(
        warehouse.register_raw(csv_folder, splittable=splittable), only_delivered_years
    )


def append_game_sales(
    spark: SparkSession,
    csv_folder: str,
    delivery: int,
    output: str,
    namespace: str | None = None,
) -> DataFrame:
    """Append a numbered delivery of CSV files to the platform and sales tables, and summarise all deliveries."""
    warehouse = GameWarehouse(spark, output, namespace)
    warehouse.append_delivery(warehouse.register_raw(csv_folder), delivery)
    return warehouse.delivery_summary()


def load_with_corrections(
    warehouse: GameWarehouse, full_delivery: DataFrame, *corrections: DataFrame
) -> DataFrame:
    """Run a full load, then apply corrections that each overwrite only the year partitions they contain.

    Deliveries are numbered from 1. Returns each year's source delivery, row count and total European sales.
    """
    sales = warehouse.load_typed(full_delivery.withColumn("delivery", lit(1)))
    for delivery, correction in enumerate(corrections, start=2):
        sales = warehouse.load_typed(
            correction.withColumn("delivery", lit(delivery)), only_delivered_years=True
        )
    return sales.groupBy("release_year", "delivery").agg(
        count("*").alias("row_count"), F.sum("eu_sales").alias("eu_total")
    )


def platform_dimension(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Build the platform dimension table, assigning each distinct platform a surrogate key starting at 1."""
    warehouse = GameWarehouse(
        spark,
        output or get_job_folder(spark, "platform_dimension", data_dir),
        namespace,
    )
    return warehouse.build_platforms(read_table(spark, data_dir, "game_sales"))


def eu_sales_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Build the European sales mart, which references platforms by surrogate key."""
    warehouse = GameWarehouse(
        spark, output or get_job_folder(spark, "eu_sales_mart", data_dir), namespace
    )
    typed_df = cast_sales_columns(read_table(spark, data_dir, "game_sales"))
    return warehouse.fill_mart(typed_df, warehouse.build_platforms(typed_df))


def best_seller_per_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Build all warehouse layers, then report each year's best-selling games in Europe."""
    warehouse = GameWarehouse(
        spark,
        output or get_job_folder(spark, "best_seller_per_year", data_dir),
        namespace,
    )
    typed_df = warehouse.load_typed(
        warehouse.register_raw(table_path(data_dir, "game_sales"), "parquet")
    )
    platforms = warehouse.build_platforms(typed_df)
    return get_best_sellers(warehouse.fill_mart(typed_df, platforms), platforms)
