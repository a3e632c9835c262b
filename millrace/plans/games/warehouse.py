"""The four layers of the game sales warehouse: raw, typed, dimension and mart."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from millrace.execution import materialize
from millrace.functions.numbers import plain_number, whole_number
from millrace.operators.joins import build_dimension, filter_max_per_group, join_lookup
from millrace.sources.catalog import (
    append_rows,
    create_database,
    create_table,
    get_database_name,
    overwrite_partitions,
    overwrite_table,
    register_external_table,
)
from millrace.sources.delimited import QUOTED_CSV_OPTIONS

SALES_COLUMNS = ("na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales")
SCORE_COLUMNS = ("critic_score", "critic_count", "user_score", "user_count")
RAW_COLUMNS = (
    "game_name",
    "platform",
    "year_of_release",
    "genre",
    "publisher",
    *SALES_COLUMNS,
    *SCORE_COLUMNS,
    "developer",
    "rating",
)
MART_SCHEMA = "game_name string, platform_id int, release_year int, eu_sales double"

# Incrementally loaded tables, as (layer, table name) -> (schema, partition columns).
_INCREMENTAL_TABLES = {
    ("dimension", "known_platforms"): (
        "platform string, platform_id int, first_delivery int",
        (),
    ),
    ("dimension", "delivered_platforms"): ("delivery int, platform string", ()),
    ("mart", "delivered_eu_sales"): (f"{MART_SCHEMA}, delivery int", ("delivery",)),
}


def cast_sales_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the raw sales, score and year columns to numeric types. Invalid values become null; no rows are dropped."""
    casts = {name: plain_number(name) for name in SALES_COLUMNS} | {
        name: whole_number(name) for name in SCORE_COLUMNS
    }
    return raw_df.withColumns(
        {**casts, "release_year": whole_number("year_of_release")}
    ).drop("year_of_release")


def get_best_sellers(mart: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return each year's best-selling games in Europe, including ties."""
    best_sellers = filter_max_per_group(mart, ["release_year"], "eu_sales")
    return best_sellers.join(platforms, "platform_id").select(
        "game_name", "platform", "release_year", "eu_sales"
    )


@dataclass(frozen=True)
class GameWarehouse:
    """Manages one database per layer, named `<namespace>_<layer>`, with data files under `folder`.

    Every load step is idempotent and, except for `append_delivery`, returns the resulting table.
    """

    spark: SparkSession
    folder: str
    namespace: str | None = None

    def register_raw(
        self, location: str, file_format: str = "csv", splittable: bool = False
    ) -> DataFrame:
        """Register an external table of string columns over the source files (quoted CSV with headers, or Parquet).

        Set `splittable` to read large CSV files in parallel; this is only safe if no field contains a line break.
        """
        schema = ", ".join(f"{name} string" for name in RAW_COLUMNS)
        options = (
            QUOTED_CSV_OPTIONS | {"multiLine": str(not splittable)}
            if file_format == "csv"
            else {}
        )
        return register_external_table(
            self.spark,
            self._table("raw", "sales"),
            schema,
            location,
            file_format,
            options,
        )

    def load_typed(
        self, raw_df: DataFrame, only_delivered_years: bool = False
    ) -> DataFrame:
        """Overwrite the typed table, stored as compressed ORC and partitioned by release year.

        With `only_delivered_years`, partitions for years absent from `raw_df` are left untouched.
        """
        table = self._table("typed", "sales")
        typed_df = cast_sales_columns(raw_df)
        create_table(
            self.spark,
            table,
            typed_df.schema,
            "orc",
            location=f"{self.folder}/typed/sales",
            options={"compression": "zlib"},
            partition_by=["release_year"],
            comment="Game sales by release year",
        )
        # Rebalance to avoid small files while still splitting skewed years across multiple tasks.
        overwrite = overwrite_partitions if only_delivered_years else overwrite_table
        return overwrite(typed_df.hint("rebalance", "release_year"), table)

    def build_platforms(self, sales: DataFrame) -> DataFrame:
        """Rebuild the platform dimension table, assigning each platform a surrogate key."""
        table = self._table("dimension", "platforms")
        create_table(
            self.spark,
            table,
            "platform string, platform_id int",
            location=f"{self.folder}/dimension/platforms",
            comment="Platforms and their ids",
            replace=True,
        )
        return overwrite_table(build_dimension(sales, "platform", "platform_id"), table)

    def fill_mart(self, typed_df: DataFrame, platforms: DataFrame) -> DataFrame:
        """Overwrite the European sales mart with the rows that have a platform and a release year."""
        table = self._table("mart", "eu_sales")
        create_table(
            self.spark,
            table,
            MART_SCHEMA,
            location=f"{self.folder}/mart/eu_sales",
            comment="European game sales",
        )
        return overwrite_table(
            typed_df.filter(col("release_year").isNotNull()).join(
                platforms, "platform"
            ),
            table,
        )

    def append_delivery(self, raw_df: DataFrame, delivery: int) -> None:
        """Append a numbered delivery to the incremental dimension and mart, preserving existing rows and keys.

        Each delivery is written to its own partition, so reruns are idempotent, even after a partial failure.
        """
        platforms_table, deliveries_table, mart_table = self._growing_tables()
        if (
            not self.spark.table(deliveries_table)
            .filter(col("delivery") == delivery)
            .isEmpty()
        ):
            return
        typed_df = cast_sales_columns(raw_df).withColumn("delivery", lit(delivery))
        platforms = self.spark.table(platforms_table)
        delivered_platforms = materialize(
            typed_df.select("delivery", "platform").dropna().distinct()
        )
        max_id = platforms.agg(F.max("platform_id")).first()[0] or 0
        new_platforms = build_dimension(
            delivered_platforms.join(platforms, "platform", "left_anti"),
            "platform",
            "platform_id",
        )
        inserts = new_platforms.withColumns(
            {
                "platform_id": col("platform_id") + max_id,
                "first_delivery": lit(delivery),
            }
        )
        platforms = append_rows(inserts, platforms_table)
        overwrite_partitions(
            join_lookup(
                typed_df.dropna(subset="release_year"),
                platforms,
                ["platform"],
                platforms.count(),
            ),
            mart_table,
        )
        append_rows(delivered_platforms.coalesce(1), deliveries_table)

    def delivery_summary(self) -> DataFrame:
        """Return the mart row count and total European sales per appended delivery and platform."""
        platforms, deliveries, mart = map(self.spark.table, self._growing_tables())
        key_cols = ["delivery", "platform_id"]
        totals = mart.groupBy(*key_cols).agg(
            count("*").alias("row_count"), F.sum("eu_sales").alias("eu_total")
        )
        summary = (
            deliveries.join(platforms, "platform")
            .join(totals, key_cols, "left")
            .fillna(0, ["row_count"])
        )
        return summary.select("delivery", *platforms.columns, "row_count", "eu_total")

    def _growing_tables(self) -> list[str]:
        """Create any missing incremental tables, recover partitions, and return the qualified table names."""
        tables = []
        for (layer, name), (schema, partition_cols) in _INCREMENTAL_TABLES.items():
            tables.append(self._table(layer, name))
            create_table(
                self.spark,
                tables[-1],
                schema,
                location=f"{self.folder}/{layer}/{name}",
                partition_by=partition_cols,
            )
            if partition_cols:
                self.spark.catalog.recoverPartitions(tables[-1])
        return tables

    def _table(self, layer: str, name: str) -> str:
        database = (
            f"{self.namespace or get_database_name('games', self.folder)}_{layer}"
        )
        create_database(self.spark, database, f"{self.folder}/{layer}")
        return f"{database}.{name}"
