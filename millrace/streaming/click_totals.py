"""Running click totals per referrer and page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from millrace.plans.clickstream.dumps import DUMP_SCHEMA
from millrace.plans.clickstream.pairs import PAIR, filter_valid_clicks
from millrace.streaming.arrivals import (
    process_available_batches,
    get_latest_records,
    read_parquet_stream,
    read_row_versions,
    upsert,
)

CLICK_SCHEMA = f"{DUMP_SCHEMA}, dump_month string"
TOTALS_SCHEMA = "referrer string, page_title string, total_clicks bigint, row_count bigint, last_month string"


def update_click_totals(
    spark: SparkSession, incoming: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Add new clicks to the running totals for each referrer and page, across all months and link types.

    Totals are kept in Spark's state store, so a micro-batch never reads the table and writes only the updated pairs.
    """
    clicks_df = filter_valid_clicks(
        read_parquet_stream(spark, incoming, CLICK_SCHEMA, files_per_batch)
    )
    target_path = f"{output}/click_totals"
    totals_df = clicks_df.groupBy(*PAIR).agg(
        F.sum("click_count").alias("total_clicks"),
        count("*").alias("row_count"),
        F.max("dump_month").alias("last_month"),
    )
    process_available_batches(
        totals_df,
        output,
        lambda batch_df, batch_id: upsert(batch_df, target_path, batch_id),
    )
    return get_latest_records(
        read_row_versions(spark, target_path, TOTALS_SCHEMA), PAIR
    )
