"""Maintain the latest profile for each user from overlapping dump files that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, struct, when

from millrace.plans.profiles.assembly import filter_readable_records
from millrace.sources.files import FILE_SCHEMA, is_in_folder
from millrace.sources.json_files import explode_keyed_records
from millrace.streaming.arrivals import (
    process_available_batches,
    get_latest_records,
    read_parquet_stream,
    read_row_versions,
    upsert,
)

PROFILE_FIELDS_SCHEMA = (
    "first_name string, last_name string, sex int, followers_count bigint"
)
PROFILE_SCHEMA = (
    f"user_id string, file_path string, {PROFILE_FIELDS_SCHEMA}, times_seen bigint"
)


def update_latest_profiles(
    spark: SparkSession, incoming: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert user profiles from new crawler files. A late-arriving older file never overwrites a newer profile.

    Each user's latest record is kept in Spark's state store, so a micro-batch never reads the table and writes only
    the updated users.
    """
    files_df = read_parquet_stream(spark, incoming, FILE_SCHEMA, files_per_batch)
    target_path = f"{output}/latest_profiles"
    records_df = explode_keyed_records(
        files_df.filter(is_in_folder("profiles/info", ".json")), "file_bytes", "user_id"
    )
    parsed_df = records_df.withColumn(
        "record", from_json("record", PROFILE_FIELDS_SCHEMA)
    )
    parsed_df = parsed_df.select("user_id", "saved_at", "file_path", "record.*")
    # Unreadable files have a null user_id, so group them by path to report each one separately.
    grouped_by_user = parsed_df.groupBy(
        "user_id", when(col("user_id").isNull(), col("file_path")).alias("unreadable")
    )
    latest_record = F.max(struct(*parsed_df.drop("user_id").columns)).alias("latest")
    profiles_df = grouped_by_user.agg(
        latest_record, count("*").alias("times_seen")
    ).select("user_id", "latest.*", "times_seen")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            filter_readable_records(batch_df, f"{output}/reports/{batch_id}"),
            target_path,
            batch_id,
        )

    process_available_batches(profiles_df, output, upsert_batch)
    return get_latest_records(
        read_row_versions(spark, target_path, PROFILE_SCHEMA), ["user_id"]
    )
