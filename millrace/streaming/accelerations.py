"""Compute per-ping accelerations from a stream with late and duplicate pings.

No watermark is used because pings can be arbitrarily late. Adjacent pings are looked up in the target table
instead of being held in streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, floor, struct

from millrace.execution import materialize
from millrace.functions.numbers import is_finite
from millrace.operators.joins import join_lookup
from millrace.operators.ordering import with_window_columns
from millrace.plans.telemetry.motion import change_per_second, kmh_to_mps
from millrace.plans.telemetry.pings import PING_SCHEMA, VEHICLE, usable
from millrace.streaming.arrivals import (
    process_available_batches,
    get_latest_records,
    read_parquet_stream,
    read_row_versions,
    upsert,
)

MILLIS_PER_DAY = 86_400_000
PING_KEY = (*VEHICLE, "ntm")
ACCELERATION_SCHEMA = "opid bigint, oid bigint, ntm bigint, tm bigint, spd double, accel double, day bigint"


def update_accelerations(
    spark: SparkSession, incoming: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert new pings in event-time order and recompute the accelerations of the existing rows that follow them.

    Pings with the same vehicle and event time are deduplicated by latest receive time, then highest speed.

    The table is partitioned by day. A small index table of each vehicle's days is used for partition pruning, so a
    micro-batch reads only the partitions that contain adjacent pings.
    """
    target_path = f"{output}/accelerations"
    day_index_path = f"{output}/vehicle_days"
    day = floor(col("ntm") / MILLIS_PER_DAY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df)
        is_prior_batch = col("batch") < batch_id
        # Each day is identified by its start timestamp in milliseconds.
        batch_days_df = materialize(
            new_df.select(*VEHICLE, (day * MILLIS_PER_DAY).alias("ntm")).distinct()
        )
        day_index_df = read_row_versions(
            spark, day_index_path, "opid bigint, oid bigint, ntm bigint"
        ).filter(is_prior_batch)
        partition_filter = col("day").isin(
            _select_adjacent_pings(batch_days_df, day_index_df)
            .agg(collect_set(day))
            .first()[0]
        )
        existing_df = read_row_versions(spark, target_path, ACCELERATION_SCHEMA).filter(
            is_prior_batch & partition_filter
        )
        changed_df = _compute_changed_rows(
            new_df,
            get_latest_records(_select_adjacent_pings(new_df, existing_df), PING_KEY),
        )
        upsert(
            changed_df.select(*new_df.columns, "accel", day.alias("day")),
            target_path,
            batch_id,
            ["day"],
        )
        upsert(batch_days_df, day_index_path, batch_id)

    pings_df = usable(
        read_parquet_stream(spark, incoming, PING_SCHEMA, files_per_batch)
    )
    valid_df = pings_df.filter(col("ntm").isNotNull() & is_finite("spd"))
    process_available_batches(
        valid_df.select(*PING_KEY, "tm", "spd"), output, upsert_batch
    )
    return get_latest_records(
        read_row_versions(spark, target_path, ACCELERATION_SCHEMA).drop("tm", "day"),
        PING_KEY,
    )


def _select_adjacent_pings(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the existing rows within each vehicle's time range of new pings, plus the nearest ping on either side."""
    time_ranges_df = materialize(
        new_df.groupBy(*VEHICLE).agg(
            F.min("ntm").alias("first"), F.max("ntm").alias("last")
        )
    )
    vehicle_count = time_ranges_df.count()
    bounds_df = (
        join_lookup(existing_df, time_ranges_df, VEHICLE, vehicle_count)
        .groupBy(*VEHICLE)
        .agg(
            expr("nvl(max(ntm) FILTER (WHERE ntm < first), min(first)) AS start"),
            expr("nvl(min(ntm) FILTER (WHERE ntm > last), max(last)) AS stop"),
        )
    )
    return (
        join_lookup(existing_df, bounds_df, VEHICLE, vehicle_count)
        .filter("ntm BETWEEN start AND stop")
        .drop("start", "stop")
    )


def _compute_changed_rows(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge new and existing pings, recompute accelerations, and return only the inserted or updated rows."""
    values = struct("tm", "spd", "accel")
    merged_df = materialize(
        existing_df.select(*new_df.columns, values.alias("stored"))
        .unionByName(new_df, allowMissingColumns=True)
        .groupBy(*PING_KEY)
        .agg(
            F.max(struct("tm", "spd")).alias("winner"), F.max("stored").alias("stored")
        )
        .select(
            *PING_KEY, "winner.*", "stored", kmh_to_mps(col("winner.spd")).alias("v")
        )
    )
    # No new ping precedes a vehicle's first row here, so its stored acceleration is still valid.
    accel = coalesce(change_per_second("v"), "stored.accel")
    recomputed_df = with_window_columns(
        merged_df, VEHICLE, ["ntm"], previous=["ntm", "v"]
    ).withColumn("accel", accel)
    return recomputed_df.filter(~values.eqNullSafe(col("stored")))
