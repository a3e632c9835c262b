"""Vehicle track, speed and acceleration reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    count_distinct,
    covar_samp,
    hypot,
    inline,
    lit,
    radians,
    sin,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
)

from millrace.functions.numbers import is_finite
from millrace.functions.sampling import SEED
from millrace.operators.joins import join_summary, sample_entities
from millrace.operators.ordering import with_window_columns
from millrace.operators.statistics import box_stats, histogram
from millrace.plans.telemetry.pings import VEHICLE, usable_pings


def kmh_to_mps(speed_kmh: Column) -> Column:
    """Convert a speed from km/h to m/s."""
    return speed_kmh * 10 / 36


def seconds_since_previous() -> Column:
    """Return the seconds elapsed since the `previous` ping."""
    return (col("ntm") - col("previous.ntm")) / 1000


def change_per_second(column: str) -> Column:
    """Return the rate of change of `column` since the `previous` ping, or null if no time has elapsed."""
    return try_divide(col(column) - col("previous")[column], seconds_since_previous())


def vehicle_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's acceleration between consecutive pings in m/s^2, along its path and per map axis."""
    speed = kmh_to_mps(col("spd"))
    heading = radians("dir")
    pings_df = usable_pings(spark, data_dir).filter(
        col("ntm").isNotNull() & is_finite("spd", "dir")
    )
    velocities_df = pings_df.select(*VEHICLE, "ntm", "spd", "dir").withColumns(
        {"v": speed, "vx": speed * sin(heading), "vy": speed * cos(heading)}
    )
    lagged_df = with_window_columns(
        velocities_df,
        VEHICLE,
        ["ntm", "spd", "dir"],
        place="ping_no",
        previous=["ntm", "v", "vx", "vy"],
    )
    accel_x = change_per_second("vx")
    accel_y = change_per_second("vy")
    return lagged_df.filter(col("ping_no") > 1).select(
        *VEHICLE,
        (col("ping_no") - 1).alias("step_no"),
        "ntm",
        seconds_since_previous().alias("seconds"),
        change_per_second("v").alias("accel"),
        accel_x.alias("accel_x"),
        accel_y.alias("accel_y"),
        hypot(accel_x, accel_y).alias("accel_abs"),
    )


def fleet_acceleration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and covariances of acceleration per map axis, across all vehicles."""

    def build_axis_stats(axis: str) -> Column:
        accel_col = f"accel_{axis}"
        return struct(
            lit(axis).alias("axis"),
            count(accel_col).alias("step_count"),
            avg(accel_col).alias("mean_accel"),
            F.min(accel_col).alias("min_accel"),
            F.max(accel_col).alias("max_accel"),
            stddev_pop(accel_col).alias("std_accel"),
            var_pop(accel_col).alias("var_accel"),
            *(
                covar_samp(accel_col, f"accel_{other_axis}").alias(f"cov_{other_axis}")
                for other_axis in "xy"
            ),
        )

    acceleration_df = vehicle_acceleration(spark, data_dir)
    return acceleration_df.agg(
        array(build_axis_stats("x"), build_axis_stats("y")).alias("axes")
    ).select(inline("axes"))


def vehicle_tracks(
    spark: SparkSession,
    data_dir: str,
    south: float = 54,
    north: float = 58,
    west: float = 36,
    east: float = 40,
) -> DataFrame:
    """Number each vehicle's positions in time order for route plotting, and flag those inside the bounding box."""
    points_df = (
        usable_pings(spark, data_dir)
        .filter(col("ntm").isNotNull())
        .select(*VEHICLE, "ntm", "lat", "lon")
    )
    point_counts_df = points_df.groupBy(*VEHICLE).agg(count("*").alias("track_points"))
    in_region = col("lat").between(south, north) & col("lon").between(west, east)
    tracks_df = join_summary(
        with_window_columns(
            points_df, VEHICLE, ["ntm", "lat", "lon"], place="point_no"
        ),
        point_counts_df,
        VEHICLE,
    )
    return tracks_df.select(
        *VEHICLE,
        "point_no",
        "ntm",
        "lat",
        "lon",
        in_region.alias("in_region"),
        "track_points",
    )


def speed_histogram(spark: SparkSession, data_dir: str, bins: int = 35) -> DataFrame:
    """Compute a density histogram of the speeds of moving vehicles."""
    return histogram(
        _filter_moving_pings(usable_pings(spark, data_dir)), "spd", bins, "ping_count"
    )


def operator_speed_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of moving vehicles and box plot statistics of their speeds for each operator."""
    moving_df = _filter_moving_pings(usable_pings(spark, data_dir))
    vehicle_counts_df = moving_df.groupBy("opid").agg(
        count_distinct("oid").alias("vehicle_count")
    )
    return vehicle_counts_df.join(
        box_stats(moving_df, ["opid"], "spd").withColumnRenamed("count", "ping_count"),
        "opid",
    )


def vehicle_sample_speeds(
    spark: SparkSession, data_dir: str, vehicles: int = 5, seed: int = SEED
) -> DataFrame:
    """Deterministically sample vehicles per operator and return all the speeds they recorded while moving."""
    sampled_df = sample_entities(
        usable_pings(spark, data_dir), ["opid"], "oid", vehicles, seed
    )
    return _filter_moving_pings(sampled_df).select(*VEHICLE, "ntm", "spd")


def _filter_moving_pings(pings_df: DataFrame) -> DataFrame:
    return pings_df.filter((col("spd") > 0) & is_finite("spd"))
