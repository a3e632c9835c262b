"""Spatial clustering of vehicle stops and fleet operating regions."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, shiftleft, zeroifnull

from millrace.execution import create_local_dataframe, materialize
from millrace.ml.features import fit_column_stats, scale_columns
from millrace.ml.mean_shift import fit_modes
from millrace.ml.mixture import fit_mixture
from millrace.operators.density import (
    run_dbscan_grid,
    find_lattice_neighbours,
    find_nearest_neighbours_2d,
)
from millrace.operators.joins import join_summary
from millrace.operators.kmeans import nearest_centre
from millrace.operators.ordering import with_window_columns, with_row_numbers
from millrace.plans.telemetry.pings import usable_pings

# Stop positions are quantised to integer multiples of 1e-5 degrees, about one metre.
UNITS_PER_DEGREE = 100_000


def get_stop_positions(pings_df: DataFrame) -> DataFrame:
    """Return the distinct positions of stationary vehicles as `x` (latitude) and `y` (longitude); `id` sorts by (x, y)."""
    stationary_df = pings_df.filter(
        (col("spd") == 0) & (col("lat") <= 90) & (col("lon") <= 180)
    )
    x, y = (
        F.round(col(column) * UNITS_PER_DEGREE).cast("bigint")
        for column in ("lat", "lon")
    )
    positions_df = stationary_df.select(x.alias("x"), y.alias("y")).distinct()
    return materialize(positions_df.withColumn("id", shiftleft("x", 32) + col("y")))


def stop_density_clusters(
    spark: SparkSession, data_dir: str, radius: int = 15, min_neighbours: int = 7
) -> DataFrame:
    """Cluster stop positions with DBSCAN. Clusters are numbered from 1, and noise points are labelled 0."""
    positions_df = get_stop_positions(usable_pings(spark, data_dir))
    clustered_df = materialize(
        run_dbscan_grid(
            positions_df,
            find_lattice_neighbours(positions_df, radius),
            [radius],
            [min_neighbours],
        )
    )
    cluster_numbers_df = with_row_numbers(
        clustered_df.select("cluster").dropna().distinct(), ["cluster"], "cluster_no"
    )
    return join_summary(clustered_df, cluster_numbers_df, ["cluster"], "left").select(
        col("x").cast("int").alias("lat_e5"),
        col("y").cast("int").alias("lon_e5"),
        "neighbours",
        "point_kind",
        zeroifnull("cluster_no").alias("cluster_no"),
    )


def stop_neighbour_distances(
    spark: SparkSession, data_dir: str, fewest: int = 3, most: int = 9
) -> DataFrame:
    """Compute sorted curves of mean distance to the k nearest stops, for each k from `fewest` to `most`.

    The elbow of a curve suggests a radius for DBSCAN.
    """
    neighbour_window = Window.partitionBy("id").orderBy("place")
    mean_distances_df = (
        find_nearest_neighbours_2d(
            get_stop_positions(usable_pings(spark, data_dir)), most
        )
        .select(
            col("place").alias("neighbour_count"),
            avg("distance").over(neighbour_window).alias("mean_distance"),
        )
        .filter(col("neighbour_count") >= fewest)
    )
    curves_df = with_window_columns(
        materialize(mean_distances_df),
        ["neighbour_count"],
        ["mean_distance"],
        place="place",
    )
    return curves_df.select("neighbour_count", "place", "mean_distance")


def position_gaussian_mixture(
    spark: SparkSession, data_dir: str, components: int = 3
) -> DataFrame:
    """Model the fleet's operating regions as a Gaussian mixture, with components numbered from west to east."""
    fit_result = fit_mixture(
        usable_pings(spark, data_dir).select(array("lat", "lon").alias("vector")),
        components,
    )
    rows = []
    if fit_result:
        mixture = fit_result.mixture
        ping_counts = fit_result.sizes.astype(int)
        for component_no, index in enumerate(np.lexsort(mixture.means.T)):
            (var_lat, covariance), (_, var_lon) = mixture.covariances[index]
            component_params = (
                mixture.weights[index],
                *mixture.means[index],
                var_lat,
                var_lon,
                covariance,
            )
            rows.append(
                (
                    component_no,
                    *component_params,
                    ping_counts[index],
                    ping_counts.sum(),
                    fit_result.log_likelihood,
                )
            )
    return create_local_dataframe(
        spark,
        rows,
        "component int, weight double, mean_lat double, mean_lon double, var_lat double, var_lon double, "
        "cov_lat_lon double, ping_count bigint, all_pings bigint, log_likelihood double",
    )


def position_mean_shift(
    spark: SparkSession, data_dir: str, quantile: float = 0.3
) -> DataFrame:
    """Find centres of vehicle activity in standardised coordinates using mean shift, which needs no preset cluster count."""
    pings_df = usable_pings(spark, data_dir)
    points_df = pings_df.select(
        array(
            *scale_columns(
                fit_column_stats(pings_df, ["lat", "lon"]), "standard"
            ).values()
        ).alias("vector")
    )
    modes, bandwidth = fit_modes(points_df, quantile)
    assignments_df = points_df.select(
        nearest_centre("vector", modes)["centre"].alias("mode")
    )
    ping_counts = dict(assignments_df.groupBy("mode").count().collect())
    indices_by_size = sorted(
        range(len(modes)), key=lambda index: -ping_counts.get(index, 0)
    )
    rows = [
        (mode_no, *modes[index], ping_counts.get(index, 0), bandwidth)
        for mode_no, index in enumerate(indices_by_size)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "mode_no int, z_lat double, z_lon double, ping_count bigint, bandwidth double",
    )
