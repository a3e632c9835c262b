import numpy as np
import pandas as pd
import pytest

from millrace.plans.telemetry import motion, places, sql
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, sql_to_pandas


def make_stationary_pings(*positions):
    return [
        {
            "oid": 1,
            "opid": 1,
            "tm": 0,
            "is_valid": True,
            "spd": 0.0,
            "lat": lat,
            "lon": lon,
        }
        for lat, lon in positions
    ]


@pytest.mark.parametrize(
    "name",
    [
        "vehicle_acceleration",
        "fleet_acceleration_stats",
        "vehicle_tracks",
        "speed_histogram",
        "operator_speed_box_stats",
        "vehicle_sample_speeds",
    ],
)
def test_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(motion, name)(spark, data_dir), data_dir, getattr(sql, name.upper())
    )


def test_acceleration_matches_sql_when_hot_key_is_split(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("millrace.operators.ordering.SMALL_GROUP_ROWS", 10)
    assert_matches_sql(
        motion.vehicle_acceleration(spark, awkward_dir),
        awkward_dir,
        sql.VEHICLE_ACCELERATION,
    )


def test_stop_clusters_match_brute_force(spark, data_dir):
    stops = sql_to_pandas(data_dir, f"{sql.STOP_POSITIONS} ORDER BY ALL").to_numpy(
        np.int64
    )
    points = brute_force.dbscan(
        np.arange(len(stops)), brute_force.pairwise_distances(stops, stops), 15, 7
    )
    cluster_ids = {
        cluster: n
        for n, cluster in enumerate(
            sorted({point[2] for point in points} - {None}), start=1
        )
    }
    expected = [
        (*stop, *point[:2], cluster_ids.get(point[2], 0))
        for stop, point in zip(stops.tolist(), points, strict=True)
    ]
    assert_same_rows(places.stop_density_clusters(spark, data_dir), expected)


def test_neighbour_distances_match_brute_force(spark, data_dir):
    stops = sql_to_pandas(data_dir, sql.STOP_POSITIONS).to_numpy(float)
    sorted_distances = np.sort(brute_force.pairwise_distances(stops, stops))[:, 1:]
    expected = [
        (k, rank, mean)
        for k in range(3, 10)
        for rank, mean in enumerate(sorted(sorted_distances[:, :k].mean(axis=1)), 1)
    ]
    assert_same_rows(places.stop_neighbour_distances(spark, data_dir), expected)


def test_gaussian_mixture_converges_and_beats_single_gaussian(spark, data_dir):
    points = sql_to_pandas(data_dir, sql.USABLE_PINGS)[["lat", "lon"]].to_numpy()

    def log_density(weight, mean, covariance):
        mahalanobis_sq = (
            (points - mean) @ np.linalg.inv(covariance) * (points - mean)
        ).sum(axis=1)
        return (
            np.log(weight / (2 * np.pi * np.sqrt(np.linalg.det(covariance))))
            - mahalanobis_sq / 2
        )

    def refit_component(responsibilities):
        covariance = np.cov(
            points.T, aweights=responsibilities, bias=True
        ) + 1e-9 * np.eye(2)
        return log_density(
            responsibilities.mean(),
            np.average(points, axis=0, weights=responsibilities),
            covariance,
        )

    components = places.position_gaussian_mixture(spark, data_dir).toPandas()
    log_joint = np.array(
        [
            log_density(
                c.weight,
                [c.mean_lat, c.mean_lon],
                [[c.var_lat, c.cov_lat_lon], [c.cov_lat_lon, c.var_lon]],
            )
            for c in components.itertuples()
        ]
    )
    log_likelihoods = np.logaddexp.reduce(log_joint)
    assert (
        components.component.tolist() == [0, 1, 2]
        and components.mean_lon.is_monotonic_increasing
    )
    assert components.weight.to_numpy() @ components[
        ["mean_lat", "mean_lon"]
    ].to_numpy() == pytest.approx(points.mean(axis=0))
    assert (
        components.ping_count.tolist()
        == np.bincount(log_joint.argmax(axis=0), minlength=3).tolist()
    )
    assert components.log_likelihood[0] == pytest.approx(log_likelihoods.mean())
    assert log_likelihoods.mean() >= refit_component(np.ones(len(points))).mean()
    assert (
        np.logaddexp.reduce(
            [
                refit_component(responsibilities)
                for responsibilities in np.exp(log_joint - log_likelihoods)
            ]
        ).mean()
        < log_likelihoods.mean() + 0.01
    )


@pytest.mark.parametrize(("distinct_positions", "components"), [(2, 0), (3, 3)])
def test_gaussian_mixture_handles_duplicate_positions(
    spark, table_dir, distinct_positions, components
):
    input_dir = table_dir(
        "telemetry",
        make_stationary_pings(*[(1.0 + n, 2.0) for n in range(distinct_positions)] * 5),
    )
    assert [
        row.ping_count
        for row in places.position_gaussian_mixture(spark, input_dir).collect()
    ] == [5] * components


def test_mean_shift_modes_converge_to_local_means(spark, data_dir):
    points = sql_to_pandas(data_dir, sql.USABLE_PINGS)[["lat", "lon"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = places.position_mean_shift(spark, data_dir).toPandas()
    modes = clusters[["z_lat", "z_lon"]].to_numpy()
    bandwidth = clusters.bandwidth[0]
    distances = brute_force.pairwise_distances(modes, points)
    assert bandwidth == pytest.approx(
        np.quantile(brute_force.pairwise_distances(points, points), 0.3, axis=1).mean(),
        rel=0.2,
    )
    for mode, row in zip(modes, distances, strict=True):
        assert (
            np.linalg.norm(points[row <= bandwidth].mean(axis=0) - mode)
            < 0.01 * bandwidth
        )
    assert (brute_force.pairwise_distances(modes, modes) <= bandwidth).sum() == len(
        modes
    )
    assert (
        clusters.ping_count.tolist() == np.bincount(distances.argmin(axis=0)).tolist()
    )
    assert clusters.ping_count.is_monotonic_decreasing
