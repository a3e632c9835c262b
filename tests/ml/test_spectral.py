import numpy as np
import pytest
from millrace.plans.digits.similarity import digit_spectral_embedding
from tests import brute_force
from tests.plans.test_digits import GRID_SCANS_SQL
from tests.support import sql_to_pandas


def assert_smoothest_eigenvectors(weights, eigenvalues, coordinates):
    """Check the normalised Laplacian's smallest eigenpairs against a dense solver; return actual and expected vectors."""
    sqrt_degrees = np.sqrt(weights.sum(axis=1))
    num_components = len(eigenvalues)
    laplacian = np.eye(len(sqrt_degrees)) - weights / np.outer(
        sqrt_degrees, sqrt_degrees
    )
    vectors = coordinates * sqrt_degrees[:, None]
    expected_values, expected_vectors = np.linalg.eigh(laplacian)
    assert eigenvalues == pytest.approx(expected_values[:num_components], abs=1e-4)
    assert vectors.T @ vectors == pytest.approx(np.eye(num_components), abs=1e-7)
    assert (
        np.linalg.norm(laplacian @ vectors - vectors * eigenvalues, axis=0).max() < 5e-4
    )
    return vectors, expected_vectors[:, :num_components]


def test_spectral_clustering_recovers_digit_classes(spark, large_dir):
    scans = sql_to_pandas(large_dir, f"{GRID_SCANS_SQL} ORDER BY scan_id")
    result = (
        digit_spectral_embedding(spark, large_dir).toPandas().sort_values("scan_id")
    )
    assert (
        result.scan_id.tolist() == scans.scan_id.tolist()
        and result.cluster_no.unique().tolist() == list(range(10))
    )
    neighbour_indices = np.searchsorted(
        scans.scan_id.to_numpy(), np.stack(result.neighbour_ids)
    )
    row_indices = np.arange(len(scans))[:, None]
    pixels = np.stack(scans.pixels).astype(float)
    adjacency = np.zeros((len(scans), len(scans)))
    shifted_sq_distances = np.square(pixels).sum(axis=1) - 2 * pixels @ pixels.T
    assert (
        shifted_sq_distances[row_indices, neighbour_indices]
        <= np.sort(shifted_sq_distances)[:, [10]]
    ).mean() > 0.9
    adjacency[row_indices, neighbour_indices] = 0.5
    coordinates = np.stack(result.coordinates)
    assert_smoothest_eigenvectors(
        adjacency + adjacency.T, result.eigenvalues.iloc[0], coordinates
    )
    centroids = np.array(
        [
            coordinates[result.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(10)
        ]
    )
    assert (
        brute_force.pairwise_distances(coordinates, centroids).argmin(axis=1)
        == result.cluster_no
    ).mean() >= 0.99
    labelled = result[result.digit.between(0, 9)]
    assert (
        brute_force.adjusted_rand_index(
            labelled.digit.tolist(), labelled.cluster_no.tolist()
        )
        > 0.7
    )
