from collections import Counter

import numpy as np
import pandas as pd
import pytest

from millrace.plans.vectors import embeddings, sql
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, sql_to_pandas


@pytest.fixture
def blobs(tmp_path):
    """Generate three clusters on a coarse grid, so there are many duplicate points and tied distances."""
    label = np.arange(240) % 3
    x, y = np.round(np.random.default_rng(1).normal(0, 0.6, (2, 240)) * 4) / 4
    points = pd.DataFrame(
        {
            "id": np.arange(240)[::-1] * 7,
            "x": x + 4 * label,
            "y": y + 4 * (label == 1),
            "label": label,
        }
    )
    points.to_parquet(tmp_path / "points")
    return points, str(tmp_path / "points")


def test_row_features_match_sql(spark, data_dir):
    assert_matches_sql(
        embeddings.vector_row_features(spark, data_dir),
        data_dir,
        sql.VECTOR_ROW_FEATURES,
    )


def test_knn_graph_matches_brute_force(spark, data_dir):
    vectors = sql_to_pandas(data_dir, sql.VECTORS)
    ids = vectors.vec_id.to_numpy()
    distances = brute_force.pairwise_distances(np.stack(vectors.v), np.stack(vectors.v))
    directed_edges = [
        (a, b)
        for a, row in enumerate(distances)
        for b in brute_force.nearest_indices(row, ids, 10, ids != ids[a])
    ]
    edge_counts = Counter(directed_edges) + Counter((b, a) for a, b in directed_edges)
    assert_same_rows(
        embeddings.neighbour_graph(spark, data_dir),
        [(ids[a], ids[b], distances[a, b], n / 2) for (a, b), n in edge_counts.items()],
    )
