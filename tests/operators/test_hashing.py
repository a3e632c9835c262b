import numpy as np
import pandas as pd
import pytest

from millrace.operators.projections import PROBES, tune_hash_tables
from millrace.plans.digits.scans import normalise, read_photos
from millrace.plans.digits.similarity import photo_example_matches
from millrace.plans.vectors.groups import match_vector_tables
from tests.plans.test_digits import GRID_SCANS_SQL
from tests.support import sql_to_pandas


def squared_distances(queries, examples):
    return (
        np.square(queries).sum(axis=1)[:, None]
        + np.square(examples).sum(axis=1)
        - 2.0 * queries @ examples.T
    )


def make_clustered_points(count, seed):
    """Generate integer-valued points around 200 fixed centres."""
    centres = np.random.default_rng(8).normal(0, 100, (200, 32))
    rng = np.random.default_rng(seed)
    return np.rint(
        centres[rng.integers(200, size=count)] + rng.normal(0, 25, (count, 32))
    )


def check_neighbours_and_get_precision(
    matches, query_indices, neighbour_indices, sq_distances, count
):
    """Check every match's distance and rank, and return the fraction that are true nearest neighbours."""
    order = np.lexsort((neighbour_indices, matches.squared_distance, query_indices))
    assert matches.place.to_numpy()[order].tolist() == list(range(1, count + 1)) * len(
        sq_distances
    )
    assert (
        matches.squared_distance == sq_distances[query_indices, neighbour_indices]
    ).all()
    assert len(set(zip(query_indices, neighbour_indices, strict=True))) == len(matches)
    return (
        matches.squared_distance <= np.sort(sq_distances)[query_indices, count - 1]
    ).mean()


def test_tuned_hash_tables_keep_recall_on_held_out_queries_with_few_candidates():
    examples = make_clustered_points(8000, 1)
    queries = make_clustered_points(600, 2)
    true_neighbours = squared_distances(queries, examples).argsort(axis=1)[:, :5]
    query_indices = np.repeat(np.arange(256), 5)
    tables, _ = tune_hash_tables(
        examples[:256],
        queries[:256],
        examples[true_neighbours[:256].ravel()],
        query_indices,
        8000,
        0.97,
    )
    example_buckets = tables.buckets(examples)[:, :, 0]
    probe_buckets = tables.buckets(queries[256:], PROBES)
    is_candidate = np.array(
        [np.isin(example_buckets, probes).any(axis=1) for probes in probe_buckets]
    )
    assert (
        np.take_along_axis(is_candidate, true_neighbours[256:], axis=1).mean() > 0.93
        and is_candidate.mean() < 0.1
    )


@pytest.mark.parametrize("size", [3000, 4])
def test_match_vector_tables_handles_overlapping_ids_and_skewed_vectors(
    spark, tmp_path, size
):
    examples = make_clustered_points(size, 3)
    examples[::3] = examples[0]
    queries = np.vstack(
        [
            examples[:4],
            make_clustered_points(300, 4),
            np.tile(examples[0], (4200, 1)),
            np.full((1, 32), 1e4),
        ]
    )
    for name, vectors in ("queries", queries), ("examples", examples):
        pd.DataFrame({"id": range(len(vectors)), "vector": list(vectors)}).to_parquet(
            tmp_path / name
        )
    matches = match_vector_tables(
        spark, f"{tmp_path}/queries", f"{tmp_path}/examples", 5
    ).toPandas()
    assert (
        check_neighbours_and_get_precision(
            matches,
            matches.id,
            matches.neighbour_id,
            squared_distances(queries, examples),
            min(size, 5),
        )
        > 0.99
    )
    assert matches.query("id < 4 and place == 1").sort_values(
        "id"
    ).neighbour_id.tolist() == [0, 1, 2, 0]


def test_photo_match_precision_exceeds_90_percent(spark, large_dir):
    examples = sql_to_pandas(
        large_dir, f"{GRID_SCANS_SQL} AND digit BETWEEN 0 AND 9 ORDER BY scan_id"
    )
    queries = normalise(read_photos(spark, large_dir)).toPandas().sort_values("scan_id")
    matches = photo_example_matches(spark, large_dir).toPandas()
    query_indices = np.searchsorted(queries.scan_id, matches.scan_id)
    neighbour_indices = np.searchsorted(examples.scan_id, matches.example_id)
    sq_distances = squared_distances(
        *(np.stack(pdf.pixels).astype(float) for pdf in (queries, examples))
    )
    assert (
        check_neighbours_and_get_precision(
            matches, query_indices, neighbour_indices, sq_distances, 10
        )
        > 0.9
    )
    assert matches.example_digit.tolist() == examples.digit[neighbour_indices].tolist()
