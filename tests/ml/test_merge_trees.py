from collections import defaultdict
from fractions import Fraction
from itertools import count

import numpy as np
import pandas as pd
import pytest

from millrace.execution import create_local_dataframe
from millrace.plans.books.segments import PRICE_FEATURES, book_order_birch_summaries
from millrace.plans.telemetry.sql import STOP_POSITIONS
from tests import brute_force
from tests.support import sql_to_pandas


def make_points_df(spark, vectors):
    return create_local_dataframe(
        spark,
        enumerate(vectors.astype(float).tolist()),
        "id bigint, vector array<double>",
    )


def build_knn_edges(vectors, k):
    ids = np.arange(len(vectors))
    distances = brute_force.pairwise_distances(vectors, vectors)
    directed_edges = (
        (src, dst)
        for src in ids
        for dst in brute_force.nearest_indices(distances[src], ids, k, ids != src)
    )
    return sorted({(int(min(edge)), int(max(edge))) for edge in directed_edges})


def reference_merges(vectors, edges, linkage):
    """Merge mutually nearest clusters of integer points in rounds, recomputing each cost as an exact fraction."""
    members = {point: [point] for point in range(len(vectors))}
    cluster_ids = list(range(len(vectors)))
    merges = []

    def merge_cost(pair, edge_lengths):
        (size_a, sum_a), (size_b, sum_b) = (
            (len(members[cluster]), vectors[members[cluster]].sum(axis=0).tolist())
            for cluster in pair
        )
        squared_distance = sum(
            (Fraction(x, size_a) - Fraction(y, size_b)) ** 2
            for x, y in zip(sum_a, sum_b, strict=True)
        )
        return (
            Fraction(size_a * size_b, size_a + size_b) * squared_distance
            if linkage == "ward"
            else Fraction(sum(edge_lengths), len(edge_lengths))
        )

    for round_no in count(1):
        lengths_by_pair = defaultdict(list)
        candidates = defaultdict(list)
        for src, dst in (
            edge for edge in edges if cluster_ids[edge[0]] != cluster_ids[edge[1]]
        ):
            lengths_by_pair[tuple(sorted((cluster_ids[src], cluster_ids[dst])))].append(
                int(np.abs(vectors[src] - vectors[dst]).sum())
            )
        if not lengths_by_pair:
            return merges
        for pair, edge_lengths in lengths_by_pair.items():
            for cluster, neighbour in pair, pair[::-1]:
                candidates[cluster].append((merge_cost(pair, edge_lengths), neighbour))
        for target, source in lengths_by_pair:
            if (
                min(candidates[target])[1] == source
                and min(candidates[source])[1] == target
            ):
                members[target] += members.pop(source)
                merges.append(
                    (
                        linkage,
                        round_no,
                        target,
                        source,
                        float(min(candidates[target])[0]),
                        len(members[target]),
                    )
                )
                for point in members[target]:
                    cluster_ids[point] = target


def reference_ward(vectors, num_clusters=1):
    """Greedily merge the pair with the lowest Ward cost. Return the merges and each point's cluster ID."""
    cluster_ids, merges = np.arange(len(vectors)), []
    while len(active_ids := np.unique(cluster_ids)) > num_clusters:
        sizes = np.bincount(cluster_ids)[active_ids]
        centroids = np.array(
            [vectors[cluster_ids == cluster].mean(axis=0) for cluster in active_ids]
        )
        costs = brute_force.pairwise_distances(
            centroids, centroids
        ) ** 2 / np.add.outer(1 / sizes, 1 / sizes)
        np.fill_diagonal(costs, np.inf)
        target, source = sorted(
            active_ids[list(np.unravel_index(costs.argmin(), costs.shape))].tolist()
        )
        cluster_ids[cluster_ids == source] = target
        merges.append((target, source, costs.min()))
    return merges, cluster_ids


def assert_valid_summaries(vectors, assignments, summaries, max_radius, num_clusters):
    summaries = summaries.sort_values("summary_no")
    assert summaries.summary_no.tolist() == list(range(len(summaries))) and summaries[
        "size"
    ].sum() == len(vectors)
    for summary in summaries.itertuples():
        members = vectors[assignments.summary_no == summary.summary_no]
        assert summary.size == len(members) and summary.centre == pytest.approx(
            members.mean(axis=0), abs=1e-9
        )
        assert (
            summary.radius == pytest.approx(members.var(axis=0).sum() ** 0.5, abs=1e-7)
            and summary.radius <= max_radius
        )
    centroids = np.stack(summaries.centre)
    expected = np.unique(
        reference_ward(centroids, num_clusters)[1], return_inverse=True
    )[1]
    assert summaries.cluster_no.tolist() == expected.tolist()
    assert (
        assignments.cluster_no.tolist()
        == expected[
            brute_force.pairwise_distances(vectors, centroids).argmin(axis=1)
        ].tolist()
    )


def test_birch_summaries_compress_order_lines_tenfold(spark, data_dir, tmp_path):
    assignments = book_order_birch_summaries(
        spark, data_dir, f"{tmp_path}/summaries"
    ).toPandas()
    finite_predicate = " AND ".join(f"isfinite({name})" for name in PRICE_FEATURES)
    assert len(assignments) == len(
        sql_to_pandas(
            data_dir, f"SELECT DISTINCT * FROM book_orders WHERE {finite_predicate}"
        )
    )
    values = assignments[list(PRICE_FEATURES)].to_numpy()
    summaries = pd.read_parquet(tmp_path / "summaries")
    assert_valid_summaries(
        (values - values.mean(axis=0)) / values.std(axis=0),
        assignments,
        summaries,
        0.5,
        3,
    )
    assert assignments.summary_lines.equals(
        assignments.groupby("summary_no").order_id.transform("size")
    )
    assert len(assignments) < 2000 or len(summaries) <= len(assignments) / 10
