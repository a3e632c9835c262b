"""Approximate silhouette scores that avoid computing all pairwise distances."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, least, lit, xxhash64

from millrace.functions.columns import array_literal
from millrace.operators.matrices import pieces, squared_distances, to_matrix

REFERENCE_SAMPLE_SIZE = 4096


def with_silhouettes(
    points_df: DataFrame, num_clusters: int, sample_size: int = REFERENCE_SAMPLE_SIZE
) -> DataFrame:
    """Add a `silhouette` column to rows of `id`, `vector`, `cluster` and `squared_distance` to the cluster centre.

    A row's mean distance to a cluster is estimated from about `sample_size` of the cluster's rows, or all of them if it
    has at most half that many. Importance sampling selects distant rows more often and down-weights them, so outliers
    add little variance. The silhouette is 0 for a singleton cluster, or when there is only one cluster.
    """
    sizes, sse_by_cluster = np.zeros((2, num_clusters))
    for cluster, size, sse in (
        points_df.groupBy("cluster")
        .agg(count("*"), F.sum("squared_distance"))
        .collect()
    ):
        sizes[cluster], sse_by_cluster[cluster] = size, sse
    if np.count_nonzero(sizes) < 2:
        return points_df.withColumn("silhouette", lit(0.0))

    size, sse = (
        array_literal(values.tolist(), "double")[col("cluster")]
        for values in (sizes, sse_by_cluster + 1e-300)
    )
    sample_prob = least(
        sample_size / 2 * (1 / size + col("squared_distance") / sse), lit(1.0)
    )
    sample = (
        points_df.filter(xxhash64("id") / 2.0**64 + 0.5 <= sample_prob)
        .select("vector", "cluster", 1 / sample_prob)
        .toArrow()
    )
    ref_points, weights = (
        to_matrix(sample[0]),
        np.eye(num_clusters)[sample[1].to_numpy()] * sample[2].to_numpy()[:, None],
    )
    weights /= np.maximum(weights.sum(axis=0), 1)

    @arrow_udf("double")
    def silhouette(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        cluster_ids = labels.to_numpy()
        sq_dist_chunks = (
            squared_distances(points[chunk], ref_points)
            for chunk in pieces(len(points), len(ref_points))
        )
        mean_dists = np.concatenate(
            [np.sqrt(np.maximum(sq_dists, 0)) @ weights for sq_dists in sq_dist_chunks]
        )
        intra_dist = (
            mean_dists[np.arange(len(points)), cluster_ids]
            * sizes[cluster_ids]
            / np.maximum(sizes[cluster_ids] - 1, 1)
        )
        inter_dist = np.where(
            (sizes > 0) & (np.arange(num_clusters) != cluster_ids[:, None]),
            mean_dists,
            np.inf,
        ).min(axis=1)
        return pa.array(
            (sizes[cluster_ids] > 1)
            * (inter_dist - intra_dist)
            / (np.maximum(intra_dist, inter_dist) + 1e-300)
        )

    return points_df.withColumn("silhouette", silhouette("vector", "cluster"))
