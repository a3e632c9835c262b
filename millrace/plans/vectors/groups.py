"""Spectral clustering and nearest-neighbour search for any table with a unique `id` and a finite `vector` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from millrace.execution import create_local_dataframe, materialize
from millrace.ml.clustering import NEIGHBOURS, cluster_embedding
from millrace.ml.spectral import spectral_embedding
from millrace.operators.neighbours import (
    find_approximate_neighbours,
    find_lsh_neighbours,
    symmetrise_edges,
)

_CLUSTERED_SCHEMA = "id bigint, neighbour_ids array<bigint>, eigenvalues array<double>, coordinates array<double>, cluster_no int"


def embed_and_cluster(
    points_df: DataFrame, neighbours: int, clusters: int
) -> DataFrame:
    """Compute each point's approximate `neighbour_ids`, spectral `coordinates` and k-means `cluster_no`.

    `eigenvalues` and `coordinates` each have `clusters` elements. Clusters are numbered from 0 in order of their
    smallest id. Returns an empty DataFrame unless there are more than `neighbours` points.
    """
    points_df = materialize(points_df.select("id", "vector"))
    if points_df.count() <= neighbours:
        return create_local_dataframe(points_df.sparkSession, [], _CLUSTERED_SCHEMA)
    neighbours_df = find_approximate_neighbours(points_df, neighbours)
    embedding = spectral_embedding(
        materialize(symmetrise_edges(neighbours_df).drop("distance")),
        clusters,
        points=points_df,
    )
    clustered_df = materialize(cluster_embedding(embedding, clusters))
    min_id_by_cluster = dict(clustered_df.groupBy("cluster").agg(F.min("id")).collect())
    cluster_no = (
        array_position(
            lit(sorted(min_id_by_cluster, key=min_id_by_cluster.get)), col("cluster")
        )
        - 1
    )
    sorted_neighbour_ids = sort_array(collect_list(struct("place", "neighbour_id")))[
        "neighbour_id"
    ]
    return clustered_df.join(
        neighbours_df.groupBy("id").agg(sorted_neighbour_ids.alias("neighbour_ids")),
        "id",
    ).select(
        "id",
        "neighbour_ids",
        lit(embedding.eigenvalues.tolist()).alias("eigenvalues"),
        "coordinates",
        cluster_no.cast("int").alias("cluster_no"),
    )


def group_vector_table(
    spark: SparkSession,
    points_table: str,
    neighbours: int = NEIGHBOURS,
    clusters: int = 10,
) -> DataFrame:
    """Run spectral clustering on the nearest-neighbour graph of a Parquet table with `id` and `vector` columns."""
    return embed_and_cluster(spark.read.parquet(points_table), neighbours, clusters)


def match_vector_tables(
    spark: SparkSession,
    queries_table: str,
    examples_table: str,
    matches: int = NEIGHBOURS,
    recall: float = 0.97,
) -> DataFrame:
    """Find each query's approximate nearest neighbours among the examples using locality-sensitive hashing (LSH).

    Both inputs are Parquet tables with `id` and `vector` columns.
    """
    queries_df = spark.read.parquet(queries_table)
    examples_df = spark.read.parquet(examples_table)
    return find_lsh_neighbours(queries_df, examples_df, matches, recall).drop("search")
