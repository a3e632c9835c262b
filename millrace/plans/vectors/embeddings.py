"""Row-level features and the k-nearest-neighbour graph for the embeddings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, reverse

from millrace.functions.arrays import (
    array_mean,
    is_finite_vector,
    linear_map,
    nonzero_indices,
    array_argmax,
    zero_at,
)
from millrace.operators.neighbours import build_knn_graph
from millrace.sources.tables import read_table

DIMENSIONS = 64

# Shear transform applied to the first two components of each vector.
SHEAR_MATRIX = ((0.6, -0.6), (-0.4, 0.8))


def vector_row_features(
    spark: SparkSession, data_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Compute each vector's mean, nonzero indices, argmax, max-zeroed and reversed copies, and 2D shear transform."""
    vector = col("vector")
    mapped_x, mapped_y = linear_map(["x", "y"], SHEAR_MATRIX)
    return (
        _read_vectors(spark, data_dir, dimensions)
        .withColumns(
            {"x": vector[0], "y": vector[1], "peak_position": array_argmax(vector)}
        )
        .select(
            col("id").alias("vec_id"),
            array_mean(vector).alias("mean_value"),
            nonzero_indices(vector).alias("nonzero_positions"),
            "peak_position",
            zero_at(vector, col("peak_position")).alias("without_peak"),
            reverse(vector).alias("reversed"),
            mapped_x.alias("mapped_x"),
            mapped_y.alias("mapped_y"),
        )
    )


def neighbour_graph(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = 10,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Build the exact, symmetric k-nearest-neighbour graph of the vectors."""
    return build_knn_graph(_read_vectors(spark, data_dir, dimensions), neighbours)


def _read_vectors(spark: SparkSession, data_dir: str, dimensions: int) -> DataFrame:
    embeddings_df = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding", dimensions)
    )
    return embeddings_df.select(
        col("vec_id").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
