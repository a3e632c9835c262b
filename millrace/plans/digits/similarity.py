"""Unsupervised clustering of digit images, and nearest-neighbour matching of photos to labelled images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.joins import join_summary
from millrace.operators.neighbours import find_lsh_neighbours
from millrace.plans.digits.scans import (
    NUM_DIGITS,
    to_points,
    read_grids,
    is_labelled,
    normalise,
    read_photos,
)
from millrace.plans.vectors.groups import embed_and_cluster


def digit_spectral_embedding(
    spark: SparkSession, data_dir: str, neighbours: int = 10, clusters: int = NUM_DIGITS
) -> DataFrame:
    """Compute a spectral embedding of the grids' k-NN graph and cluster the grids without using their labels."""
    images = read_grids(spark, data_dir)
    clustered = embed_and_cluster(
        to_points(images), neighbours, clusters
    ).withColumnRenamed("id", "scan_id")
    return images.select("scan_id", "digit").join(clustered, "scan_id")


def photo_example_matches(
    spark: SparkSession, data_dir: str, matches: int = 10, recall: float = 0.97
) -> DataFrame:
    """Normalise every photo and find its nearest labelled grids using LSH with the given target `recall`."""
    examples = read_grids(spark, data_dir).filter(is_labelled())
    neighbours = find_lsh_neighbours(
        to_points(normalise(read_photos(spark, data_dir))),
        to_points(examples),
        matches,
        recall,
    )
    labelled = join_summary(
        neighbours,
        examples.selectExpr("scan_id AS neighbour_id", "digit"),
        ["neighbour_id"],
    )
    result = labelled.select(
        "id", "place", "neighbour_id", "digit", col("squared_distance").cast("bigint")
    )
    return result.toDF(
        "scan_id", "place", "example_id", "example_digit", "squared_distance"
    )
