"""Scan preprocessing and similarity search. 'grid' scans are model-ready; 'photo' scans must be normalised first."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, sqrt

from millrace.execution import cached, ensure_min_partitions
from millrace.operators.images import feature_map, is_grey_image, normalise_photo
from millrace.operators.neighbours import find_approximate_neighbours, build_knn_graph
from millrace.sources.files import report_unreadable
from millrace.sources.images import read_images
from millrace.sources.tables import read_table, save_table

# A grid is SIDE x SIDE pixels, and its digit fits within a BOX x BOX bounding box.
SIDE, BOX = 28, 20
NUM_DIGITS = 10

# Convolution kernel for the feature maps, in row-major order.
KERNEL = ((0, 1, 0), (1, 0, 1), (2, 1, 0))
FEATURE_MAP_CONFIGS = {
    "valid_1": {"stride": 1, "same": False},
    "valid_2": {"stride": 2, "same": False},
    "same_1": {"stride": 1, "same": True},
    "same_2": {"stride": 2, "same": True},
    "pooled": {"stride": 1, "same": True, "pooled": True},
}


def is_labelled() -> Column:
    """Return a predicate that matches scans with a valid digit label."""
    return col("digit").isNotNull() & col("digit").between(0, NUM_DIGITS - 1)


def read_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read grid scans with valid pixel data as `scan_id`, `digit` and `pixels`."""
    scans = read_table(spark, data_dir, "digit_scans").filter(
        col("scan_kind") == "grid"
    )
    return ensure_min_partitions(
        scans.filter(is_grey_image("pixels", SIDE * SIDE)).select(
            "scan_id", "digit", "pixels"
        )
    )


def read_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read photo scans with valid pixel data as `scan_id`, `digit`, `height`, `width` and `pixels`."""
    height, width = col("height"), col("width")
    scans = read_table(spark, data_dir, "digit_scans").filter(
        (col("scan_kind") == "photo") & (height > 0) & (width > 0)
    )
    return ensure_min_partitions(
        scans.filter(is_grey_image("pixels", height.cast("bigint") * width)).drop(
            "scan_kind"
        )
    )


def normalise(images: DataFrame) -> DataFrame:
    """Normalise photos to the grid format, replacing `pixels` and dropping `height` and `width`."""
    return images.withColumn(
        "pixels", normalise_photo("height", "width", "pixels", SIDE, BOX)
    ).drop("height", "width")


def normalise_photo_folder(
    spark: SparkSession, photo_folder: str, output: str
) -> DataFrame:
    """Convert image files of handwritten digits to centred grids and save them as a table of `file_name` and `pixels`.

    Files that cannot be decoded as images are reported in `<output>/unreadable`.
    """
    with cached(read_images(spark, photo_folder)) as images:
        report_unreadable(
            images.filter(size("pixels") == 0).select("file_name"),
            f"{output}/unreadable",
        )
        return save_table(
            normalise(images.filter(size("pixels") > 0)), f"{output}/normalised"
        )


def digit_convolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convolve every grid with a 3x3 kernel, producing one feature map per padding, stride and pooling config."""
    map_cols = (
        feature_map("pixels", SIDE, KERNEL, **options).alias(kind)
        for kind, options in FEATURE_MAP_CONFIGS.items()
    )
    unpivoted = (
        read_grids(spark, data_dir)
        .select("scan_id", *map_cols)
        .unpivot("scan_id", None, "map_kind", "feature_map")
    )
    return unpivoted.select(
        "scan_id",
        "map_kind",
        sqrt(size("feature_map")).cast("int").alias("side"),
        "feature_map",
    )


def neighbour_search_approx(
    spark: SparkSession, data_dir: str, neighbours: int = 10, probes: int | None = None
) -> DataFrame:
    """Find each grid's approximate nearest neighbours. Increasing `probes` improves recall at a higher cost."""
    return find_approximate_neighbours(
        to_points(read_grids(spark, data_dir)), neighbours, probes
    ).select(
        col("id").alias("scan_id"),
        "place",
        "neighbour_id",
        col("squared_distance").cast("bigint"),
    )


def neighbour_graph_approx(
    spark: SparkSession, data_dir: str, neighbours: int = 10
) -> DataFrame:
    """Build an approximate symmetric k-NN graph of the grids. Cost scales roughly linearly with table size."""
    return build_knn_graph(
        to_points(read_grids(spark, data_dir)), neighbours, approximate=True
    )


def to_points(images: DataFrame) -> DataFrame:
    """Select each grid's `scan_id` as `id` and its `pixels` as `vector`."""
    return images.select("scan_id", col("pixels").cast("array<smallint>")).toDF(
        "id", "vector"
    )
