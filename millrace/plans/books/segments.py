"""Order line segmentation: feature standardisation, PCA projection and clustering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    create_map,
    explode,
    lit,
    xxhash64,
    zeroifnull,
)

from millrace.execution import create_local_dataframe, materialize
from millrace.functions.numbers import finite_or_null, is_finite
from millrace.ml.birch import cluster_condensed, condense
from millrace.ml.features import (
    PrincipalComponents,
    fit_principal_components,
    fit_column_stats,
    scale_columns,
)
from millrace.ml.silhouettes import REFERENCE_SAMPLE_SIZE, with_silhouettes
from millrace.operators.dense_groups import with_dbscan_clusters
from millrace.operators.joins import join_lookup
from millrace.operators.kmeans import Clustering, fit_kmeans, nearest_centre
from millrace.plans.books.orders import AMOUNTS, read_order_lines
from millrace.sources.tables import save_new_table, save_table
from millrace.workspace import get_job_folder, allocate_new_folder

FEATURES = (*AMOUNTS, "unix_time")
PRICE_FEATURES = ("unit_price", "quantity", "discount", "order_price")
NUM_COMPONENTS = 5


def book_order_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance ratio of each principal component of the order lines."""
    pca = fit_principal_components(
        materialize(read_order_lines(spark, data_dir).select(*FEATURES)), FEATURES
    )
    total_variance = pca.variances.sum()
    rows = [
        (
            component_idx + 1,
            feature,
            pca.loadings[component_idx, feature_idx],
            variance / total_variance if total_variance else None,
        )
        for component_idx, variance in enumerate(pca.variances)
        for feature_idx, feature in enumerate(FEATURES)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "component int, feature string, loading double, variance_share double",
    )


def book_order_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    counts: Sequence[int] = (4, 8),
) -> DataFrame:
    """Cluster the order lines with k-means, save each line's segment, and summarise the segments in original units."""
    output = output or get_job_folder(spark, "book_order_segments", data_dir)
    lines, pca = _project_with_pca(
        read_order_lines(spark, data_dir).select("order_id", "item_id", *FEATURES)
    )
    clusterings = fit_kmeans(lines, counts)
    segment_stats = (
        save_table(
            _with_segments(lines, clusterings).drop("vector"), f"{output}/line_segments"
        )
        .groupBy("k", "segment")
        .agg(
            F.count("*").alias("line_count"),
            zeroifnull(F.sum(finite_or_null("order_price"))).alias("revenue"),
            F.sum("squared_distance").alias("inertia"),
        )
    )
    centroid_rows = [
        (k, segment, centroid)
        for k, clustering in clusterings.items()
        for segment, centroid in enumerate(pca.restore(clustering.centres).tolist())
    ]
    totals = segment_stats.groupBy("k").agg(
        F.sum("line_count").alias("all_lines"), F.sum("revenue").alias("all_revenue")
    )
    centroids = create_local_dataframe(
        spark, centroid_rows, "k int, segment int, centre array<double>"
    )
    return segment_stats.join(centroids, ["k", "segment"]).join(totals, "k")


def book_segment_elbow(spark: SparkSession, data_dir: str, most: int = 19) -> DataFrame:
    """Compute the k-means inertia for each odd k up to `most`, to choose a segment count by the elbow method."""
    lines, _ = _project_with_pca(read_order_lines(spark, data_dir).select(*FEATURES))
    clusterings = fit_kmeans(lines, range(1, most + 1, 2))
    rows = [
        (k, clustering.inertia, int(clustering.sizes.sum()), clusterings[1].inertia)
        for k, clustering in clusterings.items()
    ]
    return create_local_dataframe(
        spark, rows, "k int, inertia double, line_count bigint, total_scatter double"
    )


def book_segment_silhouettes(
    spark: SparkSession,
    data_dir: str,
    segments: int = 4,
    witnesses: int = REFERENCE_SAMPLE_SIZE,
) -> DataFrame:
    """Compute each order line's silhouette score. Raising `witnesses`, the sample size per segment, improves accuracy."""
    lines = assign_segments(
        read_order_lines(spark, data_dir).select("order_id", "item_id", *FEATURES),
        segments,
    )
    points = lines.withColumns(
        {"id": xxhash64("order_id", "item_id", *FEATURES), "cluster": col("segment")}
    )
    scored = with_silhouettes(materialize(points), segments, witnesses)
    scored = materialize(
        scored.select(
            "order_id", "item_id", "segment", col("vector").alias("point"), "silhouette"
        )
    )
    segment_means = scored.groupBy("segment").agg(
        avg("silhouette").alias("segment_silhouette")
    )
    return join_lookup(scored, segment_means, ["segment"], segments).select(
        *scored.columns, "segment_silhouette"
    )


def book_order_density_clusters(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = PRICE_FEATURES,
    radius: float = 0.6,
    min_neighbours: int = 7,
) -> DataFrame:
    """Find order line clusters and outliers by running DBSCAN on the standardised `features`."""
    lines = _read_standardised_lines(spark, data_dir, features)
    return with_dbscan_clusters(lines, len(features), radius, min_neighbours).drop(
        "vector"
    )


def book_order_birch_summaries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = PRICE_FEATURES,
    radius: float = 0.5,
    clusters: int = 3,
) -> DataFrame:
    """Condense the order lines into BIRCH summaries, cluster those, and label each line with its summary's cluster.

    The features are standardised. The summaries' sizes, centroids and radii are saved to the new folder `output`.
    """
    output = allocate_new_folder(spark, "book_order_birch_summaries", output)
    lines = _read_standardised_lines(spark, data_dir, features)
    labelled, summaries = cluster_condensed(
        condense(lines, len(features), radius), clusters
    )
    saved_summaries = save_new_table(summaries, output)
    summary_stats = saved_summaries.selectExpr(
        "summary_no", "size AS summary_lines", "radius AS summary_radius"
    )
    enriched = join_lookup(
        labelled, summary_stats, ["summary_no"], summary_stats.count()
    )
    return enriched.select(
        *lines.drop("vector").columns, *summary_stats.columns, "cluster_no"
    )


def assign_segments(lines: DataFrame, count: int) -> DataFrame:
    """Fit `count` segments and add each line's projected `vector`, `segment` and `squared_distance` to the centroid."""
    projected, _ = _project_with_pca(lines)
    return _with_segments(projected, fit_kmeans(projected, [count])).drop("k")


def _read_standardised_lines(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    """Read the order lines whose features are all finite, and add the standardised features as `vector`."""
    lines = (
        read_order_lines(spark, data_dir)
        .filter(is_finite(*features))
        .select("order_id", "item_id", *features)
    )
    lines = materialize(lines)
    return lines.withColumn(
        "vector",
        array(*scale_columns(fit_column_stats(lines, features), "standard").values()),
    )


def _project_with_pca(lines: DataFrame) -> tuple[DataFrame, PrincipalComponents]:
    """Fit PCA and add each line's projection onto the leading principal components as `vector`."""
    lines = materialize(lines)
    pca = fit_principal_components(lines, FEATURES)
    return pca.project(lines, NUM_COMPONENTS, "vector"), pca


def _with_segments(
    lines: DataFrame, clusterings: Mapping[int, Clustering]
) -> DataFrame:
    """Return one row per line and `k`, with its `segment` and the `squared_distance` to that segment's centroid."""
    map_args = (
        arg
        for k, clustering in clusterings.items()
        for arg in (lit(k), nearest_centre("vector", clustering.centres))
    )
    assignments_by_k = create_map(*map_args).cast(
        "map<int, struct<segment: int, squared_distance: double>>"
    )
    return lines.select("*", explode(assignments_by_k).alias("k", "nearest")).select(
        *lines.columns, "k", "nearest.*"
    )
