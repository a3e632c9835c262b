import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from millrace.plans.books import orders, segments, sql, titles
from millrace.session import session_setting
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, sql_to_pandas


class ReferencePCA:
    """NumPy reference implementation of PCA on the standardised order lines."""

    def __init__(self, data_dir):
        self.lines = sql_to_pandas(data_dir, sql.ORDER_LINES)[
            list(segments.FEATURES)
        ].replace([np.inf, -np.inf], np.nan)
        imputed = self.lines.fillna(self.lines.mean()).to_numpy()
        self.mean = imputed.mean(axis=0)
        self.deviation = imputed.std(axis=0)
        _, self.lengths, components = np.linalg.svd(
            (imputed - self.mean) / self.deviation, full_matrices=False
        )
        self.axes = np.array(
            [component * np.sign(max(component, key=abs)) for component in components]
        )
        self.points = self.of(imputed)
        self.scatter = (self.points**2).sum()

    def of(self, values):
        return (values - self.mean) / self.deviation @ self.axes[:5].T


@pytest.mark.parametrize(
    "name",
    [
        "book_orders_clean",
        "book_entity_summary",
        "best_selling_book_lines",
        "book_calendar_totals",
        "book_order_correlations",
    ],
)
def test_matches_sql_in_non_utc_time_zone(spark, data_dir, name):
    with session_setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"):
        assert_matches_sql(
            getattr(orders, name)(spark, data_dir), data_dir, getattr(sql, name.upper())
        )


def test_pca_components_match_numpy_svd(spark, data_dir):
    pca = ReferencePCA(data_dir)
    variance_ratios = pca.lengths**2 / (pca.lengths**2).sum()
    expected = [
        (i + 1, name, pca.axes[i, j], variance_ratios[i])
        for i in range(7)
        for j, name in enumerate(segments.FEATURES)
    ]
    assert_same_rows(segments.book_order_pca(spark, data_dir), expected, tolerance=1e-7)


def test_segment_metrics_match_nearest_centroid_assignment(spark, data_dir, tmp_path):
    pca = ReferencePCA(data_dir)
    actual = (
        segments.book_order_segments(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("segment")
    )
    for k, max_inertia_ratio in ((4, 0.7), (8, 0.45)):
        clusters = actual[actual.k == k]
        centroids = pca.of(np.stack(clusters.centre))
        distances = brute_force.pairwise_distances(centroids, pca.points)
        assert (
            clusters.segment.tolist() == list(range(k))
            and clusters.line_count.is_monotonic_decreasing
        )
        for row in clusters.itertuples():
            in_cluster = distances.argmin(axis=0) == row.segment
            assert (row.line_count, row.all_lines) == (
                in_cluster.sum(),
                len(in_cluster),
            )
            assert (
                np.linalg.norm(
                    pca.points[in_cluster].mean(axis=0) - centroids[row.segment]
                )
                < 0.05
            )
            expected = [
                pca.lines.order_price[in_cluster].sum(),
                pca.lines.order_price.sum(),
                (distances[row.segment, in_cluster] ** 2).sum(),
            ]
            assert [row.revenue, row.all_revenue, row.inertia] == pytest.approx(
                expected, abs=1e-6, rel=1e-6
            )
        assert clusters.inertia.sum() < max_inertia_ratio * pca.scatter
    assert len(pd.read_parquet(tmp_path / "line_segments")) == 2 * len(pca.lines)


def test_elbow_inertia_decreases_from_total_sum_of_squares(spark, medium_dir):
    pca = ReferencePCA(medium_dir)
    curve = segments.book_segment_elbow(spark, medium_dir).toPandas().sort_values("k")
    assert curve.k.tolist() == list(range(1, 20, 2)) and set(curve.line_count) == {
        len(pca.lines)
    }
    assert [curve.inertia.iloc[0], *curve.total_scatter] == pytest.approx(
        [pca.scatter] * 11
    )
    assert (curve.inertia <= 1.1 * curve.inertia.cummin()).all() and curve.inertia.iloc[
        -1
    ] < pca.scatter / 5


def reference_title_probabilities(book_titles, line_counts):
    """Return each title's TF-IDF naive Bayes probabilities and known-term count, given its training lines per segment."""
    term_counts = (
        pd.DataFrame([Counter(re.findall(r"\w\w+", title)) for title in book_titles])
        .fillna(0)
        .to_numpy()
    )
    term_counts = term_counts[:, line_counts.sum(axis=1) @ term_counts > 0]
    tfidf = term_counts * (
        np.log(
            (1 + line_counts.sum()) / (1 + line_counts.sum(axis=1) @ (term_counts > 0))
        )
        + 1
    )
    tfidf /= np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)
    smoothed_weights = line_counts.T @ tfidf + 1
    scores = np.exp(
        tfidf @ np.log(smoothed_weights.T / smoothed_weights.sum(axis=1))
    ) * line_counts.sum(axis=0)
    return scores / scores.sum(axis=1, keepdims=True), (term_counts > 0).sum(axis=1)


def test_title_probabilities_match_reference_naive_bayes(spark, data_dir):
    actual = titles.book_title_segment_model(spark, data_dir).toPandas()
    line_counts, probabilities = (
        actual.pivot(index="title", columns="segment", values=column)
        for column in ("segment_lines", "probability")
    )
    book_titles = sql_to_pandas(data_dir, sql.BOOK_ORDERS_CLEAN).book_name.fillna("")
    assert line_counts.sum(axis=1).to_dict() == book_titles.value_counts().to_dict()
    assert probabilities.to_numpy() == pytest.approx(
        reference_title_probabilities(line_counts.index, line_counts.to_numpy())[0]
    )


def test_saved_title_model_scores_unseen_titles(spark, data_dir, tmp_path):
    actual = (
        titles.book_new_title_scoring(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("title")
    )
    cleaned = sql_to_pandas(
        data_dir,
        f"SELECT book_name, year(ordered_at) < 2024 AS early FROM ({sql.BOOK_ORDERS_CLEAN})",
    )
    assert (
        actual.training_lines.to_dict()
        == cleaned.early.groupby(cleaned.book_name.fillna("")).sum().to_dict()
    )
    line_counts = np.stack(actual.segment_lines)
    expected, known_terms = reference_title_probabilities(actual.index, line_counts)
    assert (
        np.stack(actual.probabilities) == pytest.approx(expected)
        and (actual.known_terms == known_terms).all()
    )
    assert (actual.predicted == expected.argmax(axis=1)).all() and (
        actual.is_new == (line_counts.sum(axis=1) == 0)
    ).all()

    pd.DataFrame({"book_name": ["Qqq Xxx"]}).to_parquet(tmp_path / "new")
    [unseen_row] = titles.score_book_titles(
        spark, str(tmp_path / "new"), str(tmp_path / "model")
    ).collect()
    assert unseen_row.probabilities == pytest.approx(
        line_counts.sum(axis=0) / line_counts.sum()
    )


def test_silhouette_scores_are_close_to_exact_values(spark, large_dir):
    actual = segments.book_segment_silhouettes(spark, large_dir).toPandas()
    sample = actual.sample(500, random_state=1)
    one_hot = np.eye(4)[actual.segment]
    sample_one_hot = one_hot[sample.index]
    mean_distances = (
        brute_force.pairwise_distances(np.stack(sample.point), np.stack(actual.point))
        @ one_hot
        / (one_hot.sum(axis=0) - sample_one_hot)
    )
    intra_cluster = mean_distances[sample_one_hot == 1]
    nearest_cluster = np.where(sample_one_hot == 1, np.inf, mean_distances).min(axis=1)
    errors = sample.silhouette - (nearest_cluster - intra_cluster) / np.maximum(
        intra_cluster, nearest_cluster
    )
    assert (errors.abs() < 0.05).mean() >= 0.99 and errors.groupby(
        sample.segment
    ).mean().abs().max() < 0.02
    assert actual.segment_silhouette.to_numpy() == pytest.approx(
        actual.groupby("segment").silhouette.transform("mean")
    )


@pytest.mark.parametrize(
    ("folder", "radius", "least"), [("medium_dir", 0.6, 7), ("awkward_dir", 0.35, 2)]
)
def test_dbscan_in_four_dimensions_matches_brute_force(
    spark, request, folder, radius, least
):
    data_dir = request.getfixturevalue(folder)
    features = ["unit_price", "quantity", "discount", "order_price"]
    lines = sql_to_pandas(data_dir, "SELECT DISTINCT * FROM book_orders")[
        ["order_id", "item_id", *features]
    ]
    lines = lines[np.isfinite(lines[features]).all(axis=1)].sort_values(features)
    points = (
        (lines[features] - lines[features].mean()) / lines[features].std(ddof=0)
    ).to_numpy()
    assignments = brute_force.dbscan(
        np.arange(len(points)),
        brute_force.pairwise_distances(points, points),
        radius,
        least,
    )
    cluster_ids = [None, *sorted({cluster for *_, cluster in assignments} - {None})]
    rows = zip(lines.itertuples(index=False), assignments, strict=True)
    expected = [
        (*line, point_type, cluster_ids.index(cluster))
        for line, (_, point_type, cluster) in rows
    ]
    assert_same_rows(
        segments.book_order_density_clusters(spark, data_dir, features, radius, least),
        expected,
    )
