import struct
from hashlib import md5

import numpy as np
import pandas as pd
import pytest

from millrace.ml.network import Network, TrainingSchedule, train_dense_network
from millrace.plans.digits import networks, scans, trees
from tests import brute_force
from tests.support import assert_same_rows, sql_to_pandas

GRID_SCANS_SQL = """
SELECT * FROM digit_scans
WHERE scan_kind = 'grid' AND len(pixels) = 784 AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 784
"""


def encode_bmp(image):
    """Encode a greyscale image as a 24-bit BMP file."""
    scanlines = np.pad(
        np.repeat(image[::-1], 3, axis=1), [(0, 0), (0, image.shape[1] % 4)]
    ).astype(np.uint8)
    return (
        b"BM"
        + struct.pack(
            "<IIIIiiHH24x", 54 + scanlines.size, 0, 54, 40, *image.shape[::-1], 1, 24
        )
        + scanlines.tobytes()
    )


def reference_leaves(features, labels, queries, depth=0):
    """Fit a Gini decision tree by exhaustive split search and return each query's leaf depth, digit and purity."""
    counts = np.bincount(labels, minlength=10)
    order = np.argsort(features, axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    if (
        len(labels) <= 2
        or counts.max() >= 0.99 * len(labels)
        or (sorted_values[0] == sorted_values[-1]).all()
    ):
        return np.tile(
            [depth, counts.argmax(), counts.max() / len(labels)], (len(queries), 1)
        )
    left_counts = np.eye(10)[labels[order]].cumsum(axis=0)[:-1]
    purity = sum(
        (child**2).sum(axis=2) / child.sum(axis=2)
        for child in (left_counts, counts - left_counts)
    ) / len(labels)
    purity[sorted_values[:-1] == sorted_values[1:]] = -1
    pixel, row = np.argwhere(purity.T >= purity.max() - 1e-12)[0]
    train_left, query_left = (
        x[:, pixel] <= sorted_values[row : row + 2, pixel].mean()
        for x in (features, queries)
    )
    leaves = np.empty((len(queries), 3))
    for train_mask, query_mask in (train_left, query_left), (~train_left, ~query_left):
        leaves[query_mask] = reference_leaves(
            features[train_mask], labels[train_mask], queries[query_mask], depth + 1
        )
    return leaves


def test_feature_maps_match_brute_force(spark, awkward_dir):
    kernel = np.array(scans.KERNEL)[:, :, None, None]
    expected = []
    for scan in sql_to_pandas(awkward_dir, GRID_SCANS_SQL).itertuples():
        image = scan.pixels.astype(int).reshape(28, 28, 1)
        same_conv = brute_force.convolve(
            np.pad(image, [(1, 1), (1, 1), (0, 0)]), kernel
        )
        feature_maps = {
            "valid_1": brute_force.convolve(image, kernel),
            "valid_2": brute_force.convolve(image, kernel, 2),
            "same_1": same_conv,
            "same_2": brute_force.convolve(
                np.pad(image, [(0, 1), (0, 1), (0, 0)]), kernel, 2
            ),
            "pooled": brute_force.relu_max_pool(same_conv),
        }
        expected += [
            (scan.scan_id, kind, len(values), values.ravel().tolist())
            for kind, values in feature_maps.items()
        ]
    assert_same_rows(scans.digit_convolution(spark, awkward_dir), expected)


def test_photo_normalisation_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)
    line, corners, off_centre = (np.full((28, 28), 255) for _ in range(3))
    line[5, 2:25] = corners[0, 0] = corners[27, 27] = off_centre[:9, :9] = off_centre[
        27, 27
    ] = 0
    images = [
        np.full((1, 1), 7),
        line,
        corners,
        off_centre,
        *(rng.integers(0, 256, shape) for shape in ((3, 2), (1, 40), (61, 37))),
    ]
    rows = [(i, *image.shape, image.ravel().tolist()) for i, image in enumerate(images)]
    (tmp_path / "in").mkdir()
    for i, image in enumerate(images):
        (tmp_path / f"in/{i}.bmp").write_bytes(encode_bmp(image))
    # This file is intentionally corrupt.
    (tmp_path / "in/broken.png").write_bytes(b"no image")
    assert_same_rows(
        scans.normalise_photo_folder(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ),
        [(f"{i}.bmp", brute_force.normalise_photo(*photo)) for i, *photo in rows],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/unreadable")), [("broken.png",)]
    )


def test_approximate_neighbour_search_recall_exceeds_90_percent(spark, data_dir):
    grids = sql_to_pandas(data_dir, GRID_SCANS_SQL)
    index_by_id = {scan_id: i for i, scan_id in enumerate(grids.scan_id)}
    sq_distances = np.rint(
        brute_force.pairwise_distances(*[np.stack(grids.pixels).astype(float)] * 2) ** 2
    )
    actual = (
        scans.neighbour_search_approx(spark, data_dir)
        .toPandas()
        .sort_values(["scan_id", "squared_distance", "neighbour_id"])
    )
    query_idx = actual.scan_id.map(index_by_id)
    neighbour_idx = actual.neighbour_id.map(index_by_id)
    assert (
        actual.place.tolist() == list(range(1, 11)) * len(grids)
        and not actual.duplicated(["scan_id", "neighbour_id"]).any()
    )
    assert (query_idx != neighbour_idx).all() and (
        actual.squared_distance == sq_distances[query_idx, neighbour_idx]
    ).all()
    assert (
        actual.squared_distance <= np.sort(sq_distances)[query_idx, 10]
    ).mean() > 0.9


def test_dense_classifiers_exceed_90_percent_holdout_accuracy(spark, large_dir):
    scored = networks.digit_dense_classifiers(spark, large_dir).toPandas()
    assert scored.model.value_counts().to_dict() == dict.fromkeys(
        ("softmax", "hidden"), len(sql_to_pandas(large_dir, GRID_SCANS_SQL))
    )
    for _, rows in scored[scored.held_out].groupby("model"):
        assert rows.accuracy.unique() == pytest.approx(
            [(rows.digit == rows.predicted).mean()]
        )
        assert rows.accuracy.min() > 0.9


def test_network_trained_on_grids_generalises_to_photos(spark, large_dir):
    scored = networks.digit_photo_recognition(spark, large_dir).toPandas()
    labelled = scored[scored.digit.between(0, 9)]
    assert (scored.labelled_photos[0], scored.error_count[0]) == (
        len(labelled),
        (labelled.digit != labelled.predicted).sum(),
    )
    assert scored.error_count[0] < 0.35 * len(labelled)


def test_approximate_knn_graph_is_symmetric_with_90_percent_recall(spark, large_dir):
    grids = sql_to_pandas(large_dir, GRID_SCANS_SQL)
    ids = grids.scan_id.to_numpy()
    pixels = np.stack(grids.pixels).astype(float)
    nearest = np.argsort(
        np.square(pixels).sum(axis=1)
        - 2 * pixels @ pixels.T
        + np.diag(np.full(len(ids), np.inf))
    )
    true_edges = {
        (src, dst)
        for src, neighbours in zip(ids, ids[nearest[:, :10]], strict=True)
        for dst in neighbours
    }
    edges = {
        (row.src_id, row.dst_id): row.weight
        for row in scans.neighbour_graph_approx(spark, large_dir).collect()
    }
    assert all(edges[dst, src] == weight for (src, dst), weight in edges.items())
    assert len(true_edges & edges.keys()) >= 0.9 * len(true_edges) and sum(
        edges.values()
    ) == 10 * len(ids)


def test_multiclass_decision_tree_matches_reference(spark, medium_dir, tmp_path):
    grids = sql_to_pandas(medium_dir, GRID_SCANS_SQL)
    held_out = np.array(
        [md5(f"1:{scan_id}".encode()).hexdigest() < "4" for scan_id in grids.scan_id]
    )
    pixels = np.stack(grids.pixels).astype(float)
    labelled = grids.digit.isin(range(10)).to_numpy()
    leaves = reference_leaves(
        pixels[labelled & ~held_out],
        grids.digit[labelled & ~held_out].to_numpy(int),
        pixels,
    )
    expected = zip(
        grids.scan_id,
        held_out.tolist(),
        *leaves[:, :2].T.astype(int).tolist(),
        leaves[:, 2],
        strict=True,
    )
    assert_same_rows(
        trees.digit_decision_tree(spark, medium_dir, str(tmp_path)).drop("digit"),
        expected,
    )
    expected_accuracy = (leaves[:, 1] == grids.digit)[labelled & held_out].mean()
    assert pd.read_parquet(tmp_path / "accuracy").accuracy[0] == pytest.approx(
        expected_accuracy
    )
    assert pd.read_parquet(tmp_path / "nodes").tree_depth.max() == leaves[:, 0].max()


def test_multi_round_sharded_training_maintains_accuracy(spark, large_dir):
    images = scans.read_grids(spark, large_dir).where(scans.is_labelled())
    schedule = TrainingSchedule(workers=2, shard_images=300)
    network = train_dense_network(
        images.where("scan_id % 5 > 0"), "scan_id", "digit", (784, 64, 10), 1, schedule
    )
    scored = (
        network.score(images.where("scan_id % 5 = 0"))
        .select("digit", "predicted")
        .toPandas()
    )
    assert (scored.digit == scored.predicted).mean() > 0.9


def test_training_curve_matches_saved_network(spark, large_dir, tmp_path):
    grids = sql_to_pandas(
        large_dir, f"{GRID_SCANS_SQL} AND digit BETWEEN 0 AND 9 ORDER BY scan_id"
    )
    scored = (
        networks.digit_training_curve(spark, large_dir, f"{tmp_path}/out")
        .orderBy("epoch", "scan_id")
        .toPandas()
    )
    train_size = len(grids) * 4 // 5
    curve = scored.groupby("epoch").first()
    assert scored.scan_id.tolist() == grids.scan_id[train_size:].tolist() * 50
    assert set(scored.train_rows) == {train_size}
    losses = -np.log(scored.digit_probability.clip(1e-7))
    is_correct = scored.digit == scored.predicted
    assert curve.validation_loss.tolist() == pytest.approx(
        losses.groupby(scored.epoch).mean().tolist()
    )
    assert curve.validation_accuracy.tolist() == pytest.approx(
        is_correct.groupby(scored.epoch).mean().tolist()
    )
    assert curve.validation_accuracy[50] >= 0.9 and curve.validation_loss.min() < 0.3
    assert curve.training_loss[50] < curve.training_loss[1] / 2

    activations = np.stack(grids.pixels) / 255
    for layer in Network.load(spark, f"{tmp_path}/out/network").layers:
        activations = np.maximum(activations, 0) @ layer.weights + layer.bias
    label_probs = np.exp(activations)[np.arange(len(grids)), grids.digit] / np.exp(
        activations
    ).sum(axis=1)
    assert scored.query("epoch == 50").digit_probability.tolist() == pytest.approx(
        label_probs[train_size:]
    )
    assert curve.training_loss[50] == pytest.approx(
        -np.log(label_probs[:train_size].clip(1e-7)).mean()
    )
