"""Training and batch inference for neural network digit classifiers."""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    ln,
    posexplode,
    when,
)

from millrace.execution import run_concurrently, create_local_dataframe, materialize
from millrace.functions.sampling import is_sampled
from millrace.ml.metrics import accuracy
from millrace.ml.network import (
    Network,
    TrainingSchedule,
    iter_dense_network_epochs,
    score_networks,
    train_dense_network,
)
from millrace.operators.joins import (
    broadcast_if_small,
    union_all,
    with_global_aggregates,
)
from millrace.operators.ordering import with_row_numbers
from millrace.plans.digits.scans import (
    NUM_DIGITS,
    SIDE,
    read_grids,
    is_labelled,
    normalise,
    read_photos,
)
from millrace.sources.tables import save_new_table
from millrace.workspace import get_job_folder, allocate_new_folder

LAYER_SIZES = {
    "softmax": (SIDE * SIDE, NUM_DIGITS),
    "hidden": (SIDE * SIDE, 128, 128, NUM_DIGITS),
}
VALIDATION_FRACTION = 0.2

# Probabilities are clipped to this lower bound when computing the log loss.
MIN_PROBABILITY = 1e-7

# Number of per-epoch checkpoints evaluated in a single pass over the grids.
_EPOCHS_PER_REPORT = 10

_SCORES_SCHEMA = (
    "epoch int, scan_id bigint, digit int, predicted int, digit_probability double"
)
_CURVE_SCHEMA = "epoch int, train_rows bigint, training_loss double, validation_loss double, validation_accuracy double"

logger = logging.getLogger(__name__)


def digit_dense_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one-layer and three-layer digit classifiers and evaluate both on the same held-out grids."""
    is_held_out = is_labelled() & is_sampled("scan_id", share=VALIDATION_FRACTION)
    images = materialize(
        read_grids(spark, data_dir).withColumn("held_out", is_held_out)
    )

    def train_and_score(model_name: str) -> DataFrame:
        train_df = images.filter(is_labelled() & ~col("held_out"))
        network = train_dense_network(
            train_df, "scan_id", "digit", LAYER_SIZES[model_name]
        )
        scored = network.score(images).select(
            lit(model_name).alias("model"), "scan_id", "digit", "held_out", "predicted"
        )
        scored = materialize(scored)
        return with_global_aggregates(
            scored, scored.filter("held_out"), accuracy=accuracy("digit", "predicted")
        )

    return union_all(run_concurrently(spark, train_and_score, LAYER_SIZES))


def digit_photo_recognition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a network on the grids, then reload it to classify the photos and count misclassifications."""
    output = output or get_job_folder(spark, "digit_photo_recognition", data_dir)
    train_df = read_grids(spark, data_dir).filter(is_labelled())
    train_dense_network(train_df, "scan_id", "digit", LAYER_SIZES["hidden"]).save(
        spark, f"{output}/network"
    )

    scored = Network.load(spark, f"{output}/network").score(
        normalise(read_photos(spark, data_dir))
    )
    scored = materialize(scored.select("scan_id", "digit", "predicted"))
    error_count = count_if(col("predicted") != col("digit"))
    return with_global_aggregates(
        scored,
        scored.filter(is_labelled()),
        labelled_photos=count("*"),
        error_count=error_count,
    )


def digit_training_curve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    epochs: int = 50,
    dropout: float = 0.3,
    step_images: int = 128,
    workers: int = 4,
) -> DataFrame:
    """Train a network with dropout and score the validation set after each epoch to detect overfitting.

    The first 80% of labelled grids, ordered by id, form the training set and the rest form the validation set. The
    final `network` and the loss and accuracy `curve` are saved under `output`, which must be a new folder.
    """
    output = allocate_new_folder(spark, "digit_training_curve", output)
    images = materialize(read_grids(spark, data_dir).filter(is_labelled()))
    ranked_ids = with_row_numbers(
        images.select("scan_id"), ["scan_id"], "place", "grids"
    )
    train_count, max_train_id = (
        ranked_ids.filter("5 * place <= 4 * grids")
        .agg(count("*"), F.max("scan_id"))
        .first()
    )
    if not train_count:
        return create_local_dataframe(spark, [], _SCORES_SCHEMA).join(
            create_local_dataframe(spark, [], _CURVE_SCHEMA), "epoch"
        )

    images = images.withColumn("trains", col("scan_id") <= max_train_id)
    schedule = TrainingSchedule(
        0.001,
        step_images,
        dropout,
        input_dropout=0.0,
        workers=workers,
        repeats=1,
        most_rounds=2,
    )
    networks = iter_dense_network_epochs(
        images.filter("trains"),
        "scan_id",
        "digit",
        LAYER_SIZES["hidden"],
        epochs,
        schedule,
    )
    score_dfs, curve_rows = [], []
    for checkpoints in batched(networks, _EPOCHS_PER_REPORT):
        scored, epoch_metrics = _evaluate_epochs(
            images, checkpoints, first_epoch=len(curve_rows) + 1
        )
        score_dfs.append(scored)
        curve_rows += epoch_metrics
    checkpoints[-1].save(spark, f"{output}/network")
    curve_df = save_new_table(
        create_local_dataframe(spark, curve_rows, _CURVE_SCHEMA), f"{output}/curve"
    )
    return union_all(score_dfs).join(broadcast_if_small(curve_df, epochs), "epoch")


def _evaluate_epochs(
    images: DataFrame, networks: Sequence[Network], first_epoch: int
) -> tuple[DataFrame, list[tuple]]:
    """Score all grids with checkpoints from consecutive epochs.

    Returns the validation scores (`_SCORES_SCHEMA`) and one row of metrics per epoch (`_CURVE_SCHEMA`).
    """
    nested_scores = materialize(
        images.select(
            "scan_id",
            "digit",
            "trains",
            score_networks(networks, "digit").alias("scores"),
        )
    )
    scored = nested_scores.select("*", posexplode("scores")).selectExpr(
        f"pos + {first_epoch} AS epoch",
        "scan_id",
        "digit",
        "col.predicted",
        "col.probability AS digit_probability",
        "trains",
    )
    loss = -ln(greatest("digit_probability", lit(MIN_PROBABILITY)))
    is_training = col("trains")
    mean_losses = (
        avg(when(in_split, loss)) for in_split in (is_training, ~is_training)
    )
    metric_exprs = (
        count_if(is_training),
        *mean_losses,
        accuracy(when(~is_training, col("digit")), "predicted"),
    )
    curve_rows = sorted(scored.groupBy("epoch").agg(*metric_exprs).collect())
    for row in curve_rows:
        logger.info(
            "Epoch %d on %d grids: training loss %.4f, validation loss %.4f and accuracy %.4f",
            *row,
        )
    return scored.filter(~is_training).drop("trains"), curve_rows


def score_digit_grids(
    spark: SparkSession, data_dir: str, network_folder: str
) -> DataFrame:
    """Score every grid with a saved convolutional or dense network."""
    scored = Network.load(spark, network_folder).score(read_grids(spark, data_dir))
    return scored.select("scan_id", "probabilities", "predicted")
