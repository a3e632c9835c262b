"""Digit classification with a single, interpretable decision tree."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.execution import materialize
from millrace.functions.sampling import random_sort_key
from millrace.ml.metrics import accuracy
from millrace.ml.trees import grow_tree, with_tree_prediction
from millrace.plans.digits.scans import NUM_DIGITS, SIDE, read_grids, is_labelled
from millrace.sources.tables import save_table
from millrace.workspace import get_job_folder

PIXEL_COLUMNS = tuple(f"pixel_{index}" for index in range(SIDE * SIDE))

logger = logging.getLogger(__name__)


def digit_decision_tree(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_depth: int | None = None,
    pixels_per_split: int | None = None,
) -> DataFrame:
    """Train a ten-class decision tree with exact split thresholds on 75% of the grids, then classify every grid.

    The tree's `nodes` and its held-out `accuracy` are saved under `output`. If `pixels_per_split` is set, each node
    considers only that many randomly sampled pixels, which is faster but slightly less accurate.
    """
    output = output or get_job_folder(spark, "digit_decision_tree", data_dir)
    images = read_grids(spark, data_dir).withColumn(
        "held_out", random_sort_key("scan_id", seed=1) < "4"
    )
    train_df = images.filter(is_labelled() & ~col("held_out"))
    tree_params = {"max_depth": max_depth, "features_per_split": pixels_per_split}
    tree = grow_tree(
        train_df,
        PIXEL_COLUMNS,
        "digit",
        classes=NUM_DIGITS,
        packed_in="pixels",
        **tree_params,
    )
    save_table(tree.nodes, f"{output}/nodes")

    predictions = with_tree_prediction(images, tree, PIXEL_COLUMNS, "pixels").drop(
        "pixels"
    )
    scored = materialize(predictions.filter(lit(tree.size > 0)))
    accuracy_df = scored.filter(is_labelled() & col("held_out")).agg(
        accuracy("digit", "predicted").alias("accuracy")
    )
    logger.info(
        "Held-out accuracy of the digit tree: %s",
        save_table(accuracy_df, f"{output}/accuracy").first().accuracy,
    )
    return scored
