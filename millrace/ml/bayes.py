"""Multinomial naive Bayes with features MLlib lacks: tuning without refits, unsmoothed priors, unbounded vocabulary."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    exp,
    get,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from millrace.execution import create_local_dataframe, materialize
from millrace.functions.arrays import array_sum
from millrace.functions.columns import sum_of
from millrace.ml.tuning import Trial
from millrace.operators.matrices import to_lists
from millrace.operators.terms import fit_idf, sparse_entries, compute_term_weights
from millrace.sources.tables import save_table

_CLASS_STATS_SCHEMA = "label int, size bigint, masses array<double>, smoothing double"


@dataclass(frozen=True)
class VectorNaiveBayesModel:
    """Naive Bayes on sparse `features`, stored as per-class row counts and feature sums. Priors are not smoothed."""

    sizes: np.ndarray
    masses: np.ndarray
    smoothing: float

    @classmethod
    def fit(
        cls, rows: DataFrame, label: str, num_classes: int, smoothing: float
    ) -> Self:
        """Fit on rows whose `label` ranges from 0 to `num_classes` - 1."""
        return cls.of(_sums(rows, label), num_classes, smoothing)

    @classmethod
    def of(cls, class_stats: Sequence[Row], num_classes: int, smoothing: float) -> Self:
        """Build a model by summing partial aggregates with `label`, `size` and `mass` fields."""
        class_counts = np.zeros(num_classes)
        feature_sums = np.zeros(
            (num_classes, len(class_stats[0].mass) if class_stats else 1)
        )
        for row in class_stats:
            class_counts[row.label] += row.size
            feature_sums[row.label] += row.mass.toArray()
        return cls(class_counts, feature_sums, smoothing)

    def log_joint(self, entries: pa.ListArray) -> np.ndarray:
        """Return each row's joint log-likelihood under each class, up to a constant."""
        row_ids = entries.value_parent_indices().to_numpy()
        feature_ids, weights = (
            field.to_numpy() for field in entries.flatten().flatten()
        )
        smoothed_sums = self.masses + self.smoothing
        # log(0) is expected: an empty class scores -inf, as does a class with an unseen feature and no smoothing.
        with np.errstate(divide="ignore"):
            log_probs = np.log(
                smoothed_sums
                / np.maximum(smoothed_sums.sum(axis=1, keepdims=True), 1e-300)
            )
            log_likelihoods = [
                np.bincount(
                    row_ids,
                    log_p.take(feature_ids, mode="clip") * weights,
                    len(entries),
                )
                for log_p in log_probs
            ]
            return np.log(self.sizes) + np.transpose(log_likelihoods)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add class `probabilities` and their first argmax as `predicted`. Use the priors if no class is possible."""

        @arrow_udf("probabilities array<double>, predicted int")
        def classify(entries: pa.Array) -> pa.Array:
            log_scores = self.log_joint(entries)
            max_score = log_scores.max(axis=1, keepdims=True)
            unnormalized = np.where(
                np.isfinite(max_score),
                np.exp(log_scores - np.nan_to_num(max_score)),
                self.sizes,
            )
            probs = unnormalized / np.maximum(
                unnormalized.sum(axis=1, keepdims=True), 1e-300
            )
            fields = {
                "probabilities": to_lists(probs),
                "predicted": probs.argmax(axis=1).astype(np.int32),
            }
            return pa.record_batch(fields).to_struct_array()

        return rows.withColumn("_scored", classify(_nonzero_entries())).select(
            *rows.columns, "_scored.*"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table with one row per class."""
        class_stats = enumerate(
            zip(self.sizes.astype(int).tolist(), self.masses.tolist(), strict=True)
        )
        save_table(
            create_local_dataframe(
                spark,
                [(label, *stats, self.smoothing) for label, stats in class_stats],
                _CLASS_STATS_SCHEMA,
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        _, class_counts, feature_sums, smoothing = zip(
            *sorted(spark.read.schema(_CLASS_STATS_SCHEMA).parquet(path).collect()),
            strict=True,
        )
        return cls(np.array(class_counts), np.array(feature_sums), smoothing[0])


def _sums(rows: DataFrame, label: str, *group_cols: str) -> list[Row]:
    aggregates = F.count("*").alias("size"), Summarizer.sum(col("features")).alias(
        "mass"
    )
    return (
        rows.groupBy(*group_cols, col(label).cast("int").alias("label"))
        .agg(*aggregates)
        .collect()
    )


def _nonzero_entries() -> Column:
    return F.filter(sparse_entries("features"), lambda entry: entry["weight"] != 0)


def smoothing_accuracies(
    rows: DataFrame, label: str, trials: Sequence[Trial]
) -> list[float | None]:
    """Return each trial's accuracy, using its setting as the smoothing parameter of a `VectorNaiveBayesModel`.

    All trials share two passes over the data: a model consists only of per-class sums, so every trial's model can
    be built from one aggregation by fold and class.
    """
    fold_stats = _sums(rows, label, "fold")
    models = {}
    for trial_id, trial in enumerate(trials):
        if train_stats := [row for row in fold_stats if row.fold in trial.train]:
            models[trial_id] = VectorNaiveBayesModel.of(
                train_stats, 1 + max(row.label for row in fold_stats), trial.setting
            )

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trial_id, model in models.items():
                test_batch = batch.filter(
                    np.isin(batch["fold"].to_numpy(), trials[trial_id].test)
                )
                correct = (
                    model.log_joint(test_batch["entries"]).argmax(axis=1)
                    == test_batch["label"].to_numpy()
                ).sum()
                yield pa.record_batch(
                    {"trial": [trial_id], "hits": [correct], "size": [len(test_batch)]}
                )

    examples = rows.select("fold", label, _nonzero_entries()).toDF(
        "fold", "label", "entries"
    )
    counts_df = examples.mapInArrow(
        count_correct, "trial bigint, hits bigint, size bigint"
    )
    accuracies = dict(
        counts_df.groupBy("trial")
        .agg(try_divide(F.sum("hits"), F.sum("size")))
        .collect()
    )
    return [accuracies.get(trial_id) for trial_id in range(len(trials))]


@dataclass(frozen=True)
class TermNaiveBayesModel:
    """Naive Bayes on TF-IDF weights, kept in a DataFrame of `term`, `idf` and class log probabilities `log_shares`."""

    terms: DataFrame
    sizes: Sequence[int]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        key: str,
        tokens: Column,
        counts_col: str,
        num_classes: int,
        smoothing: float = 1.0,
    ) -> Self:
        """Fit on one row per `key`, where the array `counts_col` holds the document's occurrence count per class."""
        label_counts = [col(counts_col)[label] for label in range(num_classes)]
        idf = materialize(fit_idf(documents, tokens, array_sum(col(counts_col))))
        weights = compute_term_weights(documents, [key, counts_col], tokens, idf)
        weight_sums = array(
            *(F.sum(col("weight") * count) for count in label_counts)
        ).alias("masses")
        terms = materialize(weights.groupBy("term", "idf").agg(weight_sums))
        term_sums = col("masses")
        totals = terms.agg(
            *(F.sum(term_sums[label] + smoothing) for label in range(num_classes))
        ).first()
        log_probs = array(
            *(
                log((term_sums[label] + smoothing) / lit(total))
                for label, total in enumerate(totals)
            )
        )
        class_counts = documents.agg(
            *(zeroifnull(F.sum(count)) for count in label_counts)
        ).first()
        return cls(
            terms.select("term", "idf", log_probs.alias("log_shares")),
            list(class_counts),
        )

    def score(self, documents: DataFrame, key: str, tokens: Column) -> DataFrame:
        """Add the count of distinct `known_terms` and class `probabilities`. Out-of-vocabulary terms are ignored."""
        log_likelihoods = (
            F.sum(col("weight") * col("log_shares")[label])
            for label in range(len(self.sizes))
        )
        aggregates = F.count("*").cast("int").alias("known_terms"), array(
            *log_likelihoods
        ).alias("_evidence")
        likelihood_df = (
            compute_term_weights(documents, [key], tokens, self.terms)
            .groupBy(key)
            .agg(*aggregates)
        )
        # Spark's log(0) is null, so an empty class gets a null score, which becomes probability 0 below.
        scores = [
            log(lit(size)) + zeroifnull(get("_evidence", label))
            for label, size in enumerate(self.sizes)
        ]
        unnormalized = [
            zeroifnull(exp(score - array_max(array(*scores)))) for score in scores
        ]
        probabilities = array(
            *(try_divide(value, sum_of(unnormalized)) for value in unnormalized)
        )
        scored_df = documents.join(likelihood_df, key, "left").fillna(
            0, ["known_terms"]
        )
        return scored_df.withColumn("probabilities", probabilities).drop("_evidence")

    def save(self, folder: str) -> None:
        """Save the model as `terms` and `classes` tables under `folder`."""
        save_table(self.terms, f"{folder}/terms")
        classes_df = create_local_dataframe(
            self.terms.sparkSession, enumerate(self.sizes), "label int, size bigint"
        )
        save_table(classes_df.coalesce(1), f"{folder}/classes")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        class_counts = [
            size
            for _, size in sorted(spark.read.parquet(f"{folder}/classes").collect())
        ]
        return cls(spark.read.parquet(f"{folder}/terms"), class_counts)
