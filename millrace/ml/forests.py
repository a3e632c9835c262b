"""Decision tree and random forest evaluation for tuning. Uses MLlib, except for binary labels on large datasets."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.execution import cached, run_concurrently, task_count
from millrace.functions.sampling import SEED
from millrace.ml.features import class_label
from millrace.ml.metrics import accuracy
from millrace.ml.pooled_forest import ForestParams, fit_forest_predictors
from millrace.ml.regression import HISTOGRAM_BINS
from millrace.ml.tuning import Trial, make_mllib_scorer

# Above this row count, individual MLlib fits are so slow that it is faster to pool the rows once for several settings.
POOLED_ROWS = 200_000


class ForestSetting(NamedTuple):
    """Random forest hyperparameters. A single tree uses all rows and features, making it a plain decision tree."""

    features: tuple[str, ...]
    criterion: str
    max_depth: int
    trees: int = 1
    bins: int = 32

    def pooled(self) -> ForestParams:
        """Convert to `pooled_forest` parameters, using MLlib's classifier defaults."""
        is_ensemble = self.trees > 1
        use_entropy = {"gini": False, "entropy": True}[self.criterion]
        max_features = (
            math.ceil(math.sqrt(len(self.features)))
            if is_ensemble
            else len(self.features)
        )
        return ForestParams(
            self.trees,
            self.max_depth,
            self.bins,
            max_features,
            1,
            use_entropy,
            bootstrap=is_ensemble,
        )


def forest_accuracies(
    rows: DataFrame, label: str, trials: Sequence[Trial], classes: int = 2
) -> list[float | None]:
    """Return the accuracy of each `ForestSetting` trial."""
    labelled_df = rows.select(*rows.drop(label).columns, class_label(label, classes))
    row_count = rows.count()
    use_pooling = classes == 2 and row_count > POOLED_ROWS
    with cached(
        labelled_df.repartition(task_count(rows.sparkSession, row_count, 20_000))
    ) as df:
        scores = _compute_pooled_accuracies(
            df, [trial for trial in trials if use_pooling and _can_pool(trial.setting)]
        )
        remaining = [trial for trial in trials if trial not in scores]
        scores |= zip(
            remaining,
            make_mllib_scorer(df, _fit, accuracy("label", "prediction"))(remaining),
            strict=True,
        )
    return [scores[trial] for trial in trials]


def _can_pool(setting: ForestSetting) -> bool:
    return setting.max_depth > 0 and setting.pooled().histogram_bins <= HISTOGRAM_BINS


def _compute_pooled_accuracies(
    rows: DataFrame, trials: Sequence[Trial]
) -> dict[Trial, float | None]:
    """Score trials, sharing the pooled rows and scoring pass among those with the same features, bins and folds."""
    groups = defaultdict(list)
    for trial in trials:
        groups[
            trial.setting.features, trial.setting.bins, trial.train, trial.test
        ].append(trial)

    def score_group(group: Sequence[Trial]) -> Sequence[float | None]:
        train_df, test_df = (
            rows.filter(col("fold").isin(*folds))
            for folds in (group[0].train, group[0].test)
        )
        if not (row_count := train_df.count()):
            return [None] * len(group)
        probabilities = fit_forest_predictors(
            train_df,
            row_count,
            group[0].setting.features,
            [trial.setting.pooled() for trial in group],
        )
        predictions = {
            f"prediction_{n}": (col("chances")[n] > 0.5).cast("double")
            for n in range(len(group))
        }
        scored_df = test_df.select("label", probabilities.alias("chances")).withColumns(
            predictions
        )
        return scored_df.agg(*(accuracy("label", name) for name in predictions)).first()

    results = zip(
        groups.values(),
        run_concurrently(rows.sparkSession, score_group, groups.values()),
        strict=True,
    )
    return {
        trial: score
        for group, scores in results
        for trial, score in zip(group, scores, strict=True)
    }


def _fit(setting: ForestSetting, training: DataFrame) -> Transformer:
    forest = RandomForestClassifier(
        impurity=setting.criterion,
        maxDepth=setting.max_depth,
        numTrees=setting.trees,
        maxBins=setting.bins,
        bootstrap=setting.trees > 1,
        seed=SEED,
    )
    assembler = VectorAssembler(inputCols=list(setting.features), outputCol="features")
    return Pipeline(stages=[assembler, forest]).fit(training)
