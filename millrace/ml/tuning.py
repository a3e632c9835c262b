"""Grid search, random search and nested cross-validation over a `fold` column.

A scorer receives all trials of a step as one batch, so a model family can fit them in shared passes over the data,
or at least concurrently, instead of sequentially.
"""

import random
from collections.abc import Callable, Hashable, Mapping, Sequence
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from millrace.execution import run_concurrently
from millrace.functions.sampling import SEED
from millrace.operators.ordering import with_row_numbers

FOLDS = 5


class Trial(NamedTuple):
    """A single model fit: a hyperparameter setting with its training and test folds."""

    setting: Hashable
    train: tuple[int, ...]
    test: tuple[int, ...]


# A scorer returns one score per trial, or None for a trial with no training or test rows.
Scorer = Callable[[Sequence[Trial]], Sequence[float | None]]


def build_param_grid[Setting](
    factory: Callable[..., Setting], **axes: Sequence
) -> list[Setting]:
    """Build a hyperparameter setting for each combination in the Cartesian product of `axes`."""
    return [
        factory(**dict(zip(axes, values, strict=True)))
        for values in product(*axes.values())
    ]


def sample_settings[Setting](
    settings: Sequence[Setting], count: int, seed: int = SEED
) -> list[Setting]:
    """Return a reproducible sample of up to `count` settings, without replacement."""
    return random.Random(seed).sample(list(settings), min(count, len(settings)))


def with_stratified_folds(
    df: DataFrame, label: str, key: str, num_folds: int
) -> DataFrame:
    """Add a stratified `fold` column by shuffling the rows within each label and assigning folds round-robin."""
    numbered_df = with_row_numbers(df, [label, xxhash64(lit(SEED), key), key], "fold")
    return numbered_df.withColumn("fold", (col("fold") % num_folds).cast("int"))


def cross_validate[Setting: Hashable](
    scorer: Scorer, settings: Sequence[Setting], num_folds: int = FOLDS
) -> dict[Setting, float]:
    """Return each setting's mean score across folds, preserving the order of `settings`."""
    trials = {
        setting: _build_cv_trials(setting, range(num_folds)) for setting in settings
    }
    scores = _score_distinct_trials(
        scorer, [trial for cv_trials in trials.values() for trial in cv_trials]
    )
    return {
        setting: _mean_score(scores, cv_trials) for setting, cv_trials in trials.items()
    }


def nested_cross_validate[Name](
    scorer: Scorer,
    grids: Mapping[Name, Sequence[Hashable]],
    outer: int,
    inner: int = FOLDS,
) -> dict[Name, list[float]]:
    """Run nested cross-validation for each grid and return one score per outer fold. Higher scores are better.

    The data must have `outer * inner` folds; folds with the same `fold % outer` form one outer fold.
    """
    folds = range(outer * inner)
    test_folds = [tuple(folds[offset::outer]) for offset in range(outer)]
    splits = [
        (tuple(fold for fold in folds if fold not in test), test) for test in test_folds
    ]
    inner_trials = {
        (setting, train): _build_cv_trials(setting, train)
        for settings in grids.values()
        for setting in settings
        for train, _ in splits
    }
    inner_scores = _score_distinct_trials(
        scorer, [trial for trials in inner_trials.values() for trial in trials]
    )

    def select_best(settings: Sequence[Hashable], train: tuple[int, ...]) -> Hashable:
        return max(
            settings,
            key=lambda setting: _mean_score(inner_scores, inner_trials[setting, train]),
        )

    outer_trials = {
        name: [
            Trial(select_best(settings, train), train, test) for train, test in splits
        ]
        for name, settings in grids.items()
    }
    scores = _score_distinct_trials(
        scorer, [trial for trials in outer_trials.values() for trial in trials]
    )
    return {
        name: [scores[trial] for trial in trials if scores[trial] is not None]
        for name, trials in outer_trials.items()
    }


def make_mllib_scorer[Setting](
    df: DataFrame, fit: Callable[[Setting, DataFrame], Transformer], metric: Column
) -> Scorer:
    """Return a scorer that fits one MLlib model per trial, running trials concurrently. `df` should be cached."""
    nonempty_folds = {row.fold for row in df.select("fold").distinct().collect()}

    def score_trial(trial: Trial) -> float | None:
        if nonempty_folds.isdisjoint(trial.train) or nonempty_folds.isdisjoint(
            trial.test
        ):
            return None
        model = fit(trial.setting, df.filter(col("fold").isin(*trial.train)))
        return (
            model.transform(df.filter(col("fold").isin(*trial.test)))
            .agg(metric)
            .first()[0]
        )

    return lambda trials: run_concurrently(df.sparkSession, score_trial, trials)


def make_fallback_classifier() -> Transformer:
    """Return a classifier that always predicts class 0, as a fallback for empty training data, which MLlib rejects."""
    return SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")


def _build_cv_trials(setting: Hashable, folds: Sequence[int]) -> list[Trial]:
    return [
        Trial(setting, tuple(other for other in folds if other != fold), (fold,))
        for fold in folds
    ]


def _score_distinct_trials(
    scorer: Scorer, trials: Sequence[Trial]
) -> dict[Trial, float | None]:
    distinct_trials = list(dict.fromkeys(trials))
    return dict(zip(distinct_trials, scorer(distinct_trials), strict=True))


def _mean_score(scores: Mapping[Trial, float | None], trials: Sequence[Trial]) -> float:
    return fmean(
        [scores[trial] for trial in trials if scores[trial] is not None] or [0.0]
    )
