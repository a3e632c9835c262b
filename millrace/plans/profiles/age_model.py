"""Age band prediction from a user's posts, interests and categorical profile fields."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, least, lit, zeroifnull

from millrace.execution import run_concurrently, create_local_dataframe, materialize
from millrace.functions.columns import indicator
from millrace.functions.numbers import bucketize
from millrace.functions.sampling import assign_fold, is_sampled
from millrace.ml.bayes import VectorNaiveBayesModel, smoothing_accuracies
from millrace.ml.features import ColumnStats, fit_column_stats
from millrace.ml.metrics import accuracy, clip_negative
from millrace.ml.tuning import FOLDS, cross_validate, sample_settings
from millrace.operators.joins import with_global_aggregates
from millrace.operators.terms import (
    Vocabulary,
    fit_vocabulary,
    top_terms_per_group,
    with_tfidf,
)
from millrace.plans.profiles.assembly import profile_assembly
from millrace.plans.profiles.lemmas import (
    VOCAB_SIZE_PER_FIELD,
    TEXT_COLUMNS,
    lemmatise_profiles,
)
from millrace.sources.tables import save_table
from millrace.workspace import get_job_folder

# Bin edges, in years, for the five age bands.
AGE_BIN_EDGES = (0, 18, 30, 50, 70, 110)
NUM_AGE_BANDS = len(AGE_BIN_EDGES) - 1
CATEGORICAL_COLUMNS = ("political", "smoking", "alcohol", "relation", "life_main")
TEXT_VOCAB_SIZES = dict.fromkeys(TEXT_COLUMNS, VOCAB_SIZE_PER_FIELD)
TEST_FRACTION = 0.2
# Candidate naive Bayes smoothing values for hyperparameter tuning.
SMOOTHING_GRID = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.5, 2.0, 5.0)

_SCALER_STATS_SCHEMA = (
    "column string, mean double, deviation double, low double, high double"
)


@dataclass(frozen=True)
class ProfileEncoder:
    """Text vocabularies and categorical scaling statistics, fitted per column on the training profiles."""

    vocabularies: Mapping[str, Vocabulary]
    scales: Mapping[str, ColumnStats]

    @classmethod
    def fit(
        cls, train_df: DataFrame, vocab_sizes: Mapping[str, int] = TEXT_VOCAB_SIZES
    ) -> "ProfileEncoder":
        """Fit on tokenised profiles. `vocab_sizes` maps each token column to its maximum vocabulary size."""
        vocabularies = run_concurrently(
            train_df.sparkSession,
            lambda column: fit_vocabulary(train_df, column, vocab_sizes[column]),
            vocab_sizes,
        )
        return cls(
            dict(zip(vocab_sizes, vocabularies, strict=True)),
            fit_column_stats(train_df, ["has_university", *CATEGORICAL_COLUMNS]),
        )

    def transform(self, profiles: DataFrame) -> DataFrame:
        """Return `user_id`, `age_band`, `held_out` and a sparse, non-negative `features` vector for each profile."""
        scaled_columns = {
            name: least(self.scales[name].minmax(), lit(1.0))
            for name in sorted(self.scales)
        }
        numeric_columns = {
            name: clip_negative(value)
            for name, value in ({"sex": col("sex")} | scaled_columns).items()
        }
        encoded_df = profiles.withColumns(numeric_columns)
        for column, vocabulary in self.vocabularies.items():
            encoded_df = vocabulary.weigher(column, f"{column}_weights").transform(
                encoded_df
            )
        input_columns = [
            *(f"{column}_weights" for column in self.vocabularies),
            *numeric_columns,
        ]
        assembled_df = VectorAssembler(
            inputCols=input_columns, outputCol="features"
        ).transform(encoded_df)
        return assembled_df.select("user_id", "age_band", "held_out", "features")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the vocabularies and scaling statistics to `folder`."""
        run_concurrently(
            spark,
            lambda column: self.vocabularies[column].save(spark, f"{folder}/{column}"),
            TEXT_COLUMNS,
        )
        save_table(
            create_local_dataframe(
                spark, map(astuple, self.scales.values()), _SCALER_STATS_SCHEMA
            ).coalesce(1),
            f"{folder}/scales",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ProfileEncoder":
        """Load an encoder written by `save`."""
        vocabularies = run_concurrently(
            spark,
            lambda column: Vocabulary.load(spark, f"{folder}/{column}"),
            TEXT_COLUMNS,
        )
        column_stats = {
            row.column: ColumnStats(*row)
            for row in spark.read.schema(_SCALER_STATS_SCHEMA)
            .parquet(f"{folder}/scales")
            .collect()
        }
        return cls(dict(zip(TEXT_COLUMNS, vocabularies, strict=True)), column_stats)


def profile_age_band_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trials: int = 10,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    """Tune and save a naive Bayes age band classifier, then reload it and score the training and test sets."""
    output = output or get_job_folder(spark, "profile_age_band_model", data_dir)
    examples = encode_profiles(
        lemmatise_profiles(profile_assembly(spark, data_dir, output), stop_words)
    ).dropna(subset="age_band")
    train_df = save_table(examples.filter(~col("held_out")), f"{output}/training_set")
    test_df = save_table(examples.filter("held_out"), f"{output}/held_out_set")

    ProfileEncoder.fit(train_df).save(spark, f"{output}/encoder")
    all_features = ProfileEncoder.load(spark, f"{output}/encoder").transform(
        train_df.union(test_df)
    )
    train_features = save_table(
        all_features.filter(~col("held_out")), f"{output}/training_features"
    )

    smoothing = tune_smoothing(train_features, sample_settings(SMOOTHING_GRID, trials))
    VectorNaiveBayesModel.fit(
        train_features, "age_band", NUM_AGE_BANDS, smoothing
    ).save(spark, f"{output}/model")
    predictions = VectorNaiveBayesModel.load(spark, f"{output}/model").score(
        all_features
    )
    predictions = materialize(
        predictions.select("user_id", "age_band", "held_out", "predicted")
    )
    predictions = predictions.withColumn("smoothing", lit(smoothing))
    return with_global_aggregates(
        predictions,
        predictions.filter("held_out"),
        accuracy=accuracy("age_band", "predicted"),
    )


def profile_band_top_terms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top: int = 25,
    least_weight: float = 0.1,
    stop_words: Sequence[str] | None = None,
    dictionary_table: str | None = None,
) -> DataFrame:
    """Return the top TF-IDF terms in each age band's posts, to help interpret the age model.

    If `dictionary_table` is set, words are lemmatised using that Parquet table of `form` and `lemma`. Common English,
    Russian and German stop words are removed unless `stop_words` overrides them.
    """
    output = output or get_job_folder(spark, "profile_band_top_terms", data_dir)
    dictionary = spark.read.parquet(dictionary_table) if dictionary_table else None
    profiles = encode_profiles(
        lemmatise_profiles(
            profile_assembly(spark, data_dir, output), stop_words, dictionary
        )
    )
    tfidf_df, vocabulary = with_tfidf(
        profiles.dropna(subset="age_band"), "posts", VOCAB_SIZE_PER_FIELD
    )
    return top_terms_per_group(
        tfidf_df, ["age_band"], "weights", vocabulary, top, least_weight
    )


def tune_smoothing(features_df: DataFrame, smoothing_values: Sequence[float]) -> float:
    """Return the smoothing value with the highest cross-validated accuracy, taking the first in case of a tie."""
    folds_df = features_df.withColumn("fold", assign_fold("user_id", folds=FOLDS))
    scores = cross_validate(
        partial(smoothing_accuracies, folds_df, "age_band"), smoothing_values
    )
    return max(scores, key=scores.get)


def encode_profiles(profiles: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the text and categorical features, the nullable `age_band` label and the `held_out` test set flag."""
    return profiles.select(
        "user_id",
        bucketize("age", AGE_BIN_EDGES).alias("age_band"),
        is_sampled("user_id", share=TEST_FRACTION).alias("held_out"),
        *TEXT_COLUMNS,
        *extra_columns,
        zeroifnull("sex").alias("sex"),
        indicator(col("university").isNotNull()).alias("has_university"),
        *(coalesce(column, lit(-1)).alias(column) for column in CATEGORICAL_COLUMNS),
    )
