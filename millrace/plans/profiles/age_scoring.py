"""Text feature comparison for the age model, and batch scoring of users with unknown ages."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.execution import run_concurrently, create_local_dataframe, materialize
from millrace.functions.numbers import bucketize
from millrace.functions.text import word_tokens
from millrace.ml.bayes import VectorNaiveBayesModel
from millrace.ml.metrics import accuracy
from millrace.ml.tuning import sample_settings
from millrace.operators.joins import union_all, with_global_aggregates
from millrace.plans.profiles.age_model import (
    AGE_BIN_EDGES,
    NUM_AGE_BANDS,
    SMOOTHING_GRID,
    TEXT_VOCAB_SIZES,
    ProfileEncoder,
    tune_smoothing,
    encode_profiles,
)
from millrace.plans.profiles.assembly import (
    assemble_profiles,
    profile_assembly,
    read_profile_files,
)
from millrace.plans.profiles.lemmas import lemmatise_profiles
from millrace.workspace import get_job_folder

# Maps each feature set to its token columns and their maximum vocabulary sizes.
FEATURE_SETS = {
    "lemmas": TEXT_VOCAB_SIZES,
    "bigrams": {"bigrams": 5000},
    "plain": {"plain": 10_000},
}

_SCORES_SCHEMA = "user_id string, predicted int, probabilities array<double>, smoothing double, training_users bigint"


def compare_text_features(
    profiles: DataFrame,
    stop_words: Sequence[str] | None = None,
    dictionary: DataFrame | None = None,
    num_trials: int = 10,
) -> DataFrame:
    """Tune and evaluate one age model per feature set on the same train/test split and return per-user predictions."""
    examples = encode_profiles(
        lemmatise_profiles(
            profiles.withColumn("plain", word_tokens("posts")), stop_words, dictionary
        ),
        "plain",
    )
    examples = materialize(
        NGram(inputCol="posts", outputCol="bigrams").transform(
            examples.dropna(subset="age_band")
        )
    )

    def evaluate_feature_set(feature_set: tuple[str, Mapping[str, int]]) -> DataFrame:
        name, vocab_sizes = feature_set
        all_features = materialize(
            ProfileEncoder.fit(examples.filter("NOT held_out"), vocab_sizes).transform(
                examples
            )
        )
        train_features = all_features.filter("NOT held_out")
        smoothing = tune_smoothing(
            train_features, sample_settings(SMOOTHING_GRID, num_trials)
        )
        predictions = VectorNaiveBayesModel.fit(
            train_features, "age_band", NUM_AGE_BANDS, smoothing
        ).score(all_features)
        tagged_df = predictions.select(
            lit(name).alias("feature_set"),
            "user_id",
            "age_band",
            "held_out",
            "predicted",
        )
        result_df = materialize(tagged_df.withColumn("smoothing", lit(smoothing)))
        return with_global_aggregates(
            result_df,
            result_df.filter("held_out"),
            accuracy=accuracy("age_band", "predicted"),
        )

    return union_all(
        run_concurrently(
            profiles.sparkSession, evaluate_feature_set, FEATURE_SETS.items()
        )
    )


def compare_profile_features(
    spark: SparkSession,
    data_dir: str,
    dictionary_table: str | None = None,
    stop_words: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compare lemmas, lemma bigrams and raw tokens as age predictors, using an optional table of `form` and `lemma`."""
    output = output or get_job_folder(spark, "compare_profile_features", data_dir)
    dictionary = spark.read.parquet(dictionary_table) if dictionary_table else None
    return compare_text_features(
        profile_assembly(spark, data_dir, output), stop_words, dictionary
    )


def profile_unknown_age_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Train and save the age model on users with a known age, then predict the age band of the remaining users."""
    output = output or get_job_folder(spark, "profile_unknown_age_scoring", data_dir)
    profiles = materialize(
        assemble_profiles(read_profile_files(spark, data_dir), output, needs_age=False)
    )
    train_df = materialize(
        encode_profiles(lemmatise_profiles(profiles, stop_words)).dropna(
            subset="age_band"
        )
    )
    if train_df.isEmpty():
        return create_local_dataframe(spark, [], _SCORES_SCHEMA)

    encoder = ProfileEncoder.fit(train_df)
    train_features = materialize(encoder.transform(train_df))
    smoothing = tune_smoothing(
        train_features, [smoothing for smoothing in SMOOTHING_GRID if smoothing > 0]
    )
    encoder.save(spark, f"{output}/model/encoder")
    VectorNaiveBayesModel.fit(
        train_features, "age_band", NUM_AGE_BANDS, smoothing
    ).save(spark, f"{output}/model/bayes")
    return score_ages(
        profiles.filter(bucketize("age", AGE_BIN_EDGES).isNull()), f"{output}/model"
    )


def score_profile_ages(
    spark: SparkSession, profiles_table: str, model_folder: str
) -> DataFrame:
    """Predict the age band of each assembled profile in a Parquet table using a saved age model."""
    return score_ages(spark.read.parquet(profiles_table), model_folder)


def score_ages(profiles: DataFrame, model_folder: str) -> DataFrame:
    """Predict age bands with a saved model. Stop word removal is skipped because its vocabularies exclude them."""
    spark = profiles.sparkSession
    features_df = ProfileEncoder.load(spark, f"{model_folder}/encoder").transform(
        encode_profiles(lemmatise_profiles(profiles, []))
    )
    model = VectorNaiveBayesModel.load(spark, f"{model_folder}/bayes")
    return model.score(features_df).select(
        "user_id",
        "predicted",
        "probabilities",
        lit(model.smoothing).alias("smoothing"),
        lit(int(model.sizes.sum())).cast("bigint").alias("training_users"),
    )
