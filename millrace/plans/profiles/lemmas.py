"""Stop word removal, lemmatisation and TF-IDF weighting for profile text fields."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, length, lit

from millrace.execution import run_concurrently, materialize
from millrace.functions.text import markup_free_tokens
from millrace.operators.joins import union_all
from millrace.operators.terms import sparse_entries, with_lemmas, with_tfidf
from millrace.plans.profiles.assembly import INTEREST_FIELDS, profile_assembly
from millrace.workspace import get_job_folder

TEXT_COLUMNS = ("posts", *INTEREST_FIELDS)
VOCAB_SIZE_PER_FIELD = 1000
MIN_LEMMA_LENGTH = 3

# Spark's built-in Snowball stop word lists to load, plus extra function words and URL fragments.
STOP_WORD_LANGUAGES = ("english", "russian", "german")
EXTRA_STOP_WORDS = (
    "can will just don now http https www com youtube youtu goo это свой ещё мой весь днём твой наш ваш тот этот"
).split()


def default_stop_words() -> list[str]:
    """Return the Snowball stop words for `STOP_WORD_LANGUAGES`, plus `EXTRA_STOP_WORDS`."""
    snowball_words = (
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    )
    return [*snowball_words, *EXTRA_STOP_WORDS]


def lemmatise_profiles(
    profiles: DataFrame,
    stop_words: Sequence[str] | None = None,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Replace each text column with an ordered array of its lemmas. Without a dictionary, tokens are used as is."""
    remover = StopWordsRemover(
        inputCols=[f"{column}_words" for column in TEXT_COLUMNS],
        outputCols=list(TEXT_COLUMNS),
        stopWords=default_stop_words() if stop_words is None else list(stop_words),
        caseSensitive=True,
    )
    tokenised = profiles.withColumns(
        {
            f"{column}_words": markup_free_tokens(column, shortest=1)
            for column in TEXT_COLUMNS
        }
    )
    tokens = remover.transform(tokenised.drop(*TEXT_COLUMNS)).select(profiles.columns)
    if dictionary is not None:
        tokens = with_lemmas(materialize(tokens), "user_id", TEXT_COLUMNS, dictionary)
    return tokens.withColumns(
        {
            column: F.filter(column, lambda lemma: length(lemma) >= MIN_LEMMA_LENGTH)
            for column in TEXT_COLUMNS
        }
    )


def compute_lemma_tfidf(
    profiles: DataFrame,
    stop_words: Sequence[str] | None = None,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Compute the TF-IDF `weight` per user, `text_field` and `lemma`, for each field's most frequent lemmas."""
    lemmas = materialize(
        lemmatise_profiles(
            profiles.select("user_id", *TEXT_COLUMNS), stop_words, dictionary
        )
    )

    def compute_field_tfidf(column: str) -> DataFrame:
        weighted, vocabulary = with_tfidf(lemmas, column, VOCAB_SIZE_PER_FIELD)
        entries = weighted.select(
            "user_id",
            lit(column).alias("text_field"),
            inline(sparse_entries("weights")),
        )
        return entries.select(
            "user_id",
            "text_field",
            vocabulary.term("term_index").alias("lemma"),
            "weight",
        )

    return union_all(
        run_concurrently(profiles.sparkSession, compute_field_tfidf, TEXT_COLUMNS)
    )


def weigh_profile_lemmas(
    spark: SparkSession,
    data_dir: str,
    dictionary_table: str | None = None,
    stop_words: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute TF-IDF weights for all profile text fields, using an optional Parquet table of `form` and `lemma`."""
    output = output or get_job_folder(spark, "weigh_profile_lemmas", data_dir)
    dictionary = spark.read.parquet(dictionary_table) if dictionary_table else None
    return compute_lemma_tfidf(
        profile_assembly(spark, data_dir, output), stop_words, dictionary
    )
