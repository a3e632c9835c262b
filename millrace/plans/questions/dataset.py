"""Build a labelled bag-of-words dataset from tagged questions."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, inline_outer, lit, split, zeroifnull

from millrace.execution import materialize, ensure_min_partitions
from millrace.functions.text import ascii_tokens, single_label_index, remove_stop_words
from millrace.operators.terms import Vocabulary, fit_vocabulary, sparse_entries
from millrace.sources.delimited import read_csv
from millrace.sources.json_files import write_json

QUESTION_SCHEMA = "question_id bigint, title string, body string, tag_list string"

# A question's label is the index of its language tag in this tuple.
LANGUAGES = (
    "javascript",
    "java",
    "python",
    "ruby",
    "php",
    "c++",
    "c#",
    "go",
    "scala",
    "swift",
)

VOCABULARY_SIZE = 1000
MIN_DOC_FREQUENCY = 10


def label_and_tokenise(questions: DataFrame) -> DataFrame:
    """Return `question_id`, `label` and `tokens` for the questions tagged with exactly one language."""
    label = single_label_index(split("tag_list", " "), LANGUAGES)
    raw_tokens = concat(ascii_tokens("title"), ascii_tokens("body"))
    tokens = remove_stop_words(
        raw_tokens, StopWordsRemover.loadDefaultStopWords("english")
    )
    labelled_questions = ensure_min_partitions(questions).filter(label.isNotNull())
    return materialize(
        labelled_questions.select(
            "question_id", label.alias("label"), tokens.alias("tokens")
        )
    )


def build_bag_of_words(
    questions: DataFrame, train_df: DataFrame
) -> tuple[DataFrame, Vocabulary]:
    """Replace `tokens` with `features`, a count vector over the most frequent terms in `train_df`."""
    vocabulary = fit_vocabulary(train_df, "tokens", VOCABULARY_SIZE, MIN_DOC_FREQUENCY)
    return (
        vocabulary.counter("tokens", "features").transform(questions).drop("tokens"),
        vocabulary,
    )


def write_dataset(dataset: DataFrame, vocabulary: Vocabulary, output: str) -> None:
    """Write the questions and their sparse term counts as JSON, and save the vocabulary alongside them."""
    write_json(dataset, f"{output}/dataset")
    vocabulary.save(dataset.sparkSession, f"{output}/vocabulary")


def build_question_dataset(
    spark: SparkSession, csv_folder: str, output: str
) -> DataFrame:
    """Build a labelled bag-of-words dataset from questions in multi-line CSV files.

    The result has one row per question and term; a question without terms has one row with index -1.
    """
    questions = label_and_tokenise(read_csv(spark, csv_folder, QUESTION_SCHEMA))
    dataset, vocabulary = build_bag_of_words(questions, questions)
    write_dataset(dataset, vocabulary, output)
    return dataset.select(
        "question_id", "label", inline_outer(sparse_entries("features"))
    ).select(
        "question_id",
        "label",
        coalesce("term_index", lit(-1)).alias("term_index"),
        vocabulary.term("term_index").alias("term"),
        zeroifnull("weight").cast("int").alias("term_count"),
    )
