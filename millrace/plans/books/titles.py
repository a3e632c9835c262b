"""Prediction of an order line's segment from the book title alone, including for books with no order history."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    lower,
    posexplode,
    zeroifnull,
)

from millrace.execution import materialize
from millrace.functions.text import word_tokens
from millrace.ml.bayes import TermNaiveBayesModel
from millrace.plans.books.orders import read_order_lines
from millrace.plans.books.segments import FEATURES, assign_segments
from millrace.workspace import get_job_folder

NUM_SEGMENTS = 4


def book_title_segment_model(
    spark: SparkSession, data_dir: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Fit a naive Bayes model on book titles and return the probability of each segment for each title."""
    title_counts = _count_segment_lines_by_title(
        read_order_lines(spark, data_dir), segments
    )
    model = TermNaiveBayesModel.fit(
        title_counts, "title", word_tokens("title"), "segment_lines", segments
    )
    return (
        model.score(title_counts, "title", word_tokens("title"))
        .select("*", posexplode("probabilities").alias("segment", "probability"))
        .withColumn("segment_lines", col("segment_lines")[col("segment")])
        .select("title", "segment", "title_lines", "segment_lines", "probability")
    )


def book_new_title_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before_year: int = 2024,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Fit segments and a title model on orders before `before_year`, save the model, and score every title."""
    model_folder = (
        f"{output or get_job_folder(spark, 'book_new_title_scoring', data_dir)}/model"
    )
    lines = materialize(
        read_order_lines(spark, data_dir).select("book_name", *FEATURES)
    )
    cutoff = datetime(before_year, 1, 1, tzinfo=UTC).timestamp()
    training_titles = _count_segment_lines_by_title(
        lines.filter(col("unix_time") < cutoff), segments
    )
    TermNaiveBayesModel.fit(
        training_titles, "title", word_tokens("title"), "segment_lines", segments
    ).save(model_folder)
    scored = score_titles(lines, model_folder).join(training_titles, "title", "left")
    return scored.select(
        "title",
        isnull("title_lines").alias("is_new"),
        zeroifnull("title_lines").alias("training_lines"),
        coalesce("segment_lines", array_repeat(lit(0), segments)).alias(
            "segment_lines"
        ),
        "known_terms",
        "probabilities",
        "predicted",
    )


def score_book_titles(
    spark: SparkSession, titles_table: str, model_folder: str
) -> DataFrame:
    """Predict the segment of each distinct `book_name` in a Parquet table using a saved title model."""
    return score_titles(spark.read.parquet(titles_table), model_folder)


def score_titles(books: DataFrame, model_folder: str) -> DataFrame:
    """Score a DataFrame as in `score_book_titles`. Returns no rows if the model was trained on empty data."""
    model = TermNaiveBayesModel.load(books.sparkSession, model_folder)
    titles = books.select(_normalised_title()).filter(lit(any(model.sizes))).distinct()
    predicted_segment = array_position("probabilities", array_max("probabilities")) - 1
    return model.score(titles, "title", word_tokens("title")).withColumn(
        "predicted", predicted_segment.cast("int")
    )


def _normalised_title() -> Column:
    return coalesce(lower("book_name"), lit("")).alias("title")


def _count_segment_lines_by_title(lines: DataFrame, segments: int) -> DataFrame:
    labelled = assign_segments(lines.select("book_name", *FEATURES), segments)
    segment_counts = array(
        *(count_if(col("segment") == segment) for segment in range(segments))
    )
    return materialize(
        labelled.groupBy(_normalised_title()).agg(
            count("*").alias("title_lines"), segment_counts.alias("segment_lines")
        )
    )
