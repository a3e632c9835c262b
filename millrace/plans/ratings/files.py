"""Parse the headerless, `::`-delimited ratings, users and movies files."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    min_by,
    size,
    split,
    when,
)

from millrace.functions.numbers import extract_number
from millrace.operators.joins import join_lookup
from millrace.sources.tables import read_table, save_table
from millrace.workspace import get_job_folder

RATINGS = "ratings.dat"
USERS = "users.dat"
MOVIES = "movies.dat"
FIELDS_BY_FILE = {
    RATINGS: ("user_key", "movie_key", "stars", "rated_seconds"),
    USERS: ("user_key", "gender", "age", "occupation", "zip"),
    MOVIES: ("movie_key", "title", "genres"),
}
SEPARATOR = "::"
RATING_LINE_PATTERN = r"\A[0-9]{1,18}::[0-9]{1,18}::[1-5]::[0-9]{1,18}\z"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RatingFiles:
    """Typed views over a table of `file_name` and `line_text`. The `_key` columns hold IDs as string join keys.

    The user and movie tables grow with the data, so their line count determines the join strategy: small tables
    are broadcast in full, while for large ones only the hot keys are broadcast.
    """

    lines: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "RatingFiles":
        """Create an instance from the `rating_lines` table in `data_dir`."""
        return cls(read_table(spark, data_dir, "rating_lines"))

    def users(self) -> DataFrame:
        """Return one row per user."""
        return self._one_per_key(USERS).withColumns(
            {name: _parse_digits(name, 9).cast("int") for name in ("age", "occupation")}
        )

    def movies(self) -> DataFrame:
        """Return one row per movie."""
        return self._one_per_key(MOVIES)

    def titles(self) -> DataFrame:
        """Return the `title` for each `movie_id` in the movies file."""
        valid_movies = (
            self._records(MOVIES)
            .withColumn("movie_id", _parse_digits("movie_key", 18))
            .dropna(subset="movie_id")
        )
        return valid_movies.groupBy("movie_id").agg(
            min_by("title", "line_text").alias("title")
        )

    def ratings(self) -> DataFrame:
        """Return `user_id`, `movie_id`, `stars` and `rated_seconds` for ratings whose user and movie both exist."""
        matched = records = self._records(RATINGS)
        for file_name, join_key in ((USERS, "user_key"), (MOVIES, "movie_key")):
            lookup_keys = self._records(file_name).select(join_key).distinct()
            matched = join_lookup(
                matched,
                lookup_keys,
                [join_key],
                self._listed,
                "left_semi",
                source=records,
            )
        return matched.select(*_rating_columns())

    def joined(self) -> DataFrame:
        """Return the ratings inner-joined with their user and movie attributes."""
        with_users = join_lookup(
            self._records(RATINGS), self.users(), ["user_key"], self._listed
        )
        joined = join_lookup(with_users, self.movies(), ["movie_key"], self._listed)
        return joined.select(
            *_rating_columns(), *FIELDS_BY_FILE[USERS][1:], *FIELDS_BY_FILE[MOVIES][1:]
        )

    def line_counts(self) -> DataFrame:
        """Count the total and malformed lines in each file. Malformed lines are skipped during parsing."""
        well_formed = coalesce(
            *(
                when(col("file_name") == file_name, _is_well_formed(file_name))
                for file_name in FIELDS_BY_FILE
            )
        )
        return (
            self.lines.filter(col("file_name").isin(*FIELDS_BY_FILE))
            .groupBy("file_name")
            .agg(count("*").alias("lines"), count_if(~well_formed).alias("malformed"))
        )

    @cached_property
    def _listed(self) -> int:
        return self.lines.filter(col("file_name").isin(USERS, MOVIES)).count()

    def _records(self, file_name: str) -> DataFrame:
        return _split_fields(
            self.lines.filter(
                (col("file_name") == file_name) & _is_well_formed(file_name)
            ),
            file_name,
        )

    def _one_per_key(self, file_name: str) -> DataFrame:
        """Deduplicate by ID, keeping the lexicographically smallest line, so joins never duplicate ratings."""
        deduplicated = (
            self._records(file_name)
            .groupBy(FIELDS_BY_FILE[file_name][0])
            .agg(F.min("line_text").alias("line_text"))
        )
        return _split_fields(deduplicated, file_name).drop("line_text")


def ratings_join_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the ratings with their users and movies, and save the counts of skipped malformed lines."""
    return _load(
        RatingFiles.of(spark, data_dir),
        output or get_job_folder(spark, "ratings_join_load", data_dir),
    )


def load_rating_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Read the three raw `.dat` files from `folder`, and join the ratings with their users and movies."""
    lines = spark.read.text(folder).select(
        "_metadata.file_name", col("value").alias("line_text")
    )
    return _load(RatingFiles(lines), output)


def _load(files: RatingFiles, output: str) -> DataFrame:
    for row in (
        save_table(files.line_counts(), f"{output}/line_counts")
        .filter("malformed > 0")
        .collect()
    ):
        logger.warning(
            "Skipped %d malformed lines of %d in %s",
            row.malformed,
            row.lines,
            row.file_name,
        )
    return files.joined()


def _is_well_formed(file_name: str) -> Column:
    if file_name == RATINGS:
        return col("line_text").rlike(RATING_LINE_PATTERN)
    return size(split("line_text", SEPARATOR)) == len(FIELDS_BY_FILE[file_name])


def _split_fields(lines: DataFrame, file_name: str) -> DataFrame:
    fields = split("line_text", SEPARATOR)
    return lines.select(
        "line_text",
        *(
            get(fields, index).alias(name)
            for index, name in enumerate(FIELDS_BY_FILE[file_name])
        ),
    )


def _parse_digits(column: str, max_digits: int) -> Column:
    return extract_number(column, rf"\A([0-9]{{1,{max_digits}}})\z", "bigint")


def _rating_columns() -> list[Column]:
    return [
        col("user_key").try_cast("bigint").alias("user_id"),
        col("movie_key").try_cast("bigint").alias("movie_id"),
        col("stars").try_cast("int").alias("stars"),
        col("rated_seconds").try_cast("bigint").alias("rated_seconds"),
    ]
