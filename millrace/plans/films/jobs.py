"""Jobs that extract film records from saved search result pages and report on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    regexp_replace,
    substring_index,
    when,
    zeroifnull,
)

from millrace.execution import materialize, ensure_min_partitions
from millrace.functions.numbers import (
    bracketed_integer,
    extract_number,
    extract_first_decimal,
    extract_first_integer,
)
from millrace.operators.joins import with_global_aggregates
from millrace.operators.ordering import top_rows
from millrace.sources.delimited import write_csv
from millrace.sources.files import is_in_folder, read_files
from millrace.sources.html import FieldSelector, extract_html_records
from millrace.sources.tables import read_table, save_table
from millrace.workspace import get_job_folder

# Result page format: the character encoding, the film card selector, and the selector for each field in a card.
PAGE_ENCODING = "windows-1251"
CARD_SELECTOR = "div.search_results div.element"
CARD_FIELDS = {
    "name": FieldSelector("p.name a:1"),
    "year": FieldSelector("span.year:1"),
    "caption": FieldSelector("span.gray:1"),
    "director": FieldSelector("i.director a:1"),
    "actors": FieldSelector("span.gray:3 a"),
    "votes": FieldSelector("div.rating:1", attribute="title"),
}
DURATION_PATTERN = r"([0-9]+)[\s\u00a0]мин\z"
MORE_ACTORS_LINK = "..."

GOOD_RATING_THRESHOLD = 6


def parse_film_cards(pages: DataFrame) -> DataFrame:
    """Parse pages into one row per film card. Missing text defaults to ''; missing numbers, except the year, to 0."""

    def field_text(field: str) -> Column:
        return coalesce(get(col("card")[field], 0), lit(""))

    cards = extract_html_records(
        "file_bytes", PAGE_ENCODING, CARD_SELECTOR, CARD_FIELDS
    )
    minutes = extract_number(field_text("caption"), DURATION_PATTERN, "int")
    english_name = regexp_replace(
        regexp_replace(field_text("caption"), DURATION_PATTERN, ""), r",?\s+\z", ""
    )
    return pages.select(
        "file_path", posexplode(cards).alias("position", "card")
    ).select(
        "file_path",
        (col("position") + 1).alias("card_no"),
        field_text("name").alias("name_rus"),
        english_name.alias("name_eng"),
        extract_first_integer(field_text("year")).alias("film_year"),
        zeroifnull(minutes).alias("duration_min"),
        field_text("director").alias("director"),
        array_remove("card.actors", MORE_ACTORS_LINK).alias("main_actors"),
        zeroifnull(
            extract_first_decimal(substring_index(field_text("votes"), "(", 1))
        ).alias("rating"),
        zeroifnull(bracketed_integer(field_text("votes"))).alias("vote_count"),
    )


def film_card_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the crawled result pages into a film table and export it as TSV."""
    return _export_films(
        _read_crawled_films(spark, data_dir),
        output or get_job_folder(spark, "film_card_extract", data_dir),
    )


def extract_film_folder(
    spark: SparkSession, page_folder: str, output: str
) -> DataFrame:
    """Parse a folder of saved `.html` result pages into a film table and export it as TSV."""
    return _export_films(
        parse_film_cards(read_files(spark, page_folder, "*.html")), output
    )


def film_year_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the film table and aggregate film counts, ratings, votes and durations by year."""
    output = output or get_job_folder(spark, "film_year_stats", data_dir)
    films = save_table(_read_crawled_films(spark, data_dir), f"{output}/film_table")
    rating = col("rating")
    votes = col("vote_count")
    duration = when(col("duration_min") > 0, col("duration_min"))
    return (
        films.filter(col("film_year").isNotNull())
        .groupBy("film_year")
        .agg(
            count("*").alias("film_count"),
            count_if(rating >= GOOD_RATING_THRESHOLD).alias("good_count"),
            avg(when(rating > 0, rating)).alias("mean_rating"),
            avg(when(rating > 0, votes)).alias("mean_votes"),
            avg(when(rating >= GOOD_RATING_THRESHOLD, votes)).alias("mean_good_votes"),
            F.min(duration).alias("min_duration"),
            avg(duration).alias("mean_duration"),
            F.max(duration).alias("max_duration"),
        )
    )


def film_top_directors(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Return the top directors by film count among those with more than one film, plus the total director count."""
    films = _read_crawled_films(spark, data_dir).filter(col("director") != "")
    directors = materialize(
        films.groupBy("director").agg(count("*").alias("film_count"))
    )
    top_directors = top_rows(
        directors.filter(col("film_count") > 1), [desc("film_count"), "director"], top
    )
    return with_global_aggregates(top_directors, directors, all_directors=count("*"))


def _read_crawled_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_film_cards(
        ensure_min_partitions(
            read_table(spark, data_dir, "crawl_files").filter(
                is_in_folder("films", ".html")
            )
        )
    )


def _export_films(films: DataFrame, output: str) -> DataFrame:
    saved_films = save_table(films, f"{output}/film_table")
    write_csv(saved_films, f"{output}/films", sep="\t")
    return saved_films
