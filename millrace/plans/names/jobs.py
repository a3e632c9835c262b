"""Reports on yearly files of birth counts by first name and gender."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    substring,
    substring_index,
    when,
)

from millrace.functions.numbers import extract_number
from millrace.operators.joins import broadcast_if_small, salted_join
from millrace.operators.ordering import top_per_group, top_rows
from millrace.sources.delimited import read_csv
from millrace.sources.tables import read_table

NAME_FILE_SCHEMA = "first_name string, gender string, births bigint"
GENDER_COLUMNS = {"F": "female_births", "M": "male_births"}


def parse_yearly_births(raw_df: DataFrame) -> DataFrame:
    """Extract `birth_year` from `file_name` and keep rows with a year, a non-empty name and a positive birth count."""
    year = extract_number("file_name", r"\A[^0-9]*([0-9]{4})(?![0-9])", "int")
    parsed_df = raw_df.select(
        year.alias("birth_year"), "first_name", "gender", "births"
    )
    return parsed_df.filter(
        col("birth_year").isNotNull() & (col("first_name") != "") & (col("births") > 0)
    )


def total_name_files(
    spark: SparkSession, folder: str, splittable: bool = False
) -> DataFrame:
    """Read a folder of headerless CSV files named by year and sum births by year and gender.

    Set `splittable` to split large files across tasks. This is only safe if no name contains a line break.
    """
    csv_df = read_csv(
        spark, folder, NAME_FILE_SCHEMA, header=False, multiLine=not splittable
    )
    raw_df = csv_df.select("*", "_metadata.file_name")
    gender_aggs = (
        F.sum(when(col("gender") == gender, col("births"))).alias(name)
        for gender, name in GENDER_COLUMNS.items()
    )
    return (
        parse_yearly_births(raw_df)
        .groupBy("birth_year")
        .agg(*gender_aggs, F.sum("births").alias("all_births"))
    )


def top_name_trends(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Return yearly birth counts for the `top` most popular names of all time."""
    births = _read_births(spark, data_dir)
    totals = births.groupBy("first_name").agg(F.sum("births").alias("all_time_births"))
    top_names = top_rows(totals, [desc("all_time_births"), "first_name"], top)
    return (
        births.join(broadcast_if_small(top_names, top), "first_name")
        .groupBy("first_name", "birth_year", "place")
        .agg(
            F.sum("births").alias("births"),
            F.max("all_time_births").alias("all_time_births"),
        )
    )


def get_namesake_trends(births: DataFrame, people: DataFrame) -> DataFrame:
    """Return yearly birth counts for each person's first name, labelled as before, during or after their lifetime.

    `people` has the columns `person` (full name), `born` and `died` (null if still alive).
    """
    people_with_first_name = people.withColumn(
        "first_name", substring_index("person", " ", 1)
    )
    matched_births = births.join(
        people_with_first_name.select("first_name").distinct(),
        "first_name",
        "left_semi",
    )
    yearly_totals = matched_births.groupBy("first_name", "birth_year").agg(
        F.sum("births").alias("births")
    )
    year = col("birth_year")
    phase = (
        when(year < col("born"), "before")
        .when(year > col("died"), "after")
        .otherwise("during")
    )
    joined_df = salted_join(
        people_with_first_name, yearly_totals, ["first_name"], ["person"]
    )
    return joined_df.select(
        "person", "birth_year", "first_name", "births", phase.alias("life_phase")
    )


def follow_namesakes(spark: SparkSession, data_dir: str, people_csv: str) -> DataFrame:
    """Return yearly first-name trends for the people in a CSV file with the header `person,born,died`."""
    people = read_csv(
        spark, people_csv, "person string, born int, died int", mode="FAILFAST"
    )
    return get_namesake_trends(_read_births(spark, data_dir), people)


def name_period_leaders(
    spark: SparkSession, data_dir: str, periods: int = 10
) -> DataFrame:
    """Return the top name per gender in each equal-width period. The last period includes any remaining years."""
    births = _read_births(spark, data_dir)
    min_year, max_year = (
        year or 0
        for year in births.agg(F.min("birth_year"), F.max("birth_year")).first()
    )
    width = max((max_year - min_year) // periods, 1)
    period = least(
        floor((col("birth_year") - min_year) / width), lit(periods - 1)
    ).cast("int")
    totals = (
        births.filter(col("gender").isin(*GENDER_COLUMNS))
        .groupBy(period.alias("period_no"), "gender", "first_name")
        .agg(F.sum("births").alias("births"))
    )
    start_year = min_year + col("period_no") * width
    return top_per_group(
        totals, ["period_no", "gender"], [desc("births"), "first_name"], 1
    ).select(
        "period_no",
        "gender",
        start_year.alias("from_year"),
        when(col("period_no") == periods - 1, max_year)
        .otherwise(start_year + width - 1)
        .alias("to_year"),
        "first_name",
        "births",
    )


def name_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of names that account for half of each year's births.

    Names with equal totals are grouped together. A year with n births has fewer than sqrt(2n) distinct totals,
    so its window partition stays small regardless of the number of names.
    """
    births = col("births")
    name_count = col("names")
    totals = (
        _read_births(spark, data_dir)
        .groupBy("birth_year", "first_name")
        .agg(F.sum(births).alias("births"))
    )
    year_window = Window.partitionBy("birth_year")
    cumulative_df = (
        totals.groupBy("birth_year", births)
        .agg(count("*").alias("names"))
        .withColumns(
            {
                "all_births": F.sum(births * name_count).over(year_window),
                "covered": F.sum(births * name_count).over(
                    year_window.orderBy(births.desc())
                )
                - births * name_count,
            }
        )
    )
    names_needed = greatest(
        ceil((col("all_births") - 2 * col("covered")) / (2 * births)), lit(0)
    )
    return cumulative_df.groupBy("birth_year", "all_births").agg(
        F.sum(name_count).alias("name_count"),
        F.sum(least(name_count, names_needed)).alias("names_for_half"),
    )


def name_letter_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each year's births by the name's first letter and, separately, by its last letter."""
    name = lower("first_name")
    letters = create_map(
        lit("first"), substring(name, 1, 1), lit("last"), substring(name, -1, 1)
    )
    return (
        _read_births(spark, data_dir)
        .select("birth_year", explode(letters).alias("side", "letter"), "births")
        .groupBy("birth_year", "side", "letter")
        .agg(F.sum("births").alias("births"))
    )


def _read_births(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_yearly_births(read_table(spark, data_dir, "birth_names"))
