"""Build flat user profiles from overlapping crawler dumps of ages, user info, interests and posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    map_filter,
    size,
    struct,
    when,
)

from millrace.execution import materialize, ensure_min_partitions
from millrace.operators.ordering import latest_per_key
from millrace.sources.archives import unpack_archives
from millrace.sources.delimited import write_csv
from millrace.sources.files import is_in_folder, report_unreadable
from millrace.sources.json_files import explode_keyed_records, write_json
from millrace.sources.tables import read_table
from millrace.workspace import get_job_folder

JSON_FOLDERS = ("age", "info", "extra")
INTEREST_FIELDS = ("interests", "movies", "music", "tv")

# `personal` is read as a string first, because the crawler writes an empty list when it has no values.
INFO_SCHEMA = (
    "first_name string, last_name string, bdate string, sex int, verified int, relation int, university int, "
    "followers_count bigint, country struct<title: string>, city struct<title: string>, personal string"
)
PERSONAL_SCHEMA = "political int, langs array<string>, religion string, life_main int, smoking int, alcohol int"
EXTRA_SCHEMA = ", ".join(f"{name} string" for name in INTEREST_FIELDS)

USERS_PER_FILE = 500


def extract_user_posts(files: DataFrame) -> DataFrame:
    """Return one row per archive, archive member and user, with the user's non-empty posts joined by newlines.

    An unreadable archive or member produces one row with a null `user_id`.
    """
    members = unpack_archives(
        files.filter(is_in_folder("profiles/posts", ".tar.gz")), ".json"
    )
    non_empty_posts = F.filter(coalesce("record", array()), lambda text: text != "")
    records = explode_keyed_records(members, "member_bytes", "user_id", "array<string>")
    return records.withColumns(
        {
            "post_count": size(non_empty_posts),
            "posts": array_join(non_empty_posts, "\n"),
        }
    ).drop("record")


def filter_readable_records(records: DataFrame, output: str) -> DataFrame:
    """Report unreadable files, identified by a null `user_id`, and return the remaining records."""
    records = materialize(records)
    source_columns = [
        name for name in ("file_path", "member_name") if name in records.columns
    ]
    report_unreadable(
        records.filter(col("user_id").isNull()).select(*source_columns),
        f"{output}/unreadable",
    )
    return records.filter(col("user_id").isNotNull())


def assemble_profiles(
    files: DataFrame, output: str, needs_age: bool = True
) -> DataFrame:
    """Build one flat profile per user from their latest record in each folder.

    Users must have non-empty posts and a record in every folder; the age record is optional if `needs_age` is false.
    Records from all folders are unioned and aggregated by user, which takes one shuffle and no join.
    """
    record_type = coalesce(
        *(
            when(is_in_folder(f"profiles/{folder}", ".json"), folder)
            for folder in JSON_FOLDERS
        )
    )
    json_records = explode_keyed_records(
        files.withColumn("kind", record_type).dropna(subset="kind"),
        "file_bytes",
        "user_id",
    )
    posts = (
        extract_user_posts(files)
        .withColumn("kind", lit("posts"))
        .withColumnRenamed("posts", "record")
        .drop("post_count")
    )
    records = filter_readable_records(
        json_records.unionByName(posts, allowMissingColumns=True), output
    )

    def latest_record(folder: str) -> Column:
        timestamped_record = struct("saved_at", "file_path", "member_name", "record")
        return F.max(when(col("kind") == folder, timestamped_record)).alias(folder)

    users = records.groupBy("user_id").agg(
        *map(latest_record, (*JSON_FOLDERS, "posts"))
    )
    users = users.dropna(
        subset=[name for name in users.columns if needs_age or name != "age"]
    )
    parsed = users.filter(col("posts.record") != "").withColumns(
        {
            "info": from_json("info.record", INFO_SCHEMA),
            "extra": from_json("extra.record", EXTRA_SCHEMA),
        }
    )
    return parsed.withColumn(
        "personal", from_json("info.personal", PERSONAL_SCHEMA)
    ).select(
        "user_id",
        "info.first_name",
        "info.last_name",
        col("age.record").try_cast("double").alias("age"),
        "info.bdate",
        "info.sex",
        col("info.country.title").alias("country"),
        col("info.city.title").alias("city"),
        "info.relation",
        "info.university",
        "personal.*",
        "info.verified",
        *(
            coalesce(col("extra")[name], lit("")).alias(name)
            for name in INTEREST_FIELDS
        ),
        col("posts.record").alias("posts"),
    )


def post_bundle_unpack(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the post archives, concatenate each user's posts, and write the result as small JSON files."""
    output = output or get_job_folder(spark, "post_bundle_unpack", data_dir)
    posts = filter_readable_records(
        extract_user_posts(read_profile_files(spark, data_dir, "profiles/posts/")).drop(
            "saved_at"
        ),
        output,
    )
    write_json(posts, f"{output}/posts", USERS_PER_FILE)
    return posts


def profile_assembly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble flat user profiles from the four kinds of dumps, and export them as CSV."""
    output = output or get_job_folder(spark, "profile_assembly", data_dir)
    profiles = materialize(
        assemble_profiles(read_profile_files(spark, data_dir), output)
    )
    write_csv(profiles, f"{output}/profiles")
    return profiles


def profile_field_extract(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("first_name", "last_name", "bdate", "followers_count"),
    output: str | None = None,
) -> DataFrame:
    """Extract `fields` from each user's latest info record as strings, without requiring a schema for them."""
    files = read_profile_files(spark, data_dir, "profiles/info/").filter(
        is_in_folder("profiles/info", ".json")
    )
    output = output or get_job_folder(spark, "profile_field_extract", data_dir)
    records = filter_readable_records(
        explode_keyed_records(files, "file_bytes", "user_id"), output
    )
    selected_fields = map_filter(
        from_json("record", "map<string, string>"), lambda key, _: key.isin(*fields)
    )
    latest_records = latest_per_key(records, ["user_id"], ["saved_at", "file_path"])
    return latest_records.select(
        "user_id", explode(selected_fields).alias("field", "value")
    )


def read_profile_files(
    spark: SparkSession, data_dir: str, prefix: str = "profiles/"
) -> DataFrame:
    """Read the crawler's files whose paths start with `prefix`."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "crawl_files").filter(
            col("file_path").startswith(prefix)
        )
    )
