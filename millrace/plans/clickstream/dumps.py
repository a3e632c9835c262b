"""Jobs on raw dump files: headerless four-column TSV, usually gzipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, get, lit, size, split

from millrace.execution import cached
from millrace.plans.clickstream.pairs import carry_over
from millrace.sources.catalog import (
    create_database,
    create_table,
    set_table_location,
    get_database_name,
    overwrite_table,
    register_external_table,
)
from millrace.sources.delimited import UNQUOTED_TSV_OPTIONS

DUMP_SCHEMA = "referrer string, page_title string, link_type string, click_count bigint"


def read_dump(spark: SparkSession, path: str, splittable: bool = False) -> DataFrame:
    """Read dump files, which use no quoting or escaping. Empty fields are read as null.

    With `splittable`, an uncompressed file can be split across tasks, but all-null rows are skipped.
    """
    return (
        spark.read.schema(DUMP_SCHEMA).options(**_get_csv_options(splittable)).csv(path)
    )


def _get_csv_options(splittable: bool) -> dict[str, str]:
    return UNQUOTED_TSV_OPTIONS | {"multiLine": str(not splittable)}


def load_click_tables(
    spark: SparkSession,
    external_folder: str,
    managed_folder: str,
    output: str,
    namespace: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Register one month's dump as an external table and load another month's into a managed table.

    Returns the union of both tables, with `table_kind` identifying the source. For `splittable`, see `read_dump`.
    """
    database = namespace or get_database_name("clickstream", output)
    external_table = f"{database}.external_clicks"
    managed_table = f"{database}.managed_clicks"
    create_database(spark, database, f"{output}/warehouse")
    register_external_table(
        spark,
        external_table,
        DUMP_SCHEMA,
        external_folder,
        "csv",
        _get_csv_options(splittable),
    )
    create_table(spark, managed_table, DUMP_SCHEMA, comment="One month of clicks")
    # Spark cannot create a managed table in a non-empty location. Storing the data outside the default location
    # lets a later application rerun this job even if its catalog starts empty.
    set_table_location(spark, managed_table, f"{output}/warehouse/clicks")
    overwrite_table(read_dump(spark, managed_folder, splittable), managed_table)
    return (
        spark.table(external_table)
        .select(lit("external").alias("table_kind"), "*")
        .union(spark.table(managed_table).select(lit("managed"), "*"))
    )


def join_mixed_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Sum the clicks of the target pairs when the pair list and the dump files share one folder.

    Lines with two non-empty fields are target pairs, lines with four are click records, and the rest are dropped.
    File names are ignored, and the pair list can be of any size.
    """
    fields = col("fields")
    lines = spark.read.text(folder).select(
        array_remove(split("value", "\t"), "").alias("fields")
    )
    pair = split(get(fields, 0), " ", 2)
    target_pairs = lines.filter(size(fields) == 2).select(
        get(pair, 0).alias("referrer"), get(pair, 1).alias("page_title")
    )
    clicks = lines.filter(size(fields) == 4).select(
        get(fields, 0).alias("referrer"),
        get(fields, 1).alias("page_title"),
        get(fields, 3).try_cast("bigint").alias("click_count"),
    )
    with cached(lines):
        return carry_over(
            clicks.filter(col("click_count").isNotNull()), target_pairs, output
        )
