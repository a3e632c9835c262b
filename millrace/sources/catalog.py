"""Helpers for managing databases and tables in the session catalog. Hive support is not required."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.session import session_setting
from millrace.sources.folders import Folder
from millrace.workspace import short_digest


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _location_clause(spark: SparkSession, path: str) -> str:
    # Qualify the path, since the catalog resolves relative paths against its warehouse directory.
    return f"LOCATION {_quote_literal(str(Folder(spark, path)))}"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist, storing its managed tables under `location`."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {_location_clause(spark, location)}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    file_format: str = "parquet",
    *,
    location: str | None = None,
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    comment: str = "",
    replace: bool = False,
) -> None:
    """Create a table if it does not exist, or drop and recreate it if `replace` is set.

    Passing `location` creates an external table, which reads any existing files and leaves them intact when dropped.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_quote_identifier(name)}")
    columns_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({columns_ddl}) USING {_quote_identifier(file_format)}"
    ]
    if options:
        options_sql = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({options_sql})")
    if partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        )
    if location:
        Folder(spark, location).create()
        clauses.append(_location_clause(spark, location))
    spark.sql(" ".join([*clauses, f"COMMENT {_quote_literal(comment)}"]))


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: str,
    location: str,
    file_format: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Register an external table over existing files and return it.

    Raises FileNotFoundError if `location` is missing, rather than creating an empty table.
    """
    if not Folder(spark, location).exists():
        raise FileNotFoundError(f"There is nothing to register at {location}.")
    create_table(
        spark,
        name,
        schema,
        file_format,
        location=location,
        options=options,
        replace=True,
    )
    return spark.table(name)


def set_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Change the location of an unpartitioned table without moving any files."""
    Folder(spark, location).create()
    spark.sql(
        f"ALTER TABLE {_quote_identifier(name)} SET {_location_clause(spark, location)}"
    )


def _insert(rows: DataFrame, table: str, overwrite_mode: str) -> None:
    spark = rows.sparkSession
    # `insertInto` resolves columns by position and reads the overwrite mode only from the session config.
    with session_setting(
        spark, "spark.sql.sources.partitionOverwriteMode", overwrite_mode
    ):
        rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


def overwrite_table(rows: DataFrame, table: str) -> DataFrame:
    """Overwrite the entire table and return it."""
    _insert(rows, table, "static")
    return rows.sparkSession.table(table)


def overwrite_partitions(rows: DataFrame, table: str) -> DataFrame:
    """Overwrite only the partitions present in `rows` and return the table."""
    _insert(rows, table, "dynamic")
    # If the table was registered over existing files, their partitions are not in the catalog yet.
    rows.sparkSession.catalog.recoverPartitions(table)
    return rows.sparkSession.table(table)


def append_rows(rows: DataFrame, table: str) -> DataFrame:
    """Append rows as new files, leaving existing files untouched, and return the table."""
    rows.select(*rows.sparkSession.table(table).columns).write.insertInto(table)
    return rows.sparkSession.table(table)


def get_database_name(prefix: str, folder: str) -> str:
    """Return a database name suffixed with a hash of `folder`, so warehouses in different folders do not collide."""
    return f"{prefix}_{short_digest(folder)}"
