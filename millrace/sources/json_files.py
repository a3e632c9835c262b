"""Parse JSON files containing an object keyed by ID or an array of objects, and write JSON Lines datasets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    inline,
    json_object_keys,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from millrace.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def _parse_strict_json(content: ColumnOrName, schema: str) -> Column:
    """Parse `content` as exactly one JSON value, returning null otherwise.

    Spark ignores trailing content after the first value. To reject it, the text is wrapped in both an array and an
    object, since no trailing content is valid in both.
    """
    text = try_validate_utf8(as_column(content).cast("string"))
    is_valid_in_object = json_object_keys(
        concat(lit('{"":'), text, lit("}"))
    ).isNotNull()
    parsed_array = from_json(
        concat(lit("["), text, lit("]")), f"array<{schema}>", _STRICT_JSON_OPTIONS
    )
    return when(is_valid_in_object, get(parsed_array, 0))


def parse_object_array(content: ColumnOrName, record_schema: str) -> Column:
    """Parse a JSON array of objects, returning null if it is malformed. Missing keys become null fields."""
    return _parse_strict_json(content, f"array<struct<{record_schema}>>")


def explode_keyed_records(
    files_df: DataFrame, content_col: str, key_col: str, value_type: str = "string"
) -> DataFrame:
    """Explode the `{id: value}` JSON in `content_col` into one row per ID, with columns `key_col` and `record`.

    By default each record stays a JSON string, so that one invalid record cannot fail the whole file.
    Duplicate IDs keep the last occurrence. A malformed file produces a single row with a null `key_col`.
    """

    def with_index(entry: Column, index: Column) -> Column:
        return struct(
            entry["key"].alias("key"),
            index.alias("place"),
            entry["value"].alias("value"),
        )

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~entry["key"].eqNullSafe(get("_entries", index + 1)["key"])

    sorted_entries = sort_array(
        transform(
            map_entries(_parse_strict_json(content_col, f"map<string, {value_type}>")),
            with_index,
        )
    )
    # The explode stops the optimizer from inlining the expression and reparsing the file for every reference.
    parsed_df = files_df.withColumn("_entries", explode(array(sorted_entries)))
    deduped_entries = coalesce(
        F.filter("_entries", is_last_occurrence), array(lit(None))
    )
    return parsed_df.select(
        *files_df.drop(content_col).columns,
        inline(deduped_entries).alias(key_col, "_place", "record"),
    ).drop("_place")


def write_json(df: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Overwrite `path` with JSON Lines files of at most `rows_per_file` rows each (0 means no limit)."""
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).json(path)
