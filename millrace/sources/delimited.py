"""CSV and TSV I/O, with options that round-trip strings losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType

_SHARED_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# A Unicode noncharacter that does not occur in real text, used to disable options for which Spark requires a value.
_SENTINEL_CHAR = "\ufdd0"

# An unquoted empty field is null and a quoted one is ''. Spark only distinguishes them if `nullValue` matches neither.
QUOTED_CSV_OPTIONS = {
    **_SHARED_OPTIONS,
    "header": "true",
    "multiLine": "true",
    "nullValue": _SENTINEL_CHAR,
}

# Quotes and backslashes are treated as literal characters. `multiLine` preserves rows containing only tabs,
# which the line-based reader would skip as blank.
UNQUOTED_TSV_OPTIONS = {
    "sep": "\t",
    "quote": _SENTINEL_CHAR,
    "lineSep": "\n",
    "multiLine": "true",
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str | bool
) -> DataFrame:
    """Read CSV files with a header, quotes escaped by doubling, and multiline quoted fields.

    `options` override the defaults, e.g. `sep="::"`, `header=False` or `nullValue="NA"`. Pass
    `multiLine=False` if no field contains a newline, so that Spark can split large files across tasks.
    """
    return (
        spark.read.schema(schema).options(**{**QUOTED_CSV_OPTIONS, **options}).csv(path)
    )


def write_csv(df: DataFrame, path: str, **options: str | bool) -> None:
    """Overwrite `path` with CSV files that include a header. Nested columns are serialized as JSON."""
    json_columns = {
        field.name: to_json(field.name)
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    }
    writer = df.withColumns(json_columns).write.mode("overwrite")
    writer.options(**{**_SHARED_OPTIONS, "header": "true", **options}).csv(path)
