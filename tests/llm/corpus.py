"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.execution import create_local_dataframe

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def random_words(count: int, seed: int) -> list[str]:
    """Generate random words that rarely repeat, within a list or across seeds."""
    rng = Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=4)) for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit(f"own {name}") for name in (*column_names, "odd.name")}
    )
