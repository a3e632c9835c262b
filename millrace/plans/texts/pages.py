"""Count lemmas in HTML pages and extract account handles from page URLs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from millrace.execution import ensure_min_partitions
from millrace.functions.text import link_handle, markup_free_tokens, remove_stop_words
from millrace.operators.terms import count_lemmas
from millrace.sources.tables import read_table

# Common English and German words, plus common URL components.
STOP_WORDS = "the and der die und http https www com".split()


def page_tokens() -> Column:
    """Tokenise the `html` column, removing markup, digits, short words and stop words."""
    return remove_stop_words(markup_free_tokens("html"), STOP_WORDS)


def page_lemmas(pages_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Count lemmas per page, using `dictionary_df` as a lookup table from `form` to `lemma`."""
    return count_lemmas(
        ensure_min_partitions(pages_df.select("page_id", "html")),
        "page_id",
        page_tokens(),
        dictionary_df,
    )


def count_page_lemmas(
    spark: SparkSession, data_dir: str, dictionary_table: str
) -> DataFrame:
    """Lemmatise and count the tokens of every page, using a Parquet table with `form` and `lemma` columns."""
    return page_lemmas(
        read_table(spark, data_dir, "pages"), spark.read.parquet(dictionary_table)
    )


def profile_link_handles(
    spark: SparkSession,
    data_dir: str,
    domains: Sequence[str] = ("example.com", "example.net"),
) -> DataFrame:
    """Validate each page's URL against the allowed `domains` and extract its account handle."""
    handle = link_handle("url", domains)
    return read_table(spark, data_dir, "pages").select(
        "page_id", handle.isNotNull().alias("accepted"), handle.alias("handle")
    )
