"""Rank terms by TF-IDF weight for individual documents and document classes."""

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, lit, posexplode, when

from millrace.execution import ensure_min_partitions
from millrace.functions.text import word_tokens
from millrace.operators.terms import (
    Vocabulary,
    top_weighted_terms,
    top_terms_per_group,
    sparse_entries,
    with_tfidf,
)
from millrace.sources.tables import read_table, save_table
from millrace.workspace import get_job_folder


def document_top_terms(
    spark: SparkSession, data_dir: str, terms: int = 10_000, top: int = 25
) -> DataFrame:
    """Return the terms with the highest TF-IDF weight in each document."""
    tfidf_df, vocabulary = with_tfidf(
        _read_tokenised_documents(spark, data_dir, "doc_id"), "tokens", terms
    )
    top_terms = top_weighted_terms("weights", vocabulary, top)
    ranked_df = tfidf_df.select(
        "doc_id", posexplode(top_terms).alias("position", "entry")
    )
    return ranked_df.select(
        "doc_id", (col("position") + 1).alias("place"), "entry.term", "entry.weight"
    )


def class_top_terms(
    spark: SparkSession,
    data_dir: str,
    terms: int = 1000,
    top: int = 25,
    least_weight: float = 0.1,
) -> DataFrame:
    """Return the terms with the highest mean TF-IDF weight in each language and in the whole corpus."""
    tfidf_df, vocabulary = with_tfidf(
        _read_tokenised_documents(spark, data_dir, "lang"), "tokens", terms
    )
    expanded_df = _expand_to_lang_and_corpus(tfidf_df)
    return top_terms_per_group(
        expanded_df, ["grouping_kind", "lang"], "weights", vocabulary, top, least_weight
    )


def bigram_weights(
    spark: SparkSession, data_dir: str, output: str | None = None, terms: int = 5000
) -> DataFrame:
    """Save the sparse bigram TF-IDF matrix and its vocabulary, and return the stored entries."""
    output = output or get_job_folder(spark, "bigram_weights", data_dir)
    bigrams_df = NGram(n=2, inputCol="tokens", outputCol="bigrams").transform(
        _read_tokenised_documents(spark, data_dir, "doc_id")
    )
    tfidf_df, vocabulary = with_tfidf(bigrams_df, "bigrams", terms)
    vocabulary.save(spark, f"{output}/vocabulary")
    matrix_df = save_table(tfidf_df.select("doc_id", "weights"), f"{output}/matrix")
    bigram = Vocabulary.load(spark, f"{output}/vocabulary").term("term_index")
    entries_df = matrix_df.select("doc_id", inline(sparse_entries("weights")))
    return entries_df.select("doc_id", bigram.alias("bigram"), "weight")


def _read_tokenised_documents(
    spark: SparkSession, data_dir: str, key_col: str
) -> DataFrame:
    documents_df = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select(key_col, "text")
    )
    return documents_df.select(key_col, word_tokens("text").alias("tokens"))


def _expand_to_lang_and_corpus(df: DataFrame) -> DataFrame:
    """Emit each row once for the corpus group (with `lang` set to '') and once for its language, if not null."""
    exploded_df = df.withColumn("grouping_kind", explode(lit(["class", "corpus"])))
    lang = when(col("grouping_kind") == "corpus", "").otherwise(col("lang"))
    return exploded_df.withColumn("lang", lang).dropna(subset="lang")
