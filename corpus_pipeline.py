"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and tokenise.

Each stage takes the session, the previous stage's output and the data directory. All stages but the last preserve the
input columns, including extra ones. Empty input produces empty output. No stage truncates very long texts; the three
middle stages need worker memory of a few dozen times the size of the longest text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from millrace.execution import ensure_min_partitions
from millrace.llm.decontamination import decontaminate
from millrace.llm.jaccard import drop_near_duplicates
from millrace.llm.passages import remove_repeated_passages
from millrace.llm.quality import filter_quality
from millrace.llm.sentence_pieces import encode_documents, load_lattice
from millrace.llm.tables import unique_output_path
from millrace.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null, empty and short texts.

    Rows are evaluated independently, so duplicate rows are either all kept or all dropped.
    """
    return filter_quality(ensure_min_partitions(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, one row per id. Rows with no words or no id are kept."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, update `n_chars`, and drop documents that lose all words.

    The remaining text is kept regardless of length, since it is clean and unique. Null texts, empty texts and rows
    without an id pass through unchanged. Rows that share an id are deduplicated to the one whose text sorts last.
    """
    cleaned = remove_repeated_passages(
        ensure_min_partitions(docs).select("doc_id", "text", struct("*").alias("row"))
    )
    has_removals = col("n_removed_words") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(has_removals, length("text")).otherwise(col("row.n_chars"))
        )
    return (
        cleaned.filter(~has_removals | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def benchmark_overlap(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")
    )


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row into `doc_id`, `n_tokens`, `token_ids` and `round_trip` (whether decoding is lossless).

    Null and empty texts produce no tokens. Duplicate rows are each encoded.
    """
    return encode_documents(ensure_min_partitions(docs), load_lattice())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_overlap", benchmark_overlap),
    ("sentence_pieces", sentence_pieces),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, writing each result to a new subdirectory of `output` and reading it back."""
    output_dir = output or unique_output_path(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
