"""Jobs that run the LLM data operators on the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from millrace.execution import ensure_min_partitions
from millrace.llm.decontamination import find_contamination
from millrace.llm.html_extraction import (
    extract_main_text,
    fit_node_model,
    build_weak_labels,
)
from millrace.llm.jaccard import jaccard_components
from millrace.llm.prefix_trie import build_trie, describe_trie
from millrace.llm.quality import apply_cascade, with_text_metrics, plan_cascade
from millrace.llm.resampling import SamplingConfig, sample_documents, importance_weights
from millrace.llm.sentence_pieces import encode_documents, load_lattice
from millrace.llm.sharding import SHARD_BYTES, shard_rows
from millrace.llm.tables import unique_output_path
from millrace.llm.toxicity import fit_toxicity, score_toxicity
from millrace.llm.url_filters import fit_url_model, classify_urls
from millrace.llm.warc import (
    list_captures,
    pages_to_chunks,
    read_archives,
    write_archives,
)
from millrace.sources.tables import read_table


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Shard the documents into the new directory `output`, and return each written document's shard and byte size."""
    sharding = shard_rows(read_table(spark, data_dir, "documents"), max_bytes=max_bytes)
    written = sharding.write(output or unique_output_path(spark, "document_shards"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return written.rows.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips through decoding."""
    return encode_documents(_read_texts(spark, data_dir), load_lattice(model_path))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, the items it matches and its longest match."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0))
        .cast("bigint")
        .alias("longest_match"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the pages to the new directory `output`, deduplicating payloads, and return the captures read back."""
    output_dir = output or unique_output_path(spark, "archived_pages")
    write_archives(pages_to_chunks(read_table(spark, data_dir, "pages")), output_dir)
    captures = list_captures(read_archives(spark, output_dir)).drop("url")
    return captures.withColumns(
        {name: col(name).cast("bigint") for name in ("page_id", "refers_to")}
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a model fitted on a sample of the pages."""
    pages = read_table(spark, data_dir, "pages")
    model = fit_node_model(build_weak_labels(pages))
    return extract_main_text(ensure_min_partitions(pages), model).select(
        "page_id", "url", "text", "n_chars"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text metrics and flag whether it passes the quality rules."""
    docs = _read_texts(spark, data_dir)
    flagged_docs = apply_cascade(
        with_text_metrics(docs), plan_cascade(docs, measured=True), measured=True
    )
    return flagged_docs.drop("text", "rejected_by")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on 5-word shingles."""
    return jaccard_components(_read_texts(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a deterministic third of the ids are held out from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def resampled_documents(
    spark: SparkSession, data_dir: str, percent: int = 25
) -> DataFrame:
    """Weight each document by its similarity to the benchmark texts, and rank those selected by weighted sampling."""
    weights = importance_weights(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return sample_documents(weights, SamplingConfig(percent)).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def judged_page_urls(
    spark: SparkSession, data_dir: str, rules_table: str, labelled_table: str
) -> DataFrame:
    """Allow or block each page's URL, using a Parquet rules table and a tree model fitted on labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages,
        spark.read.parquet(rules_table),
        fit_url_model(spark.read.parquet(labelled_table)),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the conversation prefix trie, with the text bytes saved by prefix sharing in each subtree."""
    return describe_trie(build_trie(read_table(spark, data_dir, "conversations")))
