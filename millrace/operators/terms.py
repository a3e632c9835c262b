"""Vocabularies, bags of words and TF-IDF weights.

A vocabulary has a bounded size, so it can be broadcast to every task. Once it is fitted, documents are
converted to sparse vectors within their partitions, without a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    posexplode,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    transform,
    unwrap_udt,
    when,
)

from millrace.execution import create_local_dataframe
from millrace.functions.columns import ColumnOrName, array_literal, as_column
from millrace.operators.joins import join_lookup, salted_join
from millrace.operators.ordering import top_per_group

_VOCABULARY_SCHEMA = "term_index int, term string, idf double"


def smoothed_idf(num_documents: Column, document_frequency: Column) -> Column:
    """Return the inverse document frequency ln((1 + n) / (1 + df)) + 1, which is positive for every term."""
    return log((1 + num_documents) / (1 + document_frequency)) + 1


@dataclass(frozen=True)
class Vocabulary:
    """Terms in descending order of frequency, with their inverse document frequencies."""

    terms: Sequence[str]
    idf: Sequence[float]

    def counter(self, input_col: str, output_col: str) -> Transformer:
        """Return a transformer that converts a token array to a sparse vector of term counts."""
        # MLlib rejects an empty vocabulary. The empty string is a safe placeholder because it matches no token.
        return CountVectorizerModel.from_vocabulary(
            list(self.terms) or [""], input_col, output_col
        )

    def weigher(self, input_col: str, output_col: str) -> PipelineModel:
        """Return a pipeline that converts a token array to an L2-normalised sparse TF-IDF vector."""
        counts_col = f"{output_col}_counts"
        scaled_col = f"{output_col}_scaled"
        idf = Vectors.dense(list(self.idf) or [1.0])
        return PipelineModel(
            [
                self.counter(input_col, counts_col),
                ElementwiseProduct(
                    scalingVec=idf, inputCol=counts_col, outputCol=scaled_col
                ),
                Normalizer(inputCol=scaled_col, outputCol=output_col),
            ]
        )

    def term(self, index: ColumnOrName) -> Column:
        """Look up the term at a vector index."""
        return get(array_literal(self.terms, "string"), as_column(index))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary as a Parquet table of `term_index`, `term` and `idf`."""
        rows = zip(range(len(self.terms)), self.terms, self.idf, strict=True)
        create_local_dataframe(spark, rows, _VOCABULARY_SCHEMA).coalesce(1).write.mode(
            "overwrite"
        ).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a vocabulary written by `save`."""
        rows = sorted(spark.read.schema(_VOCABULARY_SCHEMA).parquet(path).collect())
        return cls([row.term for row in rows], [row.idf for row in rows])


def fit_vocabulary(
    documents: DataFrame, tokens_col: str, size: int, min_doc_freq: int = 1
) -> Vocabulary:
    """Fit a vocabulary of the `size` most frequent tokens that occur in at least `min_doc_freq` documents.

    Ties are broken by ascending token, so unlike MLlib's fit, the result does not depend on partitioning.
    """
    # Prepending a document's distinct tokens to its token array yields document and term frequencies from one
    # aggregation. A leading null sentinel, which sorts first, counts the documents.
    distinct_tokens = array_prepend(array_distinct("tokens"), lit(None).cast("string"))
    tokens_df = documents.select(
        coalesce(tokens_col, array()).alias("tokens")
    ).withColumn("once", distinct_tokens)
    in_distinct_prefix = col("position") < col("distinct_tokens")
    term_stats = (
        tokens_df.select(
            F.size("once").alias("distinct_tokens"),
            concat("once", "tokens").alias("listed"),
        )
        .select("distinct_tokens", posexplode_outer("listed").alias("position", "term"))
        .groupBy("term")
        .agg(
            count_if(~in_distinct_prefix).alias("occurrences"),
            count_if(in_distinct_prefix).alias("documents"),
        )
        .filter(isnull("term") | (col("documents") >= min_doc_freq))
        .orderBy(isnotnull("term"), desc("occurrences"), "term")
        .take(size + 1)
    )
    idf = [
        math.log((1 + term_stats[0].documents) / (1 + row.documents)) + 1
        for row in term_stats[1:]
    ]
    return Vocabulary([row.term for row in term_stats[1:]], idf)


def with_tfidf(
    documents: DataFrame, tokens_col: str, size: int
) -> tuple[DataFrame, Vocabulary]:
    """Fit a vocabulary on the documents and add their TF-IDF vectors as `weights`."""
    vocabulary = fit_vocabulary(documents, tokens_col, size)
    return vocabulary.weigher(tokens_col, "weights").transform(documents), vocabulary


def fit_idf(documents: DataFrame, tokens: Column, row_weight: Column) -> DataFrame:
    """Compute the `idf` of every `term`, with no vocabulary limit. Each row counts as `row_weight` documents."""
    num_documents = lit(documents.agg(F.sum(row_weight)).first()[0])
    terms = documents.select(
        row_weight.alias("copies"), explode(array_distinct(tokens)).alias("term")
    )
    return terms.groupBy("term").agg(
        smoothed_idf(num_documents, F.sum("copies")).alias("idf")
    )


def compute_term_weights(
    documents: DataFrame, key_cols: Sequence[str], tokens: Column, idf_df: DataFrame
) -> DataFrame:
    """Return one row per document and known term, with the columns of `idf_df` and the TF-IDF `weight`."""
    counts = (
        documents.select(*key_cols, explode(tokens).alias("term"))
        .groupBy(*key_cols, "term")
        .count()
    )
    weight = col("count") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(*key_cols)))
    return (
        join_lookup(counts, idf_df, ["term"], idf_df.count())
        .withColumn("weight", weight / norm)
        .drop("count")
    )


def sparse_entries(vector: ColumnOrName) -> Column:
    """Return a vector's stored entries as an array of `term_index` and `weight` structs."""
    vector_struct = unwrap_udt(as_column(vector))
    indices = coalesce(
        vector_struct["indices"],
        transform(vector_struct["values"], lambda _, index: index),
    )
    entries = arrays_zip(indices, vector_struct["values"])
    return entries.cast("array<struct<term_index: int, weight: double>>")


def top_weighted_terms(
    vector: ColumnOrName, vocabulary: Vocabulary, count: int
) -> Column:
    """Return the top `count` entries of `term` and `weight`, ordered by weight to nine decimals, then by term."""
    sortable_entries = transform(
        sparse_entries(vector),
        lambda entry: struct(
            (-floor(entry["weight"] * 1e9 + 0.5)).alias("rank"),
            vocabulary.term(entry["term_index"]).alias("term"),
            entry["weight"].alias("weight"),
        ),
    )
    return F.slice(sort_array(sortable_entries), 1, count)


def top_terms_per_group(
    documents: DataFrame,
    by: Sequence[str],
    vector_col: str,
    vocabulary: Vocabulary,
    count: int,
    min_weight: float,
) -> DataFrame:
    """Return the top `count` terms of each non-null group by `mean_weight` over all of its documents.

    Weights below `min_weight` are treated as 0, so that a term cannot rank highly on many small weights alone.
    """
    mean_weights = (
        documents.select(*by, inline(sparse_entries(vector_col)))
        .filter(col("weight") >= min_weight)
        .groupBy(*by, "term_index")
        .agg(F.sum("weight").alias("weight"))
        .join(documents.groupBy(*by).count(), list(by))
        .withColumns(
            {
                "term": vocabulary.term("term_index"),
                "mean_weight": col("weight") / col("count"),
            }
        )
    )
    top_terms = top_per_group(
        mean_weights, by, [F.round("mean_weight", 9).desc(), "term"], count
    )
    return top_terms.select(*by, "place", "term", "mean_weight")


def count_lemmas(
    documents: DataFrame, key_col: str, tokens: Column, dictionary: DataFrame
) -> DataFrame:
    """Return the count and 1-based first position of each lemma in each document.

    `dictionary` has the columns `form` and `lemma`. An unmatched token is its own lemma, and a form with
    several lemmas maps to the smallest. The lookup is a join, so the dictionary can be of any size.
    """
    form_counts = (
        documents.select(key_col, posexplode(tokens).alias("position", "form"))
        .groupBy(key_col, "form")
        .agg(F.count("*").alias("occurrences"), F.min("position").alias("position"))
    )
    return (
        _with_lemma(form_counts, key_col, dictionary)
        .groupBy(key_col, "lemma")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            (F.min("position") + 1).alias("first_position"),
        )
    )


def with_lemmas(
    documents: DataFrame, key_col: str, columns: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Lemmatise several token array columns with one dictionary join, preserving token order; see `count_lemmas`."""
    unpivoted = documents.select(
        key_col, posexplode(array(*columns)).alias("column", "tokens")
    )
    forms = unpivoted.select(
        key_col, "column", posexplode("tokens").alias("position", "form")
    )
    indexed_lemma = struct("position", "lemma")
    lemma_arrays = (
        sort_array(collect_list(when(col("column") == index, indexed_lemma)))[
            "lemma"
        ].alias(column)
        for index, column in enumerate(columns)
    )
    joined = documents.drop(*columns).join(
        _with_lemma(forms, key_col, dictionary).groupBy(key_col).agg(*lemma_arrays),
        key_col,
        "left",
    )
    return joined.withColumns({column: coalesce(column, array()) for column in columns})


def _with_lemma(forms: DataFrame, key_col: str, dictionary: DataFrame) -> DataFrame:
    lemmas = dictionary.groupBy("form").agg(F.min("lemma").alias("lemma"))
    return salted_join(forms, lemmas, ["form"], [key_col], "left").withColumn(
        "lemma", coalesce("lemma", "form")
    )
