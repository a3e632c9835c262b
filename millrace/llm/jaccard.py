"""An exact Jaccard self-join on word shingles, using vertical partitioning.

Shingles are ordered by their 64-bit hashes, and the hash range is partitioned into fragments. A document's shingles
in one fragment form a segment. The overlap of two documents is counted per fragment and summed per pair.

Five lossless filters prune the candidate pairs:

1. Singleton filter: a document with enough unique shingles in the leading fragments cannot match and is pruned early.
2. Exact deduplication: documents with identical shingle sets form a class, represented by its smallest id.
3. Prefix filter: matching documents share one of the rarest shingles of both, followed by enough shingles for
   their sizes.
4. Connectivity filter: when computing components, pairs that are already connected are skipped, so a cluster of
   near-duplicates needs only as many comparisons as it has members.
5. Bitmap filter: each segment has a parity bitmap, and the Hamming distance of two bitmaps is a lower bound on the
   number of differing shingles. This rejects pairs that only share boilerplate inside the join, before they are
   materialized.

Words are runs of characters other than ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
width yields one shingle of all its words. A null text or one without words has no shingles and matches nothing. Rows
with the same integer `doc_id` are deduplicated, keeping the maximum text; rows with a null `doc_id` are ignored.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from millrace.execution import only_last_checkpoint, settle
from millrace.llm.batches import to_list_array, to_struct_array, batched_text_udf
from millrace.llm.tables import deduplicate_by_doc_id, with_struct_fields
from millrace.llm.words import TokenizedTexts, ngram_hashes
from millrace.operators.components import connected_components
from millrace.operators.joins import salt_keys, salted_join, split_by_bitmap_filter

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# A shingle's fragment is the signed value of the leading bits of its hash.
FRAGMENT_BITS = 3
_FRAGMENTS = range(-(1 << FRAGMENT_BITS - 1), 1 << FRAGMENT_BITS - 1)


@dataclass(frozen=True)
class JaccardLinks:
    """The result of `find_jaccard_links`.

    Attributes:
        members: one row per document with `doc_id`, `n_shingles` and `class_id`, the smallest id with the same set.
        links: one row per matching pair of classes, with `class_a` < `class_b`, `overlap` and `jaccard`.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class _CandidateIndex:
    """The index used for candidate generation, built by the singleton filter and exact deduplication.

    Attributes:
        loners: `doc_id` and `size` of the singletons, the documents known to have no match.
        sets: `doc_id`, `size` and `digest` of all other documents.
        classes: the `class_id` and document `count` for each `digest`.
        shared: the `doc_id`, `size` and shared `shingles`, rarest first, of each class that may have a match.
    """

    loners: DataFrame
    sets: DataFrame
    classes: DataFrame
    shared: DataFrame
    threshold: Fraction

    def members(self, class_lookup: DataFrame) -> DataFrame:
        """Return every document with its shingle count and the `class_id` of its digest in `class_lookup`."""
        joined = salted_join(
            self.sets, class_lookup, ["digest"], ["doc_id"], sizes=self.classes
        )
        class_id = when(col("size") > 0, col("class_id")).otherwise(col("doc_id"))
        all_docs = joined.select("doc_id", "size", class_id).union(
            self.loners.select("doc_id", "size", "doc_id")
        )
        return all_docs.toDF("doc_id", "n_shingles", "class_id")

    def prefixes(self) -> DataFrame:
        """Return each class's prefix: the shingles that could be the first it shares with a matching class.

        `reach` is the size of the largest set it could match if that shingle is the first shared one.
        """
        numer, denom = self.threshold.as_integer_ratio()
        count = size("shingles").cast("bigint")
        prefix_length = count - expr(f"({numer} * size + {denom - 1}) div {denom}") + 1
        entries = posexplode(F.slice("shingles", 1, prefix_length.cast("int"))).alias(
            "place", "shingle"
        )
        exploded = self.shared.select("doc_id", "size", count.alias("count"), entries)
        return exploded.selectExpr(
            "shingle",
            "doc_id",
            "size",
            f"{numer + denom} * (count - place) div {numer} - size AS reach",
        )

    def with_parities(self, df: DataFrame) -> DataFrame:
        """Add `parities`, one bitmap per fragment, and `private`, the number of shingles unique to the row's class."""
        bitmaps = transform(
            lit(list(_FRAGMENTS)),
            lambda fragment: _parity_bitmap(_fragment_shingles(fragment)),
        )
        n_private = col("size") - size("shingles")
        referenced = self.shared.join(
            df.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        return df.join(
            settle(
                referenced.select(
                    "doc_id", bitmaps.alias("parities"), n_private.alias("private")
                )
            ),
            "doc_id",
        )

    def parities_agree(self) -> Column:
        """Return whether a pair can still meet the threshold, given its parity bitmaps and unique shingle counts."""
        left = col("parities")
        right = col("other_parities")
        hamming_distances = (
            bit_count(left[i].bitwiseXOR(right[i])) for i in range(len(_FRAGMENTS))
        )
        min_differences = sum(hamming_distances, col("private") + col("other_private"))
        numer, denom = self.threshold.as_integer_ratio()
        return (denom + numer) * min_differences <= (denom - numer) * (
            col("size") + col("other_size")
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Sum the per-fragment overlap of each (`doc_id`, `other_id`) pair and keep pairs that meet the threshold."""
        pairs = settle(candidates.select("doc_id", "other_id").distinct())
        other_sets = _rename_as_other(self.shared).join(
            pairs.select("other_id").distinct(), "other_id", "left_semi"
        )
        pairs, other_sets = salt_keys(pairs, other_sets, ["other_id"], ["doc_id"])
        other_segments = _explode_segments(other_sets).withColumnRenamed(
            "segment", "other_segment"
        )
        joined = _explode_segments(pairs.join(self.shared, "doc_id")).join(
            other_segments, ["other_id", "_salt", "fragment"]
        )
        totals = joined.groupBy("doc_id", "other_id").agg(
            F.sum(size(array_intersect("segment", "other_segment"))).alias("overlap"),
            F.max(col("size") + col("other_size")).alias("sizes"),
        )
        numer, denom = self.threshold.as_integer_ratio()
        overlap = col("overlap")
        union = col("sizes") - col("overlap")
        matches = totals.filter(denom * overlap >= numer * union)
        return settle(
            matches.select(
                "doc_id", "other_id", "overlap", (overlap / union).alias("jaccard")
            )
        )


def find_jaccard_links(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> JaccardLinks:
    """Find every pair of distinct shingle sets whose Jaccard similarity is at least `threshold`.

    A cluster of near-duplicates has quadratically many such pairs; `jaccard_components` avoids enumerating them.
    """
    index = _build_index(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), width, threshold
    )
    prefixes = index.prefixes()
    postings = index.with_parities(prefixes)
    shingle_counts = prefixes.groupBy("shingle").count()
    pairs = salted_join(
        postings,
        _rename_as_other(postings),
        ["shingle"],
        ["doc_id"],
        sizes=shingle_counts,
    )
    links = index.verify(
        pairs.filter(
            _passes_size_filter()
            & (col("doc_id") < col("other_id"))
            & index.parities_agree()
        )
    )
    return JaccardLinks(
        index.members(index.classes),
        links.toDF("class_a", "class_b", "overlap", "jaccard"),
    )


def jaccard_components(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the document's connected component.

    Each text is shingled in one piece, which takes a few dozen times its size in worker memory.
    """
    return _compute_components(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), width, threshold
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each component, plus rows with a null id, preserving all columns."""
    unique_docs = deduplicate_by_doc_id(docs)
    with only_last_checkpoint():
        components = _compute_components(
            unique_docs.select("doc_id", "text"), width, threshold
        )
        duplicates = settle(
            components.filter(col("doc_id") != col("component_id")).select("doc_id")
        )
    possible_duplicates, non_duplicates = split_by_bitmap_filter(
        unique_docs, duplicates, "doc_id"
    )
    deduplicated = non_duplicates.unionByName(
        possible_duplicates.join(duplicates, "doc_id", "left_anti")
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated)


def _compute_components(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    index = _build_index(docs, width, threshold)
    labels = _label_components(index.verify(_hub_candidate_pairs(index.prefixes())))
    cross_links = index.verify(_cross_component_pairs(index, labels))
    if not cross_links.isEmpty():
        labels = _label_components(
            cross_links.select("doc_id", "other_id").union(labels)
        )
    labelled = index.classes.join(
        labels.toDF("class_id", "component"), "class_id", "left"
    )
    component_lookup = labelled.select(
        "digest", coalesce("component", "class_id").alias("class_id")
    )
    return index.members(component_lookup).withColumnRenamed("class_id", "component_id")


def _fragment_shingles(fragment: Column | int) -> Column:
    return F.filter(
        "shingles", lambda shingle: shiftright(shingle, 64 - FRAGMENT_BITS) == fragment
    )


def _explode_segments(df: DataFrame) -> DataFrame:
    """Explode `shingles` into one row per non-empty `fragment`, with that fragment's shingles in `segment`."""
    segments = (
        struct(
            lit(fragment).alias("fragment"),
            _fragment_shingles(fragment).alias("segment"),
        )
        for fragment in _FRAGMENTS
    )
    return (
        df.select("*", inline(array(*segments)))
        .drop("shingles")
        .filter(size("segment") > 0)
    )


def _parity_bitmap(segment: Column) -> Column:
    """Build a 64-bit parity bitmap in which each shingle toggles the bit indexed by its lowest six bits."""

    def toggle_bit(bitmap: Column, shingle: Column) -> Column:
        bit = call_function(
            "shiftleft", lit(1).cast("bigint"), shingle.bitwiseAND(63).cast("int")
        )
        return bitmap.bitwiseXOR(bit)

    return aggregate(segment, lit(0).cast("bigint"), toggle_bit)


def _label_components(links: DataFrame) -> DataFrame:
    edges = links.select(
        lit(0).alias("graph"), col("doc_id").alias("src"), col("other_id").alias("dst")
    )
    return connected_components(edges).select(col("node").alias("doc_id"), "component")


def _rename_as_other(df: DataFrame) -> DataFrame:
    renames = {
        name: f"other_{name}"
        for name in ("size", "reach", "component", "parities", "private")
    }
    return df.withColumnsRenamed({"doc_id": "other_id", **renames})


def _passes_size_filter() -> Column:
    return (col("size") <= col("other_reach")) & (col("other_size") <= col("reach"))


def _select_hub(*fields: str) -> Column:
    """Select a shingle's hub: the document with the largest `reach - size`, and so the likeliest to match the rest."""
    return F.min(
        struct((col("size") - col("reach")).alias("rank"), "doc_id", *fields)
    ).alias("hub")


def _hub_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    hubs = (
        prefixes.groupBy("shingle")
        .agg(_select_hub("size", "reach"))
        .select("shingle", "hub.*")
    )
    pairs = salted_join(prefixes, _rename_as_other(hubs), ["shingle"], ["doc_id"])
    return pairs.filter(_passes_size_filter() & (col("doc_id") != col("other_id")))


def _cross_component_pairs(index: _CandidateIndex, labels: DataFrame) -> DataFrame:
    """Return the candidate pairs that are still in different components after the hub pass.

    At least one document of each such pair is outside the component of the shingle's hub.
    """
    component = coalesce("component", "doc_id")
    labelled = (
        index.prefixes()
        .join(labels, "doc_id", "left")
        .withColumn("component", component)
    )
    shingle_stats = labelled.groupBy("shingle").agg(
        _select_hub("component"),
        F.count("*").alias("count"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        (F.min("component") != F.max("component")).alias("contested"),
    )
    cross_component_shingles = settle(
        shingle_stats.filter(col("contested") & (col("count") > 2))
    )
    within_size_bounds = (col("size") <= col("most_reach")) & (
        col("reach") >= col("least_size")
    )
    postings = settle(
        salted_join(
            labelled,
            cross_component_shingles,
            ["shingle"],
            ["doc_id"],
            sizes=shingle_stats,
        )
        .filter(within_size_bounds & (col("doc_id") != col("hub.doc_id")))
        .select(
            *labelled.columns, (col("component") != col("hub.component")).alias("stray")
        )
    )
    shingle_counts = postings.groupBy("shingle").count()
    postings = index.with_parities(postings)
    pairs = salted_join(
        postings,
        _rename_as_other(postings.filter("stray").drop("stray")),
        ["shingle"],
        ["doc_id"],
        sizes=shingle_counts,
    )
    is_canonical_order = ~col("stray") | (col("doc_id") < col("other_id"))
    is_cross_component = col("component") != col("other_component")
    return pairs.filter(
        _passes_size_filter()
        & is_cross_component
        & is_canonical_order
        & index.parities_agree()
    )


def _build_index(docs: DataFrame, width: int, threshold: float) -> _CandidateIndex:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1] and width must be positive")
    ratio = Fraction(threshold).limit_denominator(10_000)
    singletons = settle(_find_singletons(docs, width, ratio))
    sets = settle(
        _shingle_sets(
            docs.join(singletons, "doc_id", "left_anti"), width, _FRAGMENTS[-1]
        )
    )

    classes = settle(
        sets.groupBy("digest").agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("count")
        )
    )
    representatives = sets.join(
        classes.select(col("class_id").alias("doc_id")), "doc_id", "left_semi"
    )
    return _CandidateIndex(
        singletons,
        sets.drop("shingles"),
        classes,
        settle(_shared_shingles(representatives, ratio)),
        ratio,
    )


def _find_singletons(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Find documents that the leading fragments alone prove to have no match, the majority in most corpora.

    At most 1 - threshold of a matching document's shingles are unique to it, so about 1.5 times that share is scanned.
    """
    leading_fragments = _FRAGMENTS[: 1 + int(1.5 * (1 - threshold) * len(_FRAGMENTS))]
    postings = _shingle_sets(docs, width, leading_fragments[-1]).select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*"), F.min("doc_id"), F.min("size")
    )
    unique_by_doc = (
        shingle_stats.toDF("shingle", "holders", "doc_id", "size")
        .filter("holders = 1")
        .groupBy("doc_id", "size")
    )
    max_overlap = col("size") - col("count")
    return (
        unique_by_doc.count()
        .filter(threshold.denominator * max_overlap < threshold.numerator * col("size"))
        .drop("count")
    )


def _shared_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Reduce each set to the shingles it shares with other sets, rarest first, and drop sets with too few to match."""
    postings = sets.select("doc_id", "size", explode("shingles").alias("shingle"))
    shingle_counts = settle(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    shared_postings = salted_join(
        postings, shingle_counts, ["shingle"], ["doc_id"], sizes=shingle_counts
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared = shared_postings.groupBy("doc_id", "size").agg(
        rarest_first.alias("shingles")
    )
    can_meet_threshold = threshold.denominator * size("shingles").cast(
        "bigint"
    ) >= threshold.numerator * col("size")
    return shared.filter(can_meet_threshold)


def _shingle_sets(docs: DataFrame, width: int, last_fragment: int) -> DataFrame:
    """Return the `size` and `digest` of each document's shingle set, and its `shingles` through `last_fragment`."""
    compute_sets = partial(
        _compute_shingle_sets, width=width, last_fragment=last_fragment
    )
    shingle_udf = batched_text_udf(
        compute_sets, "struct<size: bigint, digest: binary, shingles: array<bigint>>"
    )
    return with_struct_fields(docs, shingle_udf("text")).drop("text")


def _compute_shingle_sets(texts: pa.Array, width: int, last_fragment: int) -> pa.Array:
    words = TokenizedTexts.split(texts)
    ngrams = ngram_hashes(words.hashes(), words.left_in_text(), width)
    sizes, digests, selected = [], [], []
    for start, end in pairwise(words.offsets.tolist()):
        shingles = np.sort(ngrams[start:end][: max(1, end - start - width + 1)])
        shingles = np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        selected.append(shingles[shingles >> 64 - FRAGMENT_BITS <= last_fragment])
    shingle_lists = to_list_array(
        np.array([len(shingles) for shingles in selected]), np.concatenate(selected)
    )
    return to_struct_array(
        size=pa.array(sizes), digest=pa.array(digests), shingles=shingle_lists
    )
