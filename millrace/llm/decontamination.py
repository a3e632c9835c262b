"""Benchmark decontamination using suffix arrays of the training texts.

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it for every
benchmark suffix. Matches are compared word for word, not by hash.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null text has no words.
The benchmark has `item_id` and `text` columns and is deduplicated, then sent to the tasks in blocks of roughly
`block_bytes`. With one block, the corpus is scanned once and never shuffled. Each additional block requires another
scan that materializes only its matches, and a single join attaches all of those matches to the original rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    ifnull,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from millrace.execution import settle
from millrace.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    to_list_array,
    expand_ranges,
    to_struct_array,
    batched_text_udf,
    slice_texts,
)
from millrace.llm.suffix_array import SuffixArray, locate_positions
from millrace.llm.tables import temp_column_name, with_struct_fields
from millrace.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from millrace.operators.joins import join_summary, union_all

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BLOCK_BYTES = 16 << 20

# Maximum number of window occurrences that a task expands in memory at once.
_OCCURRENCES = 1 << 20


@dataclass(frozen=True)
class _Block:
    item_ids: pa.Array
    words: TokenizedTexts


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each row's `text` overlap with the benchmark, replacing any with the same names.

    - `matches`: every maximal exact match that has at least `window` words or covers a whole item, as `start` and
      `length` in document words, `item_id` and `item_start`.
    - `n_words` and `n_hit`: the total word count and the number of words covered by any match.
    - `item_ids`: the sorted IDs of the matched items. An item with a null ID counts toward `n_hit` but is not listed.
    - `contaminated`: whether `n_hit` is positive and at least `percent` percent of `n_words`.

    Rows are evaluated independently, including duplicates. An empty benchmark matches nothing. Each text is indexed in
    full, which takes a few dozen times its size in worker memory.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    match_type = f"struct<start: int, length: int, item_id: {id_type}, item_start: int>"
    return_type = f"struct<n_words: bigint, matches: array<{match_type}>>"
    searches = (
        batched_text_udf(
            partial(_search_shard, block=block, window=window), return_type, shard_bytes
        )("text")
        for block in _blocks(benchmark, block_bytes)
    )
    matches_df = with_struct_fields(docs, next(searches))
    if extra_match_dfs := [
        _materialize_matches_by_digest(docs, search) for search in searches
    ]:
        matches_df = _join_matches(matches_df, union_all(extra_match_dfs))
    matches_df = matches_df.withColumn("matches", sort_array("matches"))
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    overlap_df = matches_df.withColumns(
        {"n_hit": _count_covered_words(col("matches")), "item_ids": item_ids}
    )
    n_hit = col("n_hit")
    return overlap_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= percent * col("n_words"))
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving the input columns."""
    flagged_df = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window, percent
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each benchmark item's longest exact match in the corpus, with no minimum length.

    The result has `item_id`, `length`, `item_start`, `doc_id` and `start`, with lengths and offsets in words. Ties go
    to the earliest match in the item, reported at one of its corpus locations. Items with no match are omitted.
    """
    item_type = benchmark.schema["item_id"].dataType
    doc_type = docs.schema["doc_id"].dataType
    schema = (
        f"item_id {item_type.simpleString()}, length bigint, item_start bigint, "
        f"doc_id {doc_type.simpleString()}, start bigint"
    )
    shard_matches_df = union_all(
        docs.select("doc_id", "text").mapInArrow(
            partial(_find_longest_in_shards, block=block, size=shard_bytes), schema
        )
        for block in _blocks(benchmark, block_bytes)
    )
    best_match = F.min(
        struct(
            (-col("length")).alias("rank"), "length", "item_start", "doc_id", "start"
        )
    )
    return (
        shard_matches_df.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
        .drop("rank")
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_Block]:
    items_df = benchmark.select("item_id", "text").distinct()
    total_bytes = (
        items_df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 8)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(num_blocks):
        block = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        ).toArrow()
        yield _Block(
            block["item_id"].combine_chunks(),
            TokenizedTexts.split(block["text"].combine_chunks(), NON_ALPHANUMERIC),
        )


def _materialize_matches_by_digest(docs: DataFrame, search: Column) -> DataFrame:
    """Materialize each `match` keyed by the `digest` of its text, deduplicated across identical texts."""
    matched_df = with_struct_fields(docs.select("text"), search).filter(
        F.size("matches") > 0
    )
    keyed_df = matched_df.select(sha2("text", 256).alias("digest"), "matches")
    return settle(
        keyed_df.select("digest", explode("matches").alias("match")).distinct()
    )


def _join_matches(docs: DataFrame, matches_df: DataFrame) -> DataFrame:
    digest_col = temp_column_name(docs, "digest")
    extra_col = temp_column_name(docs, "more")
    grouped_df = matches_df.groupBy(col("digest").alias(digest_col)).agg(
        collect_list("match").alias(extra_col)
    )
    joined_df = join_summary(
        docs.withColumn(digest_col, sha2(ifnull("text", lit("")), 256)),
        grouped_df,
        [digest_col],
        "left",
    )
    return joined_df.withColumn(
        "matches", concat("matches", ifnull(extra_col, array()))
    ).drop(digest_col, extra_col)


def _count_covered_words(matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        newly_covered = end - greatest(acc["end"], match["start"])
        return struct(end.alias("end"), (acc["total"] + newly_covered).alias("total"))

    initial_value = struct(lit(0).alias("end"), lit(0).alias("total"))
    return aggregate(matches, initial_value, merge_interval)["total"].cast("bigint")


def _search_shard(texts: pa.Array, block: _Block, window: int) -> pa.Array:
    shard = SuffixArray.build(TokenizedTexts.split(texts, NON_ALPHANUMERIC))
    query = shard.translate(block.words)
    item_idx, item_start = locate_positions(block.words, np.arange(len(query)))
    min_length = np.where(
        item_start == 0, np.minimum(window, block.words.counts[item_idx]), window
    )

    match_starts = [np.empty((2, 0), np.int64)]
    for length, suffixes, low, high in shard.search(query):
        at_min_length = min_length[suffixes] == length
        match_starts += _left_maximal_match_starts(
            shard,
            query,
            suffixes[at_min_length],
            low[at_min_length],
            high[at_min_length],
        )
        if length == window:
            break
    position, suffix = np.unique(np.hstack(match_starts), axis=1)

    length = min_length[suffix]
    active = np.arange(len(suffix))
    while len(active):
        offset = length[active]
        active = active[
            query[suffix[active] + offset] == shard.symbols[position[active] + offset]
        ]
        length[active] += 1

    doc_idx, start = locate_positions(shard.words, position)
    item_ids = block.item_ids.take(item_idx[suffix])
    matches = to_struct_array(
        start=start, length=length, item_id=item_ids, item_start=item_start[suffix]
    )
    return to_struct_array(
        n_words=shard.words.counts,
        matches=to_list_array(np.bincount(doc_idx, minlength=len(texts)), matches),
    )


def _left_maximal_match_starts(
    shard: SuffixArray,
    query: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the occurrences in the given suffix array ranges that cannot be extended to the left."""
    for chunk in slice_by_size(high - low, _OCCURRENCES):
        range_idx, rank = expand_ranges(low[chunk], high[chunk] - low[chunk])
        position = shard.order[rank]
        suffix = suffixes[chunk][range_idx]
        yield np.stack([position, suffix])[
            :, shard.symbols[position - 1] != query[suffix - 1]
        ]


def _find_longest_in_shards(
    batches: Iterator[pa.RecordBatch], block: _Block, size: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in slice_texts(batch["text"], size)
    ):
        shard = SuffixArray.build(TokenizedTexts.split(docs["text"], NON_ALPHANUMERIC))
        length, item_start, position = np.zeros((3, len(block.item_ids)), np.int64)
        for result in shard.search(shard.translate(block.words)):
            item_idx, starts = locate_positions(block.words, result.suffixes)
            item_idx, first_idx = np.unique(item_idx, return_index=True)
            length[item_idx], item_start[item_idx] = result.length, starts[first_idx]
            position[item_idx] = shard.order[result.low[first_idx]]
        doc_idx, start = locate_positions(shard.words, position)
        columns = [
            block.item_ids,
            length,
            item_start,
            docs["doc_id"].take(doc_idx),
            start,
        ]
        yield pa.record_batch(
            columns, ["item_id", "length", "item_start", "doc_id", "start"]
        ).filter(length > 0)
