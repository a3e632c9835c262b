"""A prefix trie over conversation turns, used to measure how much prefix sharing saves in training or caching.

1. Each turn is hashed to a 128-bit key from its depth, role and text, and a node's id is the XOR of the keys on its
   path. Texts are never shuffled, and every shard computes the same ids independently.
2. Conversations are split into segments of bounded length, which are hash-partitioned into shards by id. This avoids
   skew from common prefixes and very long conversations.
3. Each shard traverses its local trie using vertical bitmaps (see `turn_bitmaps`), and partial nodes are merged by id.
4. A node's values are assigned to the shard of its smallest `conv_id`. A subtree is a contiguous range of a shard's
   traversal, so its total is the difference of two prefix sums, summed across shards. The number of passes does not
   depend on the depth of the trie.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lead,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.execution import settle
from millrace.llm.batches import arrow_schema, iterate_rows, rows_to_batches
from millrace.llm.turn_bitmaps import PARTIAL_NODE_SCHEMA, build_partial_nodes
from millrace.operators.joins import salted_join, union_all
from millrace.operators.ordering import with_window_columns

SHARD_TURNS = 8_192
SEGMENT_TURNS = 256

_SORT_COLUMNS = ["turn", "role", "digest"]
_HASH_HALVES = ("high", "low")
_SUM_COLUMNS = ("n_leaves", "saved_tokens")

# Ids that differ only in this many low bits are grouped into one sorted run before hashing.
_RUN_BITS = 12


class Trie(NamedTuple):
    """The trie's nodes and the terminal node of each conversation.

    Attributes:
        nodes: `node_id`, `parent_id` and `depth`; `conv_id` and `parent_conv_id`, the smallest conversation id in the
            node and in its parent; `n_convs`, `n_children`, and the last turn's `n_tokens`; and the subtree totals
            `n_leaves` and `saved_tokens`, the tokens saved by storing each shared turn only once.
        ends: `node_id` and `conv_id`.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = SHARD_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> Trie:
    """Build the prefix trie from the columns `conv_id` (an integer), `turn`, `role` and `text`; others are ignored.

    Each distinct prefix of turns is a node, under a root at depth 0 that has no text. `conversations` may supply extra
    `conv_id`s, which belong to the root even if they have no turns. `tokens` is a row's token count and defaults to
    the length of its text in UTF-8 bytes.

    Rows are ordered by `turn` (nulls first), then by role and the SHA-256 of the text; duplicate rows count as separate
    turns. A null role or text is treated as empty, texts of any length are compared by digest, and rows with a null
    `conv_id` are dropped. With no conversations, the trie has no nodes. `shard_turns` and `segment_turns` affect only
    the execution plan, not the result.
    """
    token_count = zeroifnull(octet_length("text") if tokens is None else tokens).cast(
        "bigint"
    )
    hashed_turns = settle(
        _with_text_digest(turns, token_count.alias("n_tokens")).drop("text")
    )
    input_dfs = (
        [hashed_turns] if conversations is None else [hashed_turns, conversations]
    )
    conv_ids = (
        union_all(df.select(col("conv_id").cast("bigint")) for df in input_dfs)
        .dropna()
        .distinct()
    )
    roots = conv_ids.withColumns({"depth": lit(0), "n_tokens": lit(0)})
    numbered_turns = union_all(
        [
            with_window_columns(
                hashed_turns, ["conv_id"], _SORT_COLUMNS, place="depth"
            ),
            roots,
        ]
    )

    num_shards = 1 + sum(df.count() for df in input_dfs) // shard_turns
    segments = _split_into_segments(numbered_turns, segment_turns).withColumn(
        "shard", pmod(xxhash64("conv_id", "band"), lit(num_shards))
    )
    schema = arrow_schema(PARTIAL_NODE_SCHEMA)
    partial_nodes = settle(
        segments.groupBy("shard").applyInArrow(
            lambda shard: build_partial_nodes(shard, schema), PARTIAL_NODE_SCHEMA
        )
    )
    merged_nodes = settle(_merge_partial_nodes(partial_nodes))
    sums = _subtree_sums(
        partial_nodes,
        union_all(
            [
                merged_nodes.select("home.*", *_SUM_COLUMNS),
                _cross_shard_contributions(partial_nodes, merged_nodes, segment_turns),
            ]
        ),
    )
    nodes = _with_parent_and_child_count(merged_nodes.drop("home", *_SUM_COLUMNS)).join(
        sums, "node_id"
    )
    columns = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_SUM_COLUMNS,
        "n_tokens",
    ]
    ends = partial_nodes.select("node_id", explode("ends").alias("conv_id"))
    return Trie(nodes.select("node_id", "parent_id", *columns), ends)


def with_node_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn from the trie's input rows. Both are null for the root."""
    numbered_turns = with_window_columns(
        _with_text_digest(turns), ["conv_id"], _SORT_COLUMNS, place="depth"
    )
    return nodes.join(
        numbered_turns.select("conv_id", "depth", "role", "text"),
        ["conv_id", "depth"],
        "left",
    )


def describe_trie(trie: Trie) -> DataFrame:
    """Return each node's statistics and `ends_sha256`, the digest of the sorted, comma-separated ids that end there.

    Hashing is sequential, so each node's ids are streamed through one task as pre-sorted, concatenated runs.
    """
    schema_ddl = "node_id binary, ends_sha256 string"
    schema = arrow_schema(schema_ddl)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for node_id, runs in groupby(iterate_rows(batches), itemgetter("node_id")):
            digest = hashlib.sha256(next(runs)["ids"].encode())
            for run in runs:
                digest.update(f",{run['ids']}".encode())
            yield {"node_id": node_id, "ends_sha256": digest.hexdigest()}

    ids_csv = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    runs = trie.ends.groupBy(
        "node_id", shiftright("conv_id", _RUN_BITS).alias("run")
    ).agg(ids_csv)
    sorted_runs = runs.repartition("node_id").sortWithinPartitions("node_id", "run")
    digests = sorted_runs.mapInArrow(
        lambda batches: rows_to_batches(compute_digests(batches), schema, lambda _: 0),
        schema_ddl,
    )
    node_stats = trie.nodes.join(digests, "node_id", "left").drop(
        "node_id", "parent_id", "n_tokens"
    )
    return node_stats.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def _with_text_digest(turns: DataFrame, *extra_columns: Column) -> DataFrame:
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    valid_turns = turns.filter(col("conv_id").isNotNull())
    return valid_turns.select(
        col("conv_id").cast("bigint"), "turn", role, text, *extra_columns
    ).withColumn("digest", unhex(sha2("text", 256)))


def _split_into_segments(numbered_turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations every `segment_turns` levels. A segment's `start` is the XOR of all earlier turn keys."""
    hash_halves = (
        xxhash64(lit(half), "depth", "role", "digest").alias(half)
        for half in _HASH_HALVES
    )
    keyed_turns = numbered_turns.select(
        "conv_id", _depth_band(segment_turns), "depth", "n_tokens", *hash_halves
    )
    turns = sort_array(collect_list(struct("depth", "n_tokens", *_HASH_HALVES))).alias(
        "turns"
    )
    segments = keyed_turns.groupBy("conv_id", "band").agg(
        turns, *(bit_xor(half).alias(half) for half in _HASH_HALVES)
    )
    window = Window.partitionBy("conv_id").orderBy("band")
    start = struct(
        *(
            bit_xor(half).over(window).bitwiseXOR(col(half)).alias(half)
            for half in _HASH_HALVES
        )
    )
    return segments.withColumns(
        {"start": start, "is_last": lead("band").over(window).isNull()}
    ).drop(*_HASH_HALVES)


def _depth_band(segment_turns: int) -> Column:
    return expr(f"depth div {segment_turns}").alias("band")


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Aggregate partial nodes across shards. `home` is the node's position in the shard of its smallest `conv_id`."""
    n_convs = F.sum("n_convs")
    return partial_nodes.groupBy("node_id", "parent_id", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        struct(
            *(min_by(name, "conv_id").alias(name) for name in ("shard", "entered"))
        ).alias("home"),
        min_by("n_tokens", "conv_id").alias("n_tokens"),
        n_convs.alias("n_convs"),
        (n_convs == F.sum(size("ends"))).cast("bigint").alias("n_leaves"),
        ((n_convs - 1) * min_by("n_tokens", "conv_id")).alias("saved_tokens"),
    )


def _cross_shard_contributions(
    partial_nodes: DataFrame, merged_nodes: DataFrame, segment_turns: int
) -> DataFrame:
    """At each point where a conversation exits a shard, sum the deeper nodes for which it is the smallest `conv_id`."""
    deeper_nodes = merged_nodes.filter(col("depth") >= segment_turns).groupBy(
        "conv_id", (_depth_band(segment_turns) - 1).alias("band")
    )
    exits = partial_nodes.select(
        "shard",
        "entered",
        _depth_band(segment_turns),
        explode("passing").alias("conv_id"),
    )
    exit_totals = exits.join(
        deeper_nodes.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)),
        ["conv_id", "band"],
        "left",
    )
    window = Window.partitionBy("conv_id").orderBy(desc("band"))
    return exit_totals.select(
        "shard",
        "entered",
        *(F.sum(name).over(window).alias(name) for name in _SUM_COLUMNS),
    )


def _subtree_sums(partial_nodes: DataFrame, contributions: DataFrame) -> DataFrame:
    """Sum the contributions between each node's entry and exit times in each shard's traversal."""
    boundaries = partial_nodes.selectExpr(
        "shard", "node_id", "stack(2, entered, -1, `left`, 1) AS (tick, sign)"
    )
    events = union_all(
        [
            boundaries,
            contributions.withColumnRenamed("entered", "tick").withColumn(
                "sign", lit(0)
            ),
        ]
    )
    window = Window.partitionBy("shard").orderBy("tick", "sign")
    signed_sums = (
        (col("sign") * zeroifnull(F.sum(name).over(window))).alias(name)
        for name in _SUM_COLUMNS
    )
    boundary_sums = events.select("node_id", *signed_sums).filter(
        col("node_id").isNotNull()
    )
    return boundary_sums.groupBy("node_id").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _with_parent_and_child_count(merged_nodes: DataFrame) -> DataFrame:
    """Add `parent_conv_id` and `n_children`. A parent with one conversation has its child's id, so needs no lookup."""
    child_counts = merged_nodes.groupBy("parent_id").count().dropna()
    shared_parents = merged_nodes.filter("n_convs > 1").selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    with_parents = salted_join(
        merged_nodes,
        shared_parents,
        ["parent_id"],
        ["node_id"],
        "left",
        sizes=child_counts,
    )
    with_counts = with_parents.join(
        child_counts.toDF("node_id", "n_children"), "node_id", "left"
    ).fillna(0, ["n_children"])
    return with_counts.withColumn(
        "parent_conv_id", when(col("depth") > 0, coalesce("parent_conv_id", "conv_id"))
    )
