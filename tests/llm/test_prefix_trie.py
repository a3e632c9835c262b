from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import size, split

from millrace.execution import create_local_dataframe
from millrace.llm.prefix_trie import build_trie, describe_trie, with_node_texts
from millrace.llm.queries import conversation_prefixes
from tests.llm.corpus import with_clashing_columns
from tests.support import as_tuples, assert_same_rows, run_sql

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(conversations):
    """Return the expected `describe_trie` rows for a mapping of conversation ID to (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved = defaultdict(int)
    rows = []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids = ids_by_prefix[node]
        leaf_counts[node] += not child_counts[node]
        if node:
            saved[node] += (len(conv_ids) - 1) * len(node[-1][1].encode())
            for totals, amount in (
                (child_counts, 1),
                (leaf_counts, leaf_counts[node]),
                (saved, saved[node]),
            ):
                totals[node[:-1]] += amount
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        stats = (
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
            saved[node],
            sha256(terminal_ids.encode()).hexdigest(),
        )
        rows.append(
            (
                conv_ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                *stats,
            )
        )
    return rows


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return create_local_dataframe(spark, Random(1).sample(rows, len(rows)), TURN_SCHEMA)


@pytest.mark.parametrize(
    ("shard_turns", "segment_turns"), [(100_000, 256), (60, 256), (200, 3)]
)
def test_trie_matches_reference_regardless_of_sharding(
    spark, shard_turns, segment_turns
):
    # Synthetic turns. A third of the conversations are identical, and their IDs span many ID ranges.
    rng = Random(5)
    choices = [("user", "a"), ("user", "bé"), ("assistant", "a"), ("usera", "")]
    conversations = {
        conv_id: (
            rng.choices(choices, [8, 2, 1, 1], k=rng.randrange(12))
            if conv_id % 3
            else choices
        )
        for conv_id in rng.sample(range(-20_000, 20_000), 400)
    }
    ids_df = create_local_dataframe(spark, zip(conversations), "conv_id int")
    trie = build_trie(
        make_turns_df(spark, conversations),
        ids_df,
        shard_turns=shard_turns,
        segment_turns=segment_turns,
    )
    assert_same_rows(describe_trie(trie), reference_trie(conversations))


def test_handles_long_conversations_that_diverge_late(spark):
    common = [("user", str(i % 7)) for i in range(1500)]
    conversations = {
        3: common,
        1: [*common[:1200], ("user", "other")],
        2: common[:700],
        4: common,
    }
    assert_same_rows(
        describe_trie(build_trie(make_turns_df(spark, conversations))),
        reference_trie(conversations),
    )


def test_handles_edge_case_rows(spark):
    # Synthetic turns.
    long_text = "ü" * 3_000_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
        (3, 0, "user", "b"),
        (3, 0, "assistant", "z"),
        (None, 0, "user", "lost"),
    ]
    turns_df = with_clashing_columns(
        create_local_dataframe(spark, rows, TURN_SCHEMA), "depth", "digest", "n_tokens"
    )
    prefix = [("", ""), ("user", long_text)]
    expected = {
        1: prefix,
        2: [*prefix, ("user", long_text)],
        3: [("assistant", "z"), ("user", "b")],
    }
    assert_same_rows(describe_trie(build_trie(turns_df)), reference_trie(expected))
    assert describe_trie(build_trie(turns_df.limit(0))).count() == 0


def test_conversations_can_be_reconstructed_from_nodes(spark):
    # Synthetic turns.
    conversations = {
        1: [("user", "a b"), ("assistant", "c")],
        2: [("user", "a b"), ("assistant", "d")],
    }
    turns_df = make_turns_df(spark, conversations)
    trie = build_trie(turns_df, tokens=size(split("text", " ")))
    nodes = {
        bytes(row.node_id): row
        for row in with_node_texts(trie.nodes, turns_df).collect()
    }
    for terminal in trie.ends.collect():
        node, path = nodes[bytes(terminal.node_id)], []
        while node.parent_id:
            node, path = nodes[bytes(node.parent_id)], [(node.role, node.text), *path]
        assert path == conversations.pop(terminal.conv_id) and node.saved_tokens == 2
    assert not conversations


def test_job_reads_all_conversations(spark, medium_dir):
    conversations = defaultdict(list)
    for conv_id, *turn in as_tuples(
        run_sql(
            medium_dir, "SELECT conv_id, role, text FROM conversations ORDER BY turn"
        )
    ):
        conversations[conv_id].append(tuple(turn))
    assert_same_rows(
        conversation_prefixes(spark, medium_dir), reference_trie(conversations)
    )
