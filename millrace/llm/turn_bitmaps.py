"""Build the prefix trie for one shard of conversations by intersecting vertical bitmaps (Zaki, 2000).

Each conversation segment is assigned one bit, and each (depth, turn) has a posting bitset of the segments containing
it. Trie nodes are also bitsets: a child is the intersection of its parent with a posting at the next depth, and its
member count is the popcount.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa

# Shard-local data for a trie node. `entered` and `left` are its depth-first search entry and exit times.
# `ends` lists the conversations that end at the node, and `passing` those that continue in their next segment.
PARTIAL_NODE_SCHEMA = (
    "shard bigint, node_id binary, parent_id binary, depth bigint, n_tokens bigint, n_convs bigint, conv_id bigint, "
    "entered int, left int, ends array<bigint>, passing array<bigint>"
)

_UINT64_MASK = 2**64 - 1


def build_partial_nodes(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """Build `PARTIAL_NODE_SCHEMA` rows from segments with `shard`, `conv_id`, `turns`, a `start` node and `is_last`."""
    segments = table.sort_by("conv_id").to_pylist()
    keys = [list(map(_combine_hash_halves, segment["turns"])) for segment in segments]
    postings = defaultdict(int)
    by_length = defaultdict(int)
    by_start = defaultdict(int)
    for i, segment in enumerate(segments):
        by_start[_combine_hash_halves(segment["start"])] |= 1 << i
        by_length[len(keys[i])] |= 1 << i
        for key in keys[i]:
            postings[key] |= 1 << i

    # Stack entries are (node id, depth within the segments, members not yet assigned to a child, output row).
    nodes = []
    dfs_time = 0
    stack = [(start, 0, members, {}) for start, members in sorted(by_start.items())]
    while stack:
        node_id, turn_idx, unassigned, row = stack.pop()
        dfs_time += 1
        if not unassigned:
            row["left"] = dfs_time
            continue
        first_idx = next(_iter_set_bits(unassigned))
        members, child_id, turns = (
            unassigned & postings[keys[first_idx][turn_idx]],
            node_id ^ keys[first_idx][turn_idx],
            segments[first_idx]["turns"],
        )
        ending_segments = [
            segments[i] for i in _iter_set_bits(members & by_length[turn_idx + 1])
        ]
        nodes.append(
            {
                "shard": segments[first_idx]["shard"],
                "node_id": child_id.to_bytes(16),
                "parent_id": node_id.to_bytes(16) if turns[turn_idx]["depth"] else None,
                "depth": turns[turn_idx]["depth"],
                "n_tokens": turns[turn_idx]["n_tokens"],
                "n_convs": members.bit_count(),
                "conv_id": segments[first_idx]["conv_id"],
                "entered": dfs_time,
                "ends": [
                    segment["conv_id"]
                    for segment in ending_segments
                    if segment["is_last"]
                ],
                "passing": [
                    segment["conv_id"]
                    for segment in ending_segments
                    if not segment["is_last"]
                ],
            }
        )
        stack += (node_id, turn_idx, unassigned ^ members, row), (
            child_id,
            turn_idx + 1,
            members & ~by_length[turn_idx + 1],
            nodes[-1],
        )
    return pa.Table.from_pylist(nodes, schema)


def _combine_hash_halves(halves: dict) -> int:
    return (halves["high"] & _UINT64_MASK) << 64 | halves["low"] & _UINT64_MASK


def _iter_set_bits(bitset: int) -> Iterator[int]:
    """Yield the positions of the set bits in ascending order."""
    while bitset:
        lowest_bit = bitset & -bitset
        yield lowest_bit.bit_length() - 1
        bitset ^= lowest_bit
