"""Chat formatting from an event log: replay each message's events, then render the conversation.

The log has the columns in `EVENT_COLUMNS`. Messages are ordered by `turn` and then `message_id`, nulls last, and the
events of a message are ordered by `seq`. The effect of an event depends on its `kind`:

- `create` and `edit` set the message text, and `regenerate` discards the current response and starts a new one;
- `delta` appends streamed text;
- `delete` marks the message as deleted until a later non-delta event restores it.

Null text is treated as empty. A message takes the last non-null role among its events, defaulting to the empty string.
Events with an unknown or null kind are skipped. Duplicate events are applied once, and distinct events with the same
`seq` are ordered by kind, as listed above, and then by text. Rows with a null `conv_id` form a single conversation.
Other columns are ignored.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    transform,
    when,
)

from millrace.execution import settle
from millrace.llm.batches import arrow_schema, iterate_rows, rows_to_batches
from millrace.llm.chat_template import BOS_TOKEN, parse_turns, render_turn, unescape
from millrace.operators.joins import salted_join

EVENT_COLUMNS = ("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
EVENT_KINDS = ("create", "edit", "regenerate", "delta", "delete")

# Partition the log by conversation and by blocks of this many turns, so very long conversations replay in parallel.
BLOCK_TURNS = 64

# A conversation part ends after the turn that brings it to at least this many characters.
PART_CHARS = 1 << 20

_PART_SCHEMA = "block bigint, part int, n_turns bigint, formatted string, loss_spans array<struct<start: int, end: int>>"
_AUDIT_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_LAST_BLOCK = 2**63 - 1


def format_chats(
    events: DataFrame,
    learn_closing: bool = False,
    block_turns: int = BLOCK_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Replay an event log into its final messages and render them with the chat template.

    The result has `conv_id`, `block`, `part`, `n_turns`, `formatted` and `loss_spans`. A typical conversation is one
    row; a longer one spans several rows, to be concatenated in `block` and `part` order. The loss spans are the
    character ranges of `formatted` to train on: the assistant's messages, plus their end markers if `learn_closing`
    is set. Conversations with no remaining messages are omitted.
    """
    block = coalesce(expr(f"turn div {block_turns}"), lit(_LAST_BLOCK))
    kind_rank = array_position(lit(list(EVENT_KINDS)), col("kind"))
    valid_events = events.select(*EVENT_COLUMNS, block.alias("block")).filter(
        kind_rank > 0
    )
    sort_keys = [
        asc_nulls_last(name)
        for name in ("conv_id", "block", "turn", "message_id", "seq")
    ]
    sorted_df = valid_events.repartition("conv_id", "block").sortWithinPartitions(
        *sort_keys, kind_rank, "text", "role"
    )
    ddl = f"conv_id {events.schema['conv_id'].dataType.simpleString()}, {_PART_SCHEMA}"
    render = partial(
        _render_blocks,
        schema=arrow_schema(ddl),
        learn_closing=learn_closing,
        part_chars=part_chars,
    )
    return _prepend_bos_token(settle(sorted_df.mapInArrow(render, ddl)))


def replay_message_events(events: Iterable[dict]) -> tuple[str, str] | None:
    """Apply one message's events in the given order; return its final role and text, or None if it is deleted."""
    role, chunks, is_deleted = "", [], False
    for event, _ in groupby(events):
        role = role if event["role"] is None else event["role"]
        if event["kind"] != "delta":
            chunks, is_deleted = [], event["kind"] == "delete"
        chunks.append(event["text"] or "")
    return None if is_deleted else (role, "".join(chunks))


def _render_blocks(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    learn_closing: bool,
    part_chars: int,
) -> Iterator[pa.RecordBatch]:
    def generate_parts() -> Iterator[dict]:
        for (conv_id, block), events in groupby(
            iterate_rows(batches), itemgetter("conv_id", "block")
        ):
            messages = (
                replay_message_events(group)
                for _, group in groupby(events, itemgetter("turn", "message_id"))
            )
            for part_index, part in enumerate(
                _render_parts(filter(None, messages), learn_closing, part_chars)
            ):
                yield {"conv_id": conv_id, "block": block, "part": part_index} | part

    return rows_to_batches(
        generate_parts(), schema, lambda part: len(part["formatted"])
    )


def _render_parts(
    messages: Iterator[tuple[str, str]], learn_closing: bool, part_chars: int
) -> Iterator[dict]:
    while True:
        turns, loss_spans, length = [], [], 0
        for role, text in messages:
            prefix, body, suffix = render_turn(role, text)
            if role == "assistant":
                start = length + len(prefix)
                loss_spans.append(
                    (start, start + len(body) + learn_closing * len(suffix))
                )
            turns.append(prefix + body + suffix)
            length += len(turns[-1])
            if length >= part_chars:
                break
        if not turns:
            return
        yield {
            "n_turns": len(turns),
            "formatted": "".join(turns),
            "loss_spans": loss_spans,
        }


def _prepend_bos_token(parts: DataFrame) -> DataFrame:
    """Prepend `BOS_TOKEN` to each conversation's first part; a rendering task cannot tell which block is first."""
    keyed_df = parts.withColumn("key", struct("conv_id"))
    first_blocks = keyed_df.groupBy("key").agg(F.min("block").alias("first_block"))
    prefix = when(
        (col("block") == col("first_block")) & (col("part") == 0), BOS_TOKEN
    ).otherwise("")
    shift = F.length(prefix)
    spans = transform(
        "loss_spans",
        lambda span: struct(
            (span["start"] + shift).alias("start"), (span["end"] + shift).alias("end")
        ),
    )
    joined_df = salted_join(keyed_df, first_blocks, ["key"], ["block", "part"])
    return joined_df.withColumns(
        {"formatted": concat(prefix, "formatted"), "loss_spans": spans}
    ).select(parts.columns)


def audit_chats(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums of their turns and of the text the model trains on.

    The result has `conv_id`; `n_turns`; `turns_sha256` of each turn's role and text, both followed by a newline;
    `loss_chars` and `loss_sha256` of the unescaped text under the loss mask; and `formatted_chars`. SHA-256 is
    sequential, so a conversation's parts stream through a single task, which holds one part at a time.
    """
    ddl = f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, {_AUDIT_SCHEMA}"
    schema = arrow_schema(ddl)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iterate_rows(batches), itemgetter("conv_id"))
        return rows_to_batches(
            (
                {"conv_id": conv_id} | _audit_conversation(group)
                for conv_id, group in conversations
            ),
            schema,
            lambda _: 0,
        )

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "part")
        .mapInArrow(audit, ddl)
    )


def _audit_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in parse_turns(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
