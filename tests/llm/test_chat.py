"""Tests for chat formatting and auditing. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.execution import create_local_dataframe
from millrace.llm.chat import audit_chats, format_chats
from millrace.llm.chat_template import (
    BOS_TOKEN,
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
)
from tests.llm.corpus import random_text, with_clashing_columns

LOG_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
FRAGMENTS = [*CONTROL_STRINGS, "\\", "<", "[", "/", "s>", "INST]", " ", "\n", "😀"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def turns_of(parts_df):
    """Concatenate each conversation's formatted parts and parse them back into turns."""
    texts = {}
    for part in parts_df.orderBy("block", "part").collect():
        texts[part.conv_id] = texts.get(part.conv_id, "") + part.formatted
    assert all(text.startswith(BOS_TOKEN) for text in texts.values())
    return {conv_id: list(parse_turns(text)) for conv_id, text in texts.items()}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant", "other"])
            | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    assert (
        list(
            parse_turns(
                BOS_TOKEN + "".join("".join(render_turn(*turn)) for turn in turns)
            )
        )
        == turns
    )
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_rejects_text_outside_turns():
    with pytest.raises(ValueError, match="character 3"):
        list(parse_turns("<s>stray"))


def test_merges_out_of_order_events_into_final_messages(spark):
    events = [
        (0, "create", "user", "Wat is 2+2?"),
        (1, "create", "assistant", ""),
        (1, "delta", None, "Five"),
        (0, "edit", None, "What is 2+2?"),
        (1, "regenerate", None, None),
        (2, "create", "user", "Never mind"),
        (1, "delta", None, "Four <"),
        (1, "delta", None, "/s>😀"),
        (1, "delta", None, "!"),
        (1, "delta", None, "!"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (1, "rating", "user", "good"),
    ]
    log_rows = [
        (1, turn, 0, seq, *event) for seq, (turn, *event) in enumerate(events)
    ] * 2
    Random(1).shuffle(log_rows)
    log_df = create_local_dataframe(spark, log_rows, LOG_SCHEMA).repartition(3)
    [chat] = format_chats(log_df).collect()
    assert (
        chat.formatted == "<s>[INST] What is 2+2? [/INST][ASST] Four <\\/s>😀!!</s>"
        and chat.n_turns == 2
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "Four <\\/s>😀!!"
    ]
    assert format_chats(log_df, learn_closing=True).first().loss_spans[0].end == len(
        chat.formatted
    )


def test_handles_edge_case_events(spark):
    long_text = random_text(300_000, 1)
    log_rows = [
        (None, None, None, None, "create", "user", "last"),
        (None, 5, 2, 0, "delta", None, None),
        (None, 5, 1, 0, "delta", "tool", "b"),
        (None, 5, 1, 0, "create", "tool", "z"),
        (None, 5, 1, 0, "delta", "tool", "a"),
        (2, -100, 0, 0, "create", "assistant", long_text),
        (3, 0, 0, 0, None, "user", "skipped"),
        (4, 0, 0, 0, "delete", "user", None),
    ]
    log_df = with_clashing_columns(
        create_local_dataframe(spark, log_rows, LOG_SCHEMA), "block", "formatted", "key"
    )
    expected = {
        None: [("tool", "zab"), ("", ""), ("user", "last")],
        2: [("assistant", long_text)],
    }
    assert turns_of(format_chats(log_df)) == expected
    assert audit_chats(format_chats(log_df.limit(0))).count() == 0


def test_long_conversation_is_split_into_parts_and_audited_as_one(spark):
    turns = [(("user", "assistant")[i % 2], f"[INST] {i}") for i in range(3000)]
    log_df = create_local_dataframe(
        spark,
        [(1, i, 0, 0, "create", *turn) for i, turn in enumerate(turns, 70)],
        LOG_SCHEMA,
    )
    parts_df = format_chats(log_df, part_chars=200)
    assert parts_df.count() > 300 and turns_of(parts_df) == {1: turns}
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    expected_audit = (
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
    assert audit_chats(parts_df).first()[:5] == (1, 3000, *expected_audit)


def test_random_logs_match_sequential_event_replay(spark):
    rng, events, messages = Random(4), [], {}
    for seq in range(3000):
        message_key = (
            rng.randrange(20),
            rng.choice([0, 1, 2, 63, 64, 700]),
            rng.randrange(2),
        )
        kind = rng.choice(
            ["create", "delta", "delta", "delta", "edit", "regenerate", "delete"]
        )
        role = rng.choice(["user", "assistant", None])
        text = rng.choice([None, "", *FRAGMENTS])
        events += [(*message_key, seq, kind, role, text)] * rng.choice([1, 1, 2])
        message = messages.setdefault(
            message_key, {"role": "", "text": "", "deleted": False}
        )
        message["role"] = role or message["role"]
        message["text"] = message["text"] * (kind == "delta") + (text or "")
        message["deleted"] = message["deleted"] if kind == "delta" else kind == "delete"
    expected = {}
    for (conv_id, *_), message in sorted(messages.items()):
        expected.setdefault(conv_id, []).extend(
            [] if message["deleted"] else [(message["role"], message["text"])]
        )
    assert (
        turns_of(
            format_chats(
                create_local_dataframe(
                    spark, rng.sample(events, len(events)), LOG_SCHEMA
                )
            )
        )
        == expected
    )
