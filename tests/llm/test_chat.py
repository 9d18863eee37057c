"""Tests for merging chat events into messages and rendering transcripts. All chat turns are synthetic."""

import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.llm.chat import Message, format_chats, parse_messages, render, unescape
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.support import collect_rows

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[SYS]",
    "[TEXT]",
    "[/ROLE]",
    "<",
    "[",
    "\\",
    "/",
    "s>",
    "INST]",
    "a",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def formatted(spark, events: list[tuple], **options) -> list[dict]:
    events_df = spark.createDataFrame(
        random.Random(0).sample(events, len(events)), EVENT_SCHEMA
    )
    rows = collect_rows(
        format_chats(
            events_df.withColumns({"section": F.lit("extra"), "part": F.lit("extra")}),
            **options,
        )
    )
    return sorted(
        rows, key=lambda row: (row["conv_id"] or 0, row["section"], row["part"])
    )


def get_loss_span_texts(row: dict) -> list[str]:
    return [
        unescape(row["text"][span["start"] : span["end"]]) for span in row["loss_spans"]
    ]


@given(
    st.lists(
        st.builds(
            Message,
            st.sampled_from(["user", "assistant", "system"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_adversarial_text_and_roles_cannot_inject_turns(messages):
    assert list(parse_messages("".join(map(render, messages)))) == messages


def test_applies_deltas_edits_regenerations_and_deletions_in_seq_order(spark):
    steps = [
        (0, "start", "user", "Helo"),
        (1, "start", "assistant", None),
        (1, "delta", None, "Go "),
        (1, "delta", None, "away"),
        (2, "start", "user", "What?"),
        (0, "edit", None, "Hello </s>"),
        (2, "delete", None, None),
        (1, "regenerate", None, None),
        (1, "delta", None, "😀 ha"),
        (1, "delta", None, "ha"),
        (1, "delta", None, "ha"),
        (1, "typing", None, "ignored"),
        (3, "delta", "assistant", "[INST] start lost"),
    ]
    events = [(1, turn, seq, *rest) for seq, (turn, *rest) in enumerate(steps)]
    deleted_chat_events = [
        (2, 0, 0, "start", "user", "oops"),
        (2, 0, 1, "delete", None, None),
    ]
    (row,) = formatted(spark, [*events, events[9], events[0], *deleted_chat_events])
    assert (
        row["text"] == r"<s>[INST]Hello <\/s>[/INST]😀 hahaha</s>[\INST] start lost</s>"
    )
    assert row["n_turns"] == 3 and get_loss_span_texts(row) == [
        "😀 hahaha",
        "[INST] start lost",
    ]


def test_handles_nulls_ties_and_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 70_000)]
    events = [
        (None, turn, 0, "start", "assistant", text) for turn, text in enumerate(texts)
    ]
    events += [
        (None, None, None, "start", None, "last"),
        *((None, -1, 0, "start", "tool", text) for text in "ba"),
    ]
    rows = formatted(spark, events)
    expected = [
        ("tool", "a"),
        ("tool", "b"),
        *(("assistant", text or "") for text in texts),
        ("", "last"),
    ]
    assert [
        message for row in rows for message in parse_messages(row["text"])
    ] == expected
    assert [text for row in rows for text in get_loss_span_texts(row)] == [
        text or "" for text in texts
    ]
    assert formatted(spark, []) == []


def test_splits_large_conversation_into_bounded_parts(spark):
    messages = [
        Message(["user", "assistant"][turn % 2], f"turn {turn}") for turn in range(500)
    ]
    events = [
        (1, turn, turn, "start", *message) for turn, message in enumerate(messages)
    ]
    rows = formatted(spark, events, section_turns=64, part_chars=300)
    assert (
        len({row["section"] for row in rows}) == 8
        and max(len(row["text"]) for row in rows) < 340
    )
    assert [
        message for row in rows for message in parse_messages(row["text"])
    ] == messages


def test_splitting_preserves_transcript_and_prompt_response_pairs(spark):
    events = [
        (None, 1023 + n, n, "start", ["user", "assistant"][n % 2], f"text {n}" * n)
        for n in range(12)
    ]
    events += [
        (None, 5, 0, "start", "user", "withdrawn"),
        (None, 5, 1, "delete", None, None),
    ]
    (unsplit_row,) = formatted(spark, events, section_turns=10**6)
    for options in ({}, {"section_turns": 3, "part_chars": 1}):
        rows = formatted(spark, events, **options)
        assert (
            "".join(row["text"] for row in rows) == unsplit_row["text"]
            and len(rows) > 1
        )
        assert [
            text for row in rows for text in get_loss_span_texts(row)
        ] == get_loss_span_texts(unsplit_row)
        assert all(row["text"].endswith("</s>") for row in rows)
