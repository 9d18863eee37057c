"""Reconstruct chat transcripts from an event log and render them for training with a loss mask.

The chat service logs events rather than final conversations. Each event has a ``conv_id``, the ``turn``
it applies to, a sequence number ``seq``, a ``kind``, a ``role`` and a ``text``:

- ``start`` opens a message with that role, after any earlier messages in the turn.
- ``delta`` appends streamed text to the turn's open message.
- ``edit`` replaces the message text. ``regenerate`` does the same, before the deltas of a new response.
- ``delete`` removes the open message.

The log is partitioned by conversation, sorted, and replayed in one streaming pass. Very long conversations
are split into sections of turns and emitted as multiple rows, so no task buffers a whole one. Concatenating
the rows in order gives the same transcript for any split, and no split separates a prompt from its response.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.llm.columns import limit_arrow_batch_size, whole_text
from tallyline.operators.joins import lookup
from tallyline.session import register_module_by_value
from tallyline.sources.scratch import materialize

register_module_by_value(__name__)

ASSISTANT = "assistant"
# Opening and closing markers for each role. The assistant's text follows the prompt directly.
ROLE_MARKERS = {
    "user": ("[INST]", "[/INST]"),
    "system": ("[SYS]", "[/SYS]"),
    ASSISTANT: ("", "</s>"),
}
OTHER_ROLE_TEMPLATE = "[ROLE]{role}[TEXT]{text}[/ROLE]"
BOS_TOKEN = "<s>"
SCHEMA = "conv_id long, section long, part int, n_turns int, text string, loss_spans array<struct<start int, end int>>"

# Lookahead for a control token, allowing backslashes after its first character.
_CONTROL = r"(?=\\*(?:/?s>|/?(?:INST|SYS|ROLE|TEXT)\]))"
_TO_ESCAPE = re.compile(rf"(?<=[<\[]){_CONTROL}")
_ESCAPE = re.compile(rf"(?<=[<\[])\\{_CONTROL}")
_MARKER_PATTERN = re.compile(r"(</?s>|\[/?(?:INST|SYS|ROLE|TEXT)\])")
_BATCH_ROWS = 64
_EVENT_KINDS = ["start", "edit", "regenerate", "delta", "delete"]


class Message(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    """Escape control tokens with a backslash. Already escaped tokens get another, so escaping is reversible."""
    return _TO_ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    return _ESCAPE.sub("", text)


def render(message: Message) -> str:
    if message.role in ROLE_MARKERS:
        return escape(message.text).join(ROLE_MARKERS[message.role])
    return OTHER_ROLE_TEMPLATE.format(
        role=escape(message.role), text=escape(message.text)
    )


def parse_messages(transcript: str) -> Iterator[Message]:
    """Parse one rendered row back into its exact original messages."""
    role_by_closing_marker = {
        closing: role for role, (_, closing) in ROLE_MARKERS.items()
    }
    segments = _MARKER_PATTERN.split(transcript)
    for content, marker in zip(segments[::2], segments[1::2]):
        if marker == "[TEXT]":
            role_by_closing_marker["[/ROLE]"] = unescape(content)
        elif marker in role_by_closing_marker:
            yield Message(role_by_closing_marker[marker], unescape(content))


def _replay_turn_events(events: Iterable[dict]) -> Iterator[Message]:
    """Replay a turn's events and yield its final messages. If no message is open, a missing ``start`` is assumed."""
    role, fragments = None, []
    for event, _ in groupby(events):
        kind = event["kind"]
        if kind == "start" and role is not None:
            yield Message(role, "".join(fragments))
        if kind != "delta" or role is None:
            fragments = []
        if kind == "start" or role is None:
            role = event["role"]
        if kind == "delete":
            role = None
        fragments.append(event["text"])
    if role is not None:
        yield Message(role, "".join(fragments))


def _render_section(
    events: Iterable[dict], prefix: str, part_chars: int
) -> Iterator[dict]:
    """Yield rows of whole messages, splitting after ``part_chars`` but never between a prompt and its response."""
    rendered = []
    spans = []
    length = len(prefix)
    previous_role = None
    for _, turn_events in groupby(events, itemgetter("turn")):
        for message in _replay_turn_events(turn_events):
            if (
                rendered
                and length >= part_chars
                and not message.role == ASSISTANT != previous_role
            ):
                yield {
                    "n_turns": len(rendered),
                    "text": prefix + "".join(rendered),
                    "loss_spans": spans,
                }
                rendered, spans, length, prefix = [], [], 0, ""
            rendered.append(render(message))
            start = length
            length = length + len(rendered[-1])
            previous_role = message.role
            if message.role == ASSISTANT:
                spans.append(
                    {"start": start, "end": length - len(ROLE_MARKERS[ASSISTANT][1])}
                )
    if rendered:
        yield {
            "n_turns": len(rendered),
            "text": prefix + "".join(rendered),
            "loss_spans": spans,
        }


def _assign_sections(events: DataFrame, section_turns: int) -> DataFrame:
    """Add a zero-based ``section`` to each event. Sections start at the first prompt of each block of turn numbers.

    A turn with a delete event may end up empty, so it cannot start a section or be all that precedes one.
    Only blocks from conversations that are split are materialized and joined, which keeps the lookup small.
    """
    events = events.selectExpr("*", f"coalesce(turn, {2**63 - 1}) AS at")
    events = events.selectExpr(
        "*", f"struct(conv_id, at DIV {section_turns} AS n) AS block"
    )
    preceding_blocks = (
        Window.partitionBy("block.conv_id")
        .orderBy("block.n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = (
        events.groupBy("block", "at")
        .agg(
            F.expr("bool_and(kind != 'delete') AS stays"),
            F.expr(f"bool_and(role != '{ASSISTANT}') AS is_prompt"),
        )
        .groupBy("block")
        .agg(
            F.expr("min(IF(stays AND is_prompt, at, NULL)) AS cut"),
            F.expr("bool_or(stays) AS has_message"),
        )
        .select(
            "block",
            F.when(F.bool_or("has_message").over(preceding_blocks), F.col("cut")).alias(
                "cut"
            ),
        )
        .withColumn("earlier_cuts", F.count("cut").over(preceding_blocks))
        .where("cut IS NOT NULL OR earlier_cuts > 0")
    )
    return lookup(events, materialize(boundaries), "block").selectExpr(
        "* EXCEPT (at, block, cut, earlier_cuts)",
        "coalesce(earlier_cuts, 0) + IF(at >= cut, 1, 0) AS section",
    )


def format_chats(
    events: DataFrame, section_turns: int = 1024, part_chars: int = 200_000
) -> DataFrame:
    """Render each conversation as one row, or as multiple rows ordered by ``section`` and ``part`` if very long.

    ``text`` is the transcript, and ``loss_spans`` are the half-open code point ranges of the assistant's
    escaped messages. Null texts and roles are treated as empty, null ``conv_id`` values form one conversation,
    and a null ``turn`` or ``seq`` sorts last. Ties are broken by kind, role and text. Events are
    deduplicated, and unknown event kinds and extra columns are ignored. Conversations with no
    remaining messages produce no rows.
    """
    limit_arrow_batch_size(events.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_events = (event for batch in batches for event in batch.to_pylist())
        rows = (
            {"conv_id": conv_id, "section": section, "part": part, **row}
            for (conv_id, section), section_events in groupby(
                partition_events, itemgetter("conv_id", "section")
            )
            for part, row in enumerate(
                _render_section(
                    section_events, "" if section else BOS_TOKEN, part_chars
                )
            )
        )
        for row_batch in batched(rows, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(row_batch, schema)

    normalized_events = events.where(F.col("kind").isin(_EVENT_KINDS)).select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn", "seq")),
        "kind",
        whole_text("role").alias("role"),
        whole_text().alias("text"),
    )
    sort_keys = [
        *map(F.asc_nulls_last, ["turn", "seq"]),
        F.array_position(F.lit(_EVENT_KINDS), F.col("kind")),
        "role",
        "text",
    ]
    sections = _assign_sections(normalized_events, section_turns).repartition(
        "conv_id", "section"
    )
    return sections.sortWithinPartitions("conv_id", *sort_keys).mapInArrow(
        render_partition, SCHEMA
    )
