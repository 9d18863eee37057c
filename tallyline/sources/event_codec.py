"""Encode and decode viewing events as unframed protobuf messages.

Spark's built-in protobuf functions need a jar that PySpark does not ship, so payloads are processed by
the ``protobuf`` runtime in Arrow batches. Python only handles serialization; enum mapping, range checks
and reject reasons are Spark expressions.
"""

from collections.abc import Iterator, Sequence
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.schemas import DEVICE_TYPES, EVENT_TYPES
from tallyline.session import register_module_by_value

register_module_by_value(__name__)

# Protobuf fields, numbered from 1 in this order. The two enums are encoded as int32.
WIRE_FIELDS = {
    "event_id": "string",
    "user_id": "string",
    "movie_id": "string",
    "event_type": "int32",
    "timestamp_ms": "int64",
    "device_type": "int32",
    "session_id": "string",
    "progress_seconds": "int32",
}
_ENUMS = {"event_type": EVENT_TYPES, "device_type": DEVICE_TYPES}
_SPARK_TYPES = {"string": "string", "int32": "int", "int64": "bigint"}

# 2106-01-01 in epoch milliseconds. Later timestamps indicate a producer bug, such as sending microseconds.
MAX_TIMESTAMP_MS = 4_291_747_200_000


def _build_message_class() -> tuple[type, type[Exception]]:
    """Build the event message class from ``WIRE_FIELDS`` and return it with protobuf's ``DecodeError``."""
    try:
        from google.protobuf import (
            descriptor_pb2,
            descriptor_pool,
            message,
            message_factory,
        )
    except ImportError as error:
        raise ImportError(
            "the event topic needs the protobuf package on every executor"
        ) from error

    file_proto = descriptor_pb2.FileDescriptorProto(
        name="viewing_event.proto", syntax="proto3"
    )
    message_proto = file_proto.message_type.add(name="ViewingEvent")
    for number, (name, field_type) in enumerate(WIRE_FIELDS.items(), start=1):
        message_proto.field.add(
            name=name,
            number=number,
            type=f"TYPE_{field_type.upper()}",
            label="LABEL_OPTIONAL",
        )
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return (
        message_factory.GetMessageClass(pool.FindMessageTypeByName(message_proto.name)),
        message.DecodeError,
    )


def _parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    message_class, decode_error = _build_message_class()
    parse = message_class.FromString
    get_fields = attrgetter(*WIRE_FIELDS)
    struct_type = pa.struct(
        [
            (name, pa.type_for_alias(field_type))
            for name, field_type in WIRE_FIELDS.items()
        ]
    )
    for payloads in batches:
        events = []
        for payload in payloads.to_numpy(zero_copy_only=False):
            try:
                events.append(None if payload is None else get_fields(parse(payload)))
            except decode_error:
                events.append(None)
        yield pa.array(events, struct_type)


def _serialize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    message_class, _ = _build_message_class()
    for events in batches:
        yield pa.array(
            [
                message_class(**event).SerializeToString()
                for event in events.to_pylist()
            ],
            pa.binary(),
        )


def _string_array_sql(names: Sequence[str]) -> str:
    return "array(" + ", ".join(f"'{name}'" for name in names) + ")"


def encode_event() -> Column:
    """Serialize a row's ``WIRE_FIELDS`` columns to a protobuf payload. Enum columns must hold names."""
    fields = [
        (
            f"CAST(array_position({_string_array_sql(_ENUMS[name])}, {name}) - 1 AS int) AS {name}"
            if name in _ENUMS
            else name
        )
        for name in WIRE_FIELDS
    ]
    return F.arrow_udf(_serialize_batches, "binary")(
        F.expr(f"struct({', '.join(fields)})")
    )


def event_id_prefix_bytes() -> Column:
    """Extract the UUID ``event_id`` bytes of an ``encode_event`` payload: the first field, after its tag and length."""
    return F.substring("payload", 3, 36)


def decode_messages(messages: DataFrame, *, check_time: bool = True) -> DataFrame:
    """Decode the ``payload`` of a batch or streaming DataFrame, adding ``reject_reason`` and the ``WIRE_FIELDS``.

    Valid messages have a null reason and no null fields, because protobuf decodes omitted fields as
    zeros and empty strings. Rejected messages have all-null fields and never fail the job.
    """
    schema = ", ".join(
        f"{name} {_SPARK_TYPES[field_type]}" for name, field_type in WIRE_FIELDS.items()
    )
    # Mark the UDF nondeterministic so the optimizer does not inline it into a filter and parse twice.
    parse_udf = F.arrow_udf(_parse_batches, schema).asNondeterministic()
    unknown_enum = " OR ".join(
        f"event.{name} NOT BETWEEN 0 AND {len(names) - 1}"
        for name, names in _ENUMS.items()
    )
    reason = f"""CASE WHEN payload IS NULL THEN 'NULL_PAYLOAD'
                      WHEN event IS NULL THEN 'MALFORMED'
                      WHEN {unknown_enum} THEN 'UNKNOWN_ENUM'
                      WHEN {check_time} AND event.timestamp_ms NOT BETWEEN 0 AND {MAX_TIMESTAMP_MS - 1} THEN 'BAD_TIME'
                 END AS reject_reason"""
    field_exprs = {
        name: (
            f"{_string_array_sql(_ENUMS[name])}[event.{name}]"
            if name in _ENUMS
            else f"event.{name}"
        )
        for name in WIRE_FIELDS
    }
    return (
        messages.withColumn("event", parse_udf("payload"))
        .selectExpr("*", reason)
        .selectExpr(
            *messages.columns,
            "reject_reason",
            *(
                f"CASE WHEN reject_reason IS NULL THEN {expr} END AS {name}"
                for name, expr in field_exprs.items()
            ),
        )
    )
