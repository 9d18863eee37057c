"""Reference implementation of the protobuf wire format, for testing the codec independently of the protobuf runtime."""

from datetime import datetime, timedelta
from io import BytesIO

from tallyline.schemas import DEVICE_TYPES, EVENT_TYPES

EPOCH = datetime(1970, 1, 1)

STRING_FIELDS = {1: "event_id", 2: "user_id", 3: "movie_id", 7: "session_id"}
VARINT_FIELDS = {
    4: ("event_type", 32),
    5: ("timestamp_ms", 64),
    6: ("device_type", 32),
    8: ("progress_seconds", 32),
}
DEFAULTS = {
    **dict.fromkeys(STRING_FIELDS.values(), ""),
    **{name: 0 for name, _ in VARINT_FIELDS.values()},
}


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def field(field_number: int, value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return encode_varint(field_number * 8) + encode_varint(value)
    content = value.encode() if isinstance(value, str) else value
    return encode_varint(field_number * 8 + 2) + encode_varint(len(content)) + content


def encode(event: dict) -> bytes:
    """Serialize an event table row to a protobuf payload."""
    varint_values = {
        4: EVENT_TYPES.index(event["event_type"]),
        5: (event["event_time"] - EPOCH) // timedelta(milliseconds=1),
        6: DEVICE_TYPES.index(event["device_type"]),
        8: event["progress_seconds"],
    }
    values = {
        **varint_values,
        **{field_number: event[name] for field_number, name in STRING_FIELDS.items()},
    }
    return b"".join(
        field(field_number, value)
        for field_number, value in sorted(values.items())
        if value
    )


def as_messages(payloads: list[bytes | None], first_offset: int = 0) -> list[dict]:
    return [
        {
            "msg_offset": offset,
            "partition_no": 0,
            "appended_at": datetime(2025, 4, 14),
            "payload": payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def _take(stream: BytesIO, size: int) -> bytes:
    content = stream.read(min(size, 2**31))
    if len(content) < size:
        raise ValueError("cut off")
    return content


def _read_varint(stream: BytesIO) -> int:
    value = 0
    for byte_index in range(10):
        [byte] = _take(stream, 1)
        value += (byte % 128) << (7 * byte_index)
        if byte < 128:
            return value
    raise ValueError("endless number")


def _parse(payload: bytes) -> dict:
    stream, values = BytesIO(payload), dict(DEFAULTS)
    while stream.tell() < len(payload):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if field_number == 0 or wire_type not in (0, 1, 2, 5):
            raise ValueError("no such tag")
        if wire_type == 0:
            value = _read_varint(stream)
            if field_number in VARINT_FIELDS:
                name, bits = VARINT_FIELDS[field_number]
                values[name] = (value + 2 ** (bits - 1)) % 2**bits - 2 ** (bits - 1)
        else:
            content = _take(stream, {1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            if wire_type == 2 and field_number in STRING_FIELDS:
                values[STRING_FIELDS[field_number]] = content.decode()
    return values


def decode(payload: bytes | None) -> dict:
    """Decode a payload into the eight event fields and ``reject_reason``."""
    null_fields = dict.fromkeys(DEFAULTS)
    if payload is None:
        return {**null_fields, "reject_reason": "NULL_PAYLOAD"}
    try:
        values = _parse(payload)
    except ValueError:
        return {**null_fields, "reject_reason": "MALFORMED"}
    if values["event_type"] not in range(6) or values["device_type"] not in range(4):
        return {**null_fields, "reject_reason": "UNKNOWN_ENUM"}
    if (
        not 0
        <= values["timestamp_ms"]
        < (datetime(2106, 1, 1) - EPOCH) // timedelta(milliseconds=1)
    ):
        return {**null_fields, "reject_reason": "BAD_TIME"}
    enum_names = {
        "event_type": EVENT_TYPES[values["event_type"]],
        "device_type": DEVICE_TYPES[values["device_type"]],
    }
    return {**values, **enum_names, "reject_reason": None}


def expected_stored_events(messages: list[dict]) -> list[dict]:
    """Return the rows that ingesting ``messages`` should append to the event table."""
    events = [
        event
        for event in (decode(message["payload"]) for message in messages)
        if not event["reject_reason"]
    ]
    for event in events:
        event["event_time"] = EPOCH + timedelta(seconds=event["timestamp_ms"] // 1000)
        event["event_date"] = event["event_time"].date()
    return events
