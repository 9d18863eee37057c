"""Tests for publishing, decoding and ingesting events."""

import json
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tallyline.plans.viewing import events
from tallyline.sources.event_table import read_events
from tallyline.sources.files import Folder
from tallyline.sources.tables import Location, read_requests, read_table
from tallyline.sources.topic import from_kafka_records
from tallyline.streaming import ingest
from tests import wire
from tests.builders import event, sequence_requests
from tests.serial import is_uuid
from tests.support import (
    add_file,
    assert_same_rows,
    index_by_key,
    make_data,
    read_rows,
    collect_rows,
)

VALID_PAYLOAD = wire.encode(
    event("ünï", "LIKED", "2025-04-13 23:59:59.999", progress=-7)
)

# Valid and deliberately corrupted payloads, each with its expected reject reason (None if accepted).
EDGE_CASE_PAYLOADS = [
    (VALID_PAYLOAD, None),
    (VALID_PAYLOAD, None),
    (b"", None),
    (VALID_PAYLOAD + wire.field(2, "the later user") + wire.field(99, "unknown"), None),
    (wire.field(2, 7) + wire.field(5, "wrong wire types"), None),
    (wire.field(4, 9) + wire.field(4, 1), None),
    (wire.field(5, 4_291_747_199_999), None),
    (None, "NULL_PAYLOAD"),
    (VALID_PAYLOAD[:-1], "MALFORMED"),
    (b"\x00\x00\x00\x00\x01" + VALID_PAYLOAD, "MALFORMED"),
    (wire.field(3, b"\xff\xfe") + wire.field(4, 9), "MALFORMED"),
    (wire.field(4, 6) + wire.field(5, -1), "UNKNOWN_ENUM"),
    (wire.field(6, -1), "UNKNOWN_ENUM"),
    (wire.field(5, -1), "BAD_TIME"),
    (wire.field(5, 4_291_747_200_000), "BAD_TIME"),
    (wire.field(5, 2**63 - 1), "BAD_TIME"),
]


def publish_event_request(**overrides) -> dict:
    defaults = {
        "user_id": "u",
        "movie_id": "m",
        "event_type": "VIEW_STARTED",
        "device_type": "MOBILE",
        "session_id": "s",
    }
    return {"operation": "PUBLISH_EVENT", **defaults, **overrides}


def assert_ordered_by_user_and_time(files) -> None:
    rows_per_file = [pq.ParquetFile(file).read().to_pylist() for file in files]
    sort_keys_per_file = [
        [(row["user_id"], row["event_time"]) for row in rows] for rows in rows_per_file
    ]
    assert sort_keys_per_file and all(
        sort_keys == sorted(sort_keys) for sort_keys in sort_keys_per_file
    )


def test_decoding_matches_reference_decoder(spark, sample_dir, tmp_path):
    edge_case_messages = wire.as_messages(
        [payload for payload, _ in EDGE_CASE_PAYLOADS], first_offset=-100
    )
    messages = edge_case_messages + read_rows(sample_dir, "event_messages")
    decoded_df = events.decode_event_messages(
        spark, make_data(tmp_path / "data", event_messages=messages), tmp_path / "out"
    )
    assert_same_rows(
        decoded_df,
        [{**message, **wire.decode(message["payload"])} for message in messages],
    )
    assert [
        row.reject_reason
        for row in decoded_df.filter("msg_offset < 0").orderBy("msg_offset").collect()
    ] == [reason for _, reason in EDGE_CASE_PAYLOADS]


def test_topic_health(spark, sample_dir, tmp_path):
    messages = wire.as_messages(
        [payload for payload, _ in EDGE_CASE_PAYLOADS], first_offset=-100
    ) + read_rows(sample_dir, "event_messages")
    groups, seen = defaultdict(list), set()
    for message in sorted(messages, key=lambda message: message["msg_offset"]):
        row = {**message, **wire.decode(message["payload"])}
        row["is_resent"] = (row["partition_no"], row["event_id"]) in seen
        seen.add((row["partition_no"], row["event_id"]))
        groups[row["partition_no"], row["appended_at"].date()].append(row)

    def compute_expected_metrics(
        partition_no: int, append_date: date, rows: list[dict]
    ) -> dict:
        accepted = [row for row in rows if not row["reject_reason"]]
        millisecond = timedelta(milliseconds=1)
        return {
            "partition_no": partition_no,
            "append_date": append_date,
            "messages": len(rows),
            "payload_bytes": sum(len(row["payload"] or b"") for row in rows),
            "rejected": len(rows) - len(accepted),
            "resent": sum(row["is_resent"] for row in accepted),
            "late": sum(
                (wire.EPOCH + row["timestamp_ms"] * millisecond).date() < append_date
                for row in accepted
            ),
            "max_lag_ms": max(
                (
                    (row["appended_at"] - wire.EPOCH) // millisecond
                    - row["timestamp_ms"]
                    for row in accepted
                ),
                default=None,
            ),
        }

    health_df = events.topic_health(spark, make_data(tmp_path, event_messages=messages))
    assert_same_rows(
        health_df,
        [compute_expected_metrics(*key, rows) for key, rows in groups.items()],
    )


def test_publish_events_validates_encodes_and_is_idempotent(spark, tmp_path):
    requests = sequence_requests(
        publish_event_request(requested_at=datetime(2025, 3, 9, 2, 30, 0, 999_999)),
        publish_event_request(
            user_id=" Ünï ",
            event_type="SEARCHED",
            device_type="TABLET",
            progress_seconds=-1,
        ),
        publish_event_request(requested_at=datetime(1969, 12, 31, 23, 59, 59, 999_999)),
        publish_event_request(user_id="\t\n", device_type="tv", session_id=None),
    )
    data_dir = make_data(tmp_path / "data", api_requests=requests)
    topic = Location(str(tmp_path / "topic"))
    rows = sorted(
        collect_rows(
            events.publish_events(spark, data_dir, tmp_path / "out", topic=topic)
        ),
        key=lambda row: row["seq"],
    )

    assert [row["bad_fields"] for row in rows] == [
        "",
        "",
        "",
        "device_type,session_id,user_id",
    ]
    assert [row["timestamp_ms"] for row in rows] == [
        1_741_487_400_999,
        1_744_588_802_000,
        -1,
        None,
    ]
    assert [row["msg_key"] for row in rows] == ["u", " Ünï ", "u", None]
    assert [row["progress_seconds"] for row in rows] == [0, -1, 0, None]
    assert_same_rows(
        rows[:2], [wire.decode(row["payload"]) for row in rows[:2]], list(wire.DEFAULTS)
    )
    assert len({row["event_id"] for row in rows if is_uuid(row["event_id"])}) == 3

    assert_same_rows(
        events.publish_events(spark, data_dir, tmp_path / "out", topic=topic), rows
    )
    assert spark.read.parquet(topic.path).count() == 3
    [rejected] = spark.read.parquet(f"{tmp_path}/out/rejected_events").collect()
    assert sorted(rejected.errors) == ["device_type", "session_id", "user_id"]


def test_published_events_are_ingested_unchanged_exactly_once(spark, tmp_path):
    valid_request = publish_event_request(
        movie_id="movie 😀",
        progress_seconds=-3,
        requested_at=datetime(2025, 4, 13, 23, 59, 59, 999_999),
    )
    data_dir = make_data(
        tmp_path / "data",
        api_requests=sequence_requests(
            valid_request,
            valid_request,
            publish_event_request(movie_id=""),
            publish_event_request(requested_at=datetime(2106, 1, 1)),
        ),
    )
    ingest.publish_and_ingest(spark, data_dir, tmp_path / "out")
    stored_df = ingest.publish_and_ingest(spark, data_dir, tmp_path / "out")
    assert len(index_by_key(stored_df, "event_id", "user_id")) == 2
    assert_same_rows(
        stored_df.drop("event_id"),
        [
            {
                **valid_request,
                "event_time": datetime(2025, 4, 13, 23, 59, 59),
                "event_date": date(2025, 4, 13),
            }
        ]
        * 2,
    )


def test_ingest_writes_sorted_partitions_and_quarantines_rejected_messages(
    spark, sample_dir, tmp_path
):
    messages = read_rows(sample_dir, "event_messages")
    assert_same_rows(
        ingest.ingest_event_stream(spark, sample_dir, tmp_path),
        wire.expected_stored_events(messages),
    )

    decoded_rows = [
        {**message, **wire.decode(message["payload"])} for message in messages
    ]
    assert_same_rows(
        read_table(spark, tmp_path, "quarantine"),
        [row for row in decoded_rows if row["reject_reason"]],
    )
    assert_ordered_by_user_and_time(tmp_path.glob("events/*/*/event_date=*/*.parquet"))


def test_compaction_writes_sorted_partitions_and_preserves_reader_snapshots(
    spark, sample_dir, tmp_path
):
    pre_compaction_df = ingest.ingest_event_stream(spark, sample_dir, tmp_path)
    compacted_df = events.compact_event_table(spark, tmp_path)
    copies_by_event_id = index_by_key(compacted_df, "event_id", "copies")
    assert (
        pre_compaction_df.count()
        == sum(copies_by_event_id.values())
        > len(copies_by_event_id)
    )
    assert read_events(spark, tmp_path).count() == len(copies_by_event_id)
    compacted_files = set(tmp_path.glob("events/*/event_date=*/*.parquet"))
    assert_ordered_by_user_and_time(compacted_files)

    assert index_by_key(
        events.compact_event_table(spark, tmp_path), "event_id", "copies"
    ) == dict.fromkeys(copies_by_event_id, 1)
    assert set(tmp_path.glob("events/*/event_date=*/*.parquet")) == compacted_files


def test_recompacting_dump_replaces_previous_output(spark, tmp_path):
    duplicate_event = event("u", "LIKED", "2025-01-01")
    data_dir = make_data(tmp_path / "data", movie_events=[duplicate_event] * 2)
    events.compact_event_table(spark, data_dir, tmp_path)
    add_file(data_dir, "movie_events", [duplicate_event])
    assert [
        row.copies
        for row in events.compact_event_table(spark, data_dir, tmp_path).collect()
    ] == [3]
    assert read_events(spark, tmp_path).count() == 1


def test_uncommitted_compaction_is_not_visible_to_readers(spark, tmp_path, monkeypatch):
    data_dir = make_data(
        tmp_path / "data", event_messages=wire.as_messages([VALID_PAYLOAD] * 3)
    )
    ingest.ingest_event_stream(spark, data_dir, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_version", Mock(side_effect=OSError))
        events.compact_event_table(spark, tmp_path)
    assert read_events(spark, tmp_path).count() == 3
    assert [
        row.copies for row in events.compact_event_table(spark, tmp_path).collect()
    ] == [3]


def test_rerun_sends_only_new_requests_to_kafka(spark, tmp_path, monkeypatch):
    sent_messages = []
    monkeypatch.setattr(
        "tallyline.sources.topic._send_to_kafka",
        lambda messages_df, _: sent_messages.extend(messages_df.collect()),
    )
    data_dir = make_data(
        tmp_path / "data",
        api_requests=sequence_requests(*[publish_event_request()] * 3),
    )
    for max_seq in (2, 3, 3):
        requests_df = read_requests(spark, data_dir, "PUBLISH_EVENT").filter(
            f"seq <= {max_seq}"
        )
        events.publish_requests(requests_df, Location(format="kafka"), tmp_path)
    assert sorted(message.seq for message in sent_messages) == [1, 2, 3]


def test_publish_events_reads_requests_from_json_source(spark, tmp_path):
    (tmp_path / "requests.json").write_text(
        json.dumps(publish_event_request(seq=1, requested_at="1970-01-01T00:00:01.5"))
    )
    published_df = events.publish_events(
        spark, tmp_path, source=Location(f"{tmp_path}/requests.json", "json")
    )
    assert index_by_key(published_df, "seq", "msg_key", "timestamp_ms") == {
        1: ("u", 1500)
    }


def test_kafka_records_are_mapped_to_dump_schema(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = spark.createDataFrame(
        [(b"u", b"x", 2, 7, datetime(2025, 3, 9, 2, 30, 0, 5000, UTC))], kafka_schema
    )
    expected = {
        "msg_offset": 7,
        "partition_no": 2,
        "appended_at": datetime(2025, 3, 9, 2, 30, 0, 5000),
        "msg_key": "u",
        "payload": b"x",
    }
    assert collect_rows(from_kafka_records(records_df)) == [expected]
