"""Read and write the event topic, backed by Kafka or a Parquet directory with the ``event_messages`` schema.

A Kafka location holds the connector options, such as ``kafka.bootstrap.servers``, plus ``topic``.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyline.schemas import TABLE_SCHEMAS, column_names
from tallyline.sources.scratch import materialize
from tallyline.sources.tables import (
    Location,
    append_new,
    input_path,
    read_if_present,
    stream_files,
)

# A Parquet-backed topic hashes its keys into the same number of partitions as the Kafka topic.
TOPIC_PARTITIONS = 3


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the ``event_messages`` schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "partition AS partition_no",
        "timestampadd(MICROSECOND, unix_micros(timestamp), TIMESTAMP_NTZ '1970-01-01') AS appended_at",
        "CAST(key AS string) AS msg_key",
        "value AS payload",
    )


def _consumer_options(topic: Location) -> dict[str, str]:
    options = {"startingOffsets": "earliest", **topic.options}
    if "topic" in options:
        options["subscribe"] = options.pop("topic")
    return options


def stream_messages(
    spark: SparkSession,
    data_dir: str,
    topic: Location | None,
    file_options: Mapping[str, str],
) -> DataFrame:
    """Stream the topic from its earliest offset, defaulting to the data directory's ``event_messages`` table."""
    topic = topic or Location(input_path(spark, data_dir, "event_messages"))
    if topic.format == "kafka":
        return from_kafka_records(
            spark.readStream.format("kafka").options(**_consumer_options(topic)).load()
        )
    return stream_files(
        spark,
        replace(topic, options={**file_options, **topic.options}),
        TABLE_SCHEMAS["event_messages"],
    )


def read_topic(spark: SparkSession, topic: Location) -> DataFrame:
    """Read all messages currently in the topic as a batch."""
    if topic.format == "kafka":
        return from_kafka_records(
            spark.read.format("kafka").options(**_consumer_options(topic)).load()
        )
    return read_if_present(spark, topic.path, TABLE_SCHEMAS["event_messages"])


def _send_to_kafka(messages: DataFrame, topic: Location) -> None:
    messages.selectExpr("msg_key AS key", "payload AS value").write.format(
        "kafka"
    ).options(**topic.options).save()


def write_topic(messages: DataFrame, topic: Location, sent_path: str) -> None:
    """Publish messages (``seq``, ``requested_at``, ``msg_key``, ``payload``), skipping those already sent.

    Kafka delivery is at-least-once: sent messages are recorded in ``sent_path`` and are only resent if a run
    stops between sending and recording them. Parquet delivery is exactly-once, using ``seq`` as the offset.
    """
    if topic.format == "kafka":
        sent = read_if_present(messages.sparkSession, sent_path, "seq bigint")
        unsent = materialize(messages.join(sent, "seq", "left_anti"))
        _send_to_kafka(unsent, topic)
        unsent.select("seq").write.mode("append").parquet(sent_path)
        return
    if topic.format != "parquet":
        raise ValueError(
            f"a topic is written to kafka or parquet, not to {topic.format}"
        )
    records = messages.selectExpr(
        "*",
        "seq AS msg_offset",
        f"pmod(hash(msg_key), {TOPIC_PARTITIONS}) AS partition_no",
        "requested_at AS appended_at",
    )
    append_new(
        records.select(*column_names("event_messages")), topic.path, ["msg_offset"]
    )
