"""Kafka source and sink. Requires Spark's `spark-sql-kafka-0-10` package."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import closing
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.sources.journal import SendAttempt, attempt_number_column
from marketstar.sources.publishing import Publisher
from marketstar.sources.topics import LOG_COLUMNS, TOPICS

# Default micro-batch size limit for a stream processing a backlog.
MESSAGES_PER_BATCH = 100_000_000

_HEADER_TYPES = {
    "day": "STRING",
    "attempt": "INT",
    "send_no": "BIGINT",
    "origin": "BIGINT",
}
# Sentinel for a partition's earliest offset in Spark's `startingOffsets`.
_EARLIEST_OFFSET = -2


class KafkaTopics:
    """Reads from and publishes to Kafka topics. Publishing requires a `journal` folder.

    Delivery is at-least-once; the loaders tolerate duplicates. Each message's event time, attempt
    and origin are stored in headers. Spark's sink doesn't report partitions or offsets, so they are
    recovered by reading the topic from the offsets journalled before the send.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        journal: str | None = None,
        **options: str,
    ):
        self.spark = spark
        self.journal = journal
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    @cached_property
    def publisher(self) -> Publisher:
        if self.journal is None:
            raise ValueError("Publishing to Kafka needs a journal folder")
        return Publisher(self.spark, self, self.journal)

    def read(self) -> DataFrame:
        return from_kafka(self._load(self._reading(TOPICS))).select(*LOG_COLUMNS)

    def subscribe(self, topics: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka")
        reader.options(
            **{"maxOffsetsPerTrigger": MESSAGES_PER_BATCH, **self._reading(topics)}
        )
        return from_kafka(reader.load()).select(*LOG_COLUMNS)

    def receipts(self) -> DataFrame:
        return self.publisher.receipts()

    def ends(self, topics: Sequence[str]) -> dict[str, dict[str, int]]:
        java = self.spark._jvm.java
        kafka = self.spark._jvm.org.apache.kafka
        properties = java.util.Properties()
        for name, value in self.options.items():
            if name.startswith("kafka."):
                properties.setProperty(name.removeprefix("kafka."), value)
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        end_offsets = {topic: {} for topic in topics}
        with closing(
            kafka.clients.consumer.KafkaConsumer(properties, deserializer, deserializer)
        ) as consumer:
            partitions = [
                kafka.common.TopicPartition(topic, partition_info.partition())
                for topic in topics
                for partition_info in consumer.partitionsFor(topic) or []
            ]
            for partition, offset in consumer.endOffsets(partitions).items():
                end_offsets[partition.topic()][str(partition.partition())] = offset
        return end_offsets

    def send(self, messages: DataFrame, attempts: Sequence[SendAttempt]) -> None:
        to_kafka(messages).write.format("kafka").options(**self.options).save()

    def landed(self, attempts: Sequence[SendAttempt]) -> DataFrame:
        topics = sorted({attempt.topic for attempt in attempts})
        read_options = (
            self._reading_since([a for a in attempts if a.topic == topic])
            for topic in topics
        )
        messages = from_kafka(reduce(DataFrame.union, map(self._load, read_options)))
        return messages.where(F.col("attempt") == attempt_number_column(attempts))

    def _load(self, options: dict[str, str]) -> DataFrame:
        return self.spark.read.format("kafka").options(**options).load()

    def _reading(self, topics: Sequence[str] | None) -> dict[str, str]:
        subscription = (
            {"subscribePattern": ".*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        return {
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **subscription,
            **self.options,
        }

    def _reading_since(self, attempts: Sequence[SendAttempt]) -> dict[str, str]:
        """Build options to read one topic from the attempts' starting offsets.

        Fall back to the earliest offsets if the topic did not yet exist when an attempt started.
        """
        topic = attempts[0].topic
        if not all(attempt.starts for attempt in attempts):
            return self._reading([topic]) | {"startingOffsets": "earliest"}
        partitions = sorted(
            {partition for a in attempts for partition in a.starts}, key=int
        )
        start_offsets = {
            p: min(a.starts.get(p, _EARLIEST_OFFSET) for a in attempts)
            for p in partitions
        }
        return self.options | {
            "assign": json.dumps({topic: list(map(int, partitions))}),
            "startingOffsets": json.dumps({topic: start_offsets}),
            "includeHeaders": "true",
        }


def from_kafka(df: DataFrame) -> DataFrame:
    """Map Kafka source rows to the message log schema and extract headers into columns."""
    return df.selectExpr(
        "topic",
        "partition AS msg_partition",
        "offset AS msg_offset",
        f"coalesce(timestamp_micros({_header_value_sql('msg_time', 'BIGINT')}), timestamp) AS msg_time",
        "key AS msg_key",
        "value AS msg_value",
        *(
            f"{_header_value_sql(name, value_type)} AS {name}"
            for name, value_type in _HEADER_TYPES.items()
        ),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert outgoing messages to the Kafka sink schema, preserving duplicates.

    Kafka guarantees per-key ordering only within one producer, so all versions of a key go to the
    same task. Messages with a null key need no ordering and are distributed across tasks.
    """
    header_exprs = {
        "msg_time": "unix_micros(msg_time)",
        **{name: name for name in _HEADER_TYPES},
    }
    headers = ", ".join(
        f"named_struct('key', '{name}', 'value', binary(string({expr})))"
        for name, expr in header_exprs.items()
    )
    return (
        messages.repartition(
            "topic", "msg_key", F.when(F.isnull("msg_key"), F.col("send_no"))
        )
        .sortWithinPartitions("msg_time", "send_no")
        .selectExpr(
            "topic",
            "msg_key AS key",
            "msg_value AS value",
            f"array({headers}) AS headers",
        )
    )


def _header_value_sql(name: str, value_type: str) -> str:
    value = f"get(filter(headers, header -> header.key = '{name}'), 0).value"
    return f"try_cast(CAST({value} AS STRING) AS {value_type})"
