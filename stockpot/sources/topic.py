"""Kafka-backed and folder-backed message topics, and decoding of their JSON messages.

Both backends give subscribers ``topic, partition_no, msg_offset, sent_at, msg_key, payload``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    isnull,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
)

from stockpot.functions.columns import with_pushdown_barrier, from_micros
from stockpot.functions.json_text import parse_object
from stockpot.runtime import storage
from stockpot.runtime.execution import broadcast_if_small
from stockpot.runtime.ordering import with_exclusive_prefix_sum
from stockpot.sources.records import REQUIRED_FIELDS, field_columns, get_field_keys
from stockpot.sources.tables import SCHEMAS

RECIPE_TOPIC = "recipe_topic"
MESSAGE_KEY = ["partition_no", "msg_offset"]
MESSAGE_SCHEMA = SCHEMAS["topic_messages"]

_MIN_MESSAGES_PER_PART = 1000
_MAX_MESSAGES_PER_PART = 250_000


class Topic(Protocol):
    """A log of keyless messages, ordered by offset within each partition."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish ``(file_name, record_no, payload)`` rows, preserving record order per file."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, unless resuming from a checkpoint."""


def _to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, regardless of the session time zone."""
    return from_micros(unix_micros(timestamp))


def _partition_for_file(num_partitions: int) -> Column:
    return pmod(xxhash64("file_name"), lit(num_partitions))


def choose_part_count(spark: SparkSession, message_count: int) -> int:
    """Choose a part file count that uses the available cores and caps the messages per file."""
    parallel_parts = min(
        spark.sparkContext.defaultParallelism, message_count // _MIN_MESSAGES_PER_PART
    )
    return max(1, parallel_parts, math.ceil(message_count / _MAX_MESSAGES_PER_PART))


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet segments in a shared folder. Supports one publisher at a time.

    Each segment file holds a contiguous offset range, and modification times increase with the
    offsets. A backlog can therefore be read a few files at a time while preserving offset order.
    """

    folder: str
    name: str = RECIPE_TOPIC
    partitions: int = 1
    bytes_per_delivery: int = 8 << 30

    def publish(self, messages_df: DataFrame) -> None:
        """Append the messages as one segment, ordered by ``file_name`` and ``record_no``.

        The segment is committed atomically, so subscribers never see offsets out of order.
        """
        spark = messages_df.sparkSession
        storage.make_folder(spark, self.folder)
        last_offset = self._scan(spark.read).agg(F.max("msg_offset")).first()[0]
        first_offset = 0 if last_offset is None else last_offset + 1
        segment_no = len(storage.list_entries(spark, self.folder))
        path = f"{self.folder}/segment-{first_offset:020d}-{segment_no}"
        with storage.temporary_checkpoints(spark), storage.staging_beside(
            spark, path
        ) as staging_path:
            storage.write_in_parts(
                self._segment(messages_df, first_offset), staging_path
            )
            storage.move(spark, staging_path, path)

    def _segment(self, messages_df: DataFrame, first_offset: int) -> DataFrame:
        """Assign offsets from prefix sums of per-file record counts to avoid sorting payloads."""
        messages_df = storage.materialize(messages_df)
        record_counts_df = messages_df.groupBy("file_name").agg(
            F.max("record_no").alias("records")
        )
        file_partitions_df = record_counts_df.withColumn(
            "partition_no", _partition_for_file(self.partitions)
        )
        file_offsets_df, message_count = with_exclusive_prefix_sum(
            file_partitions_df, ["partition_no", "file_name"], "records", "start"
        )
        part_size = max(
            math.ceil(
                message_count
                / choose_part_count(messages_df.sparkSession, message_count)
            ),
            1,
        )
        return messages_df.join(
            broadcast_if_small(file_offsets_df), "file_name"
        ).select(
            lit(self.name).alias("topic"),
            "partition_no",
            (col("start") + col("record_no") + (first_offset - 1)).alias("msg_offset"),
            _to_utc_ntz(current_timestamp()).alias("sent_at"),
            lit(None).cast("binary").alias("msg_key"),
            "payload",
            "file_name",
            "record_no",
            expr(f"(start + record_no - 1) div {part_size} AS part"),
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream segments as they are published, in micro-batches of bounded size."""
        storage.make_folder(spark, self.folder)
        reader = spark.readStream.option("maxBytesPerTrigger", self.bytes_per_delivery)
        messages_df = self._scan(reader).filter(col("topic") == self.name)
        return messages_df.drop("file_name", "record_no")

    def stored_messages(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a static DataFrame, including source file and record number."""
        return self._scan(spark.read).filter(col("topic") == self.name)

    def _scan(self, reader) -> DataFrame:
        schema = f"{MESSAGE_SCHEMA}, file_name string, record_no bigint"
        return (
            reader.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.folder)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka-0-10`` connector."""

    servers: str
    name: str = RECIPE_TOPIC
    partitions: int = 1
    messages_per_delivery: int = 50_000_000

    def publish(self, messages_df: DataFrame) -> None:
        """Send the messages and block until the brokers have acknowledged all of them."""
        options = {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "topic": self.name,
        }
        writer = (
            self.to_kafka_rows(messages_df).write.format("kafka").options(**options)
        )
        writer.option("kafka.bootstrap.servers", self.servers).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic in micro-batches of bounded size."""
        reader = spark.readStream.format("kafka").options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=self.messages_per_delivery,
        )
        return self.from_kafka_rows(
            reader.option("kafka.bootstrap.servers", self.servers).load()
        )

    def to_kafka_rows(self, messages_df: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema.

        Kafka only guarantees order per producer and partition, so each file is sent by one task.
        """
        sorted_df = messages_df.repartition("file_name").sortWithinPartitions(
            "file_name", "record_no"
        )
        return sorted_df.select(
            col("payload").alias("value"),
            _partition_for_file(self.partitions).cast("int").alias("partition"),
        )

    @staticmethod
    def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to the message schema that subscribers expect."""
        return kafka_df.select(
            "topic",
            col("partition").cast("bigint").alias("partition_no"),
            col("offset").alias("msg_offset"),
            _to_utc_ntz(col("timestamp")).alias("sent_at"),
            col("key").alias("msg_key"),
            col("value").alias("payload"),
        )


def decode(
    messages_df: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Add ``status`` and the requested record fields to static or streaming messages.

    A message is 'good' if its payload is valid UTF-8 and exactly one JSON object. Otherwise it is
    marked 'bad' with null fields and does not fail the job. Duplicates are kept: deduplicate on
    ``MESSAGE_KEY`` downstream, once the payload no longer needs to be shuffled.
    """
    record = parse_object("payload_text", get_field_keys(fields or ["link"]))
    parsed_df = messages_df.withColumn(
        "payload_text", col("payload").cast("string")
    ).withColumn("record", with_pushdown_barrier(record))
    status = when(isnull("record"), "bad").otherwise("good")
    return parsed_df.select(
        *messages_df.columns,
        status.alias("status"),
        *field_columns(col("record"), fields),
    )


def is_valid_message() -> Column:
    """Return a predicate matching decoded messages with status 'good'."""
    return col("status") == "good"
