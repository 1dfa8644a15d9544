"""Message topics backed by Kafka, a file-based substitute, or an archived Parquet table.

All three produce `MESSAGE_SCHEMA` rows, so every streaming job runs on any of them unchanged.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from offblock.actions import cached
from offblock.schemas import MESSAGE_SCHEMA
from offblock.sources.folders import (
    StagingDir,
    exists,
    make_folder,
    read_file,
    write_file,
)
from offblock.sources.tables import (
    read_parquet_or_empty,
    stream_files,
    write_with_metrics,
)

# Topic names become directory names, so exclude characters that are special in paths or globs.
_TOPIC_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")

DELIVERIES_PER_FOLDER = 1000

# Metadata stored with each delivery: the next message ID and each publisher's last sequence number.
_RECEIPT_FILE = "_receipt.json"


class DeliveryId(NamedTuple):
    """Idempotency key for a message batch. `number` increases per publisher, except on retries."""

    publisher: str
    number: int


class MessageSource(Protocol):
    """Interface for subscribing to topics."""

    spark: SparkSession

    def subscribe(self, topics: str | None = None) -> DataFrame:
        """Stream the comma-separated topics (all by default) from the earliest message."""


class Broker(MessageSource, Protocol):
    """A message source that also supports publishing."""

    def publish(
        self, payloads: DataFrame, topic: str, delivery_id: DeliveryId | None = None
    ) -> int:
        """Publish each row's `payload` as a keyless message and return the number published.

        `delivery_id` identifies the batch so that the broker can deduplicate retries.
        """


def parse_topic_names(topics: str) -> list[str]:
    """Parse a comma-separated list into distinct topic names."""
    names = [name.strip() for name in topics.split(",")]
    if not all(names):
        raise ValueError(f"empty text is not a topic name: {topics!r}")
    return list(dict.fromkeys(names))


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka broker using Spark's `spark-sql-kafka-0-10` connector, with at-least-once delivery.

    `options` are passed through to the connector, for example `kafka.security.protocol`.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    messages_per_task: int = 100_000
    connector: str = "kafka"

    def subscribe(self, topics: str | None = None) -> DataFrame:
        """Stream the comma-separated topics (all by default). `message_id` is the Kafka offset."""
        if topics is None:
            # Exclude Kafka's internal topics, whose names start with an underscore.
            subscription = {"subscribePattern": "[^_].*"}
        else:
            subscription = {"subscribe": ",".join(parse_topic_names(topics))}
        parallelism = self.spark.sparkContext.defaultParallelism
        read_options = {
            "startingOffsets": "earliest",
            # Split a hot partition across tasks, and a backlog across micro-batches.
            "maxRecordsPerPartition": str(self.messages_per_task),
            "maxOffsetsPerTrigger": str(self.messages_per_task * parallelism),
        }
        reader = self.spark.readStream.format(self.connector)
        return reader.load(
            **self._with_connection(subscription | read_options)
        ).selectExpr(
            "`offset` AS message_id",
            "topic",
            "`partition` AS partition_no",
            "`timestamp` AS sent_at",
            "CAST(key AS STRING) AS message_key",
            "CAST(value AS STRING) AS payload",
        )

    def publish(
        self, payloads: DataFrame, topic: str, delivery_id: DeliveryId | None = None
    ) -> int:
        """Publish each row's `payload`; return the count once all in-sync replicas acknowledge."""
        write_options = self._with_connection({"topic": topic, "kafka.acks": "all"})
        # The connector writes outside the query that Spark observes, so an `Observation`
        # would never receive its metrics.
        with cached(payloads.selectExpr("payload AS value")) as records:
            records.write.save(format=self.connector, mode="append", **write_options)
            return records.count()

    def _with_connection(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderBroker:
    """File-based broker with one directory per topic under `root`.

    Supports one publisher per topic at a time. Deliveries are committed atomically and retries are
    deduplicated, so each message is published exactly once. Delivery directories are numbered
    sequentially, so publishing finds the latest without a directory listing.
    """

    spark: SparkSession
    root: str
    partitions: int = 3

    def subscribe(self, topics: str | None = None) -> DataFrame:
        """Stream the comma-separated topics (all by default) from the earliest message."""
        make_folder(self.spark, self.root)
        path = self.root
        if topics is not None:
            names = ",".join(map(_validate_topic_name, parse_topic_names(topics)))
            path = f"{self.root}/{{{names}}}"
        # Deliveries arrive roughly in timestamp order, so a subscriber can stop tracking old files.
        options = {"recursiveFileLookup": "true", "maxFileAge": "7d"}
        return stream_files(self.spark, path, "parquet", MESSAGE_SCHEMA, **options)

    def messages(self, topic: str) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return read_parquet_or_empty(
            self.spark, self._folder(topic), MESSAGE_SCHEMA, recursiveFileLookup="true"
        )

    def publish(
        self, payloads: DataFrame, topic: str, delivery_id: DeliveryId | None = None
    ) -> int:
        """Publish each row's `payload` unless `delivery_id` is a duplicate; return the count."""
        delivery_count = self._deliveries(topic)
        receipt = {"next_id": 0, "publishers": {}}
        if delivery_count:
            latest_path = (
                f"{self._folder(topic)}/{_delivery_folder(delivery_count - 1)}"
            )
            receipt = json.loads(
                read_file(self.spark, f"{latest_path}/{_RECEIPT_FILE}")
            )
        if delivery_id:
            if delivery_id.number <= receipt["publishers"].get(
                delivery_id.publisher, -1
            ):
                return 0
            receipt["publishers"][delivery_id.publisher] = delivery_id.number
        messages = self._as_messages(payloads, topic, receipt["next_id"])
        with StagingDir(self.spark, self._folder(topic)) as staging_dir:
            metrics = write_with_metrics(
                messages, staging_dir.path, last_id=F.max("message_id")
            )
            receipt["next_id"] = metrics["last_id"] + 1
            write_file(
                self.spark,
                f"{staging_dir.path}/{_RECEIPT_FILE}",
                json.dumps(receipt).encode(),
            )
            if metrics["rows"] and not staging_dir.publish(
                _delivery_folder(delivery_count)
            ):
                raise RuntimeError(f"another job is publishing to {topic}")
        return metrics["rows"]

    def _folder(self, topic: str) -> str:
        return f"{self.root}/{_validate_topic_name(topic)}"

    def _deliveries(self, topic: str) -> int:
        """Count the topic's deliveries using exponential search followed by binary search."""

        def is_unused(index: int) -> bool:
            return not exists(
                self.spark, f"{self._folder(topic)}/{_delivery_folder(index)}"
            )

        upper_bound = 1
        while not is_unused(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=is_unused
        )

    def _as_messages(self, payloads: DataFrame, topic: str, first_id: int) -> DataFrame:
        """Add message metadata. IDs are assigned per task to avoid a shuffle, so they have gaps."""
        payloads_with_id = payloads.withColumn(
            "message_id", monotonically_increasing_id() + first_id
        )
        return payloads_with_id.select(
            "message_id",
            lit(topic).alias("topic"),
            (col("message_id") % self.partitions).cast("int").alias("partition_no"),
            current_timestamp().alias("sent_at"),
            lit(None).cast("string").alias("message_key"),
            "payload",
        )


@dataclass(frozen=True)
class MessageLog:
    """Message source backed by a Parquet table. Appended files are streamed as new messages."""

    spark: SparkSession
    path: str

    def subscribe(self, topics: str | None = None) -> DataFrame:
        """Stream the comma-separated topics (all by default) from the earliest message."""
        messages = stream_files(self.spark, self.path, "parquet", MESSAGE_SCHEMA)
        return (
            messages
            if topics is None
            else messages.where(col("topic").isin(parse_topic_names(topics)))
        )


def _delivery_folder(index: int) -> str:
    return f"{index // DELIVERIES_PER_FOLDER:09}/{index:012}"


def _validate_topic_name(topic: str) -> str:
    if not _TOPIC_NAME_PATTERN.fullmatch(topic):
        raise ValueError(f"not a topic name that a folder can have: {topic!r}")
    return topic
