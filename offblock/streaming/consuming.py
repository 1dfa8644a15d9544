"""Consume topics as raw messages, parsed rows, or per-partition offsets."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from offblock.schemas import LONG, MESSAGE_SCHEMA, build_schema, select_fields
from offblock.sources.json_lines import parse_json
from offblock.sources.topics import MessageSource
from offblock.streaming.job import BatchCounts, StreamJob

log = logging.getLogger(__name__)

# Columns that uniquely identify a message in any broker.
MESSAGE_METADATA_SCHEMA = select_fields(
    MESSAGE_SCHEMA, ["message_id", "topic", "partition_no"]
)

POSITION_SCHEMA = build_schema(
    *select_fields(MESSAGE_SCHEMA, ["topic", "partition_no"]),
    messages=LONG,
    first_message_id=LONG,
    last_message_id=LONG,
    last_sent_at=TimestampType(),
)


def parse_messages(
    messages: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns and the parsed payload fields, which are null for invalid JSON."""
    return parse_json(messages, "payload", schema, keep)


def drain_topic(source: MessageSource, topics: str | None, job: StreamJob) -> int:
    """Write all unread messages unchanged, then stop and return the message count."""
    counts_by_batch: dict[int, int] = {}

    def process_batch(messages: DataFrame, batch_id: int) -> BatchCounts:
        counts_by_batch[batch_id] = job.store(messages, "messages", batch_id)["rows"]
        return {"received": counts_by_batch[batch_id]}

    replace(job, drain=True).each_batch(
        source.subscribe(topics), process_batch
    ).awaitTermination()
    total = sum(counts_by_batch.values())
    log.info("received %d messages", total)
    return total


def read_drained(
    spark: SparkSession, job: StreamJob, batch_id: int | None = None
) -> DataFrame:
    """Read the messages written by `drain_topic`, optionally for a single batch."""
    return job.read_batches(spark, "messages", MESSAGE_SCHEMA, batch_id)


def start_parsing(
    source: MessageSource, topics: str | None, schema: StructType, job: StreamJob
) -> StreamingQuery:
    """Start a query that appends one parsed row per message to a table."""
    parsed_df = parse_messages(
        source.subscribe(topics), schema, MESSAGE_METADATA_SCHEMA.names
    )
    return job.append(parsed_df, "parsed")


def read_parsed(spark: SparkSession, schema: StructType, job: StreamJob) -> DataFrame:
    """Read the table written by `start_parsing`."""
    return job.read(spark, "parsed", build_schema(*MESSAGE_METADATA_SCHEMA, *schema))


def start_position_tracking(
    source: MessageSource, topics: str | None, job: StreamJob
) -> StreamingQuery:
    """Start a query that records each batch's offset range per topic partition."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> BatchCounts:
        positions = batch_df.groupBy("topic", "partition_no").agg(
            count("*").alias("messages"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
            F.max("sent_at").alias("last_sent_at"),
        )
        return {
            "received": job.store(
                positions, "positions", batch_id, n=F.sum("messages")
            )["n"]
        }

    return job.each_batch(
        source.subscribe(topics).select(*MESSAGE_METADATA_SCHEMA.names, "sent_at"),
        process_batch,
    )


def read_positions(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return counts and offset ranges per topic partition from `start_position_tracking`."""
    return (
        job.read_batches(spark, "positions", POSITION_SCHEMA)
        .groupBy("topic", "partition_no")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_message_id").alias("first_message_id"),
            F.max("last_message_id").alias("last_message_id"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
    )
