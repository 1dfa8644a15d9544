"""Upsert the latest scored message for each flight, tolerating duplicate and late messages.

Each micro-batch writes only its own latest records, so its cost is independent of the table size.
Reads deduplicate across batches (merge-on-read), and compaction persists the result as one version.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from offblock.actions import cached, run_concurrently
from offblock.schemas import MESSAGE_SCHEMA, SCORED_SCHEMA, build_schema, select_fields
from offblock.sources.topics import MessageSource
from offblock.streaming.consuming import MESSAGE_METADATA_SCHEMA, parse_messages
from offblock.streaming.job import BatchCounts, Reducers, StreamJob

CURRENT_FLIGHT_SCHEMA = build_schema(
    *SCORED_SCHEMA, *select_fields(MESSAGE_SCHEMA, ["message_id", "sent_at"])
)
MISSING_ID_SCHEMA = build_schema(
    *MESSAGE_METADATA_SCHEMA, *select_fields(MESSAGE_SCHEMA, ["sent_at", "payload"])
)

_RECENCY_COLUMNS = ("sent_at", "message_id")


def latest_per_flight(rows: DataFrame) -> DataFrame:
    """Return the latest row per `_id`. Each task pre-aggregates to one row per ID before the shuffle."""
    value_columns = (
        name for name in rows.columns if name not in ("_id", *_RECENCY_COLUMNS)
    )
    latest_df = rows.groupBy("_id").agg(
        F.max(struct(*_RECENCY_COLUMNS, *value_columns)).alias("winner")
    )
    return latest_df.select("_id", "winner.*").select(rows.columns)


REDUCERS: Reducers = {"current_flights": latest_per_flight}


def start_upserting(
    source: MessageSource, topics: str | None, job: StreamJob
) -> StreamingQuery:
    """Upsert scored messages into `current_flights`, routing those with no ID to `without_id`."""
    scored_df = parse_messages(
        source.subscribe(topics), SCORED_SCHEMA, MISSING_ID_SCHEMA.names
    )
    # After parsing, the raw payload is only needed for messages with no ID.
    scored_df = scored_df.withColumn("payload", when(isnull("_id"), col("payload")))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> BatchCounts:
        with cached(batch_df):
            received_count = batch_df.count()
            if not received_count:
                return {"received": 0}
            missing_id_df = batch_df.where("_id IS NULL").select(
                MISSING_ID_SCHEMA.names
            )
            latest_df = latest_per_flight(
                batch_df.where("_id IS NOT NULL").select(CURRENT_FLIGHT_SCHEMA.names)
            )
            writes = [
                partial(job.store, missing_id_df, "without_id", batch_id),
                partial(job.store, latest_df, "current_flights", batch_id),
            ]
            missing_id_metrics, _ = run_concurrently(batch_df.sparkSession, writes)
        return {"received": received_count, "without_id": missing_id_metrics["rows"]}

    return job.each_batch(scored_df, upsert_batch, folds=REDUCERS)


def current_flights(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return the latest message per `_id` by `sent_at`, breaking ties by highest `message_id`."""
    batches_df = job.read_batches(spark, "current_flights", CURRENT_FLIGHT_SCHEMA)
    return latest_per_flight(batches_df.drop("batch_id"))


def read_missing_id_messages(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the raw messages that `start_upserting` quarantined for having no ID."""
    return job.read_batches(spark, "without_id", MISSING_ID_SCHEMA)
