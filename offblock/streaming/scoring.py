"""Score flight messages as they arrive. A message that cannot be scored never fails a batch."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from offblock.actions import cached, run_concurrently
from offblock.functions.flights import delay_class
from offblock.functions.text import encode_json
from offblock.model.categories import Categories
from offblock.model.scoring import DelayModel
from offblock.model.screening import with_rejection_reason
from offblock.model.store import load_model
from offblock.operators.reports import count_by
from offblock.schemas import (
    DOUBLE,
    FLIGHT_SCHEMA,
    LONG,
    SCORED_SCHEMA,
    TEXT,
    build_schema,
)
from offblock.sources.topics import Broker, MessageSource
from offblock.streaming.consuming import MESSAGE_METADATA_SCHEMA, parse_messages
from offblock.streaming.intervals import batch_start
from offblock.streaming.job import BatchCounts, StreamJob, get_delivery_id

REJECTED_SCHEMA = build_schema(
    *MESSAGE_METADATA_SCHEMA, reason=TEXT, bad_feature=TEXT, payload=TEXT
)
OUTCOMES_SCHEMA = build_schema(origin=TEXT, pred_dtree=DOUBLE, reason=TEXT, n=LONG)
SENT_SCHEMA = build_schema(
    batch_start=TimestampType(),
    message_id=LONG,
    _id=TEXT,
    label=DOUBLE,
    delay_share=DOUBLE,
    pred_dtree=DOUBLE,
    sent_payload=TEXT,
)


def score_messages(messages: DataFrame, model: DelayModel) -> DataFrame:
    """Add the `SCORED_SCHEMA` fields to each message, with a prediction or a rejection `reason`."""
    output_columns = {"pred_dtree": "prediction", "delay_share": "delay_share"}
    masked_outputs = {
        name: when(isnull("reason"), col(name)) for name in output_columns
    }
    return (
        model.tree.apply(
            _parse_and_validate(messages, model.categories), **output_columns
        )
        .withColumns({"label": delay_class(), **masked_outputs})
        .drop("depdelay", "arrdelay", "dist")
    )


def start_scoring(
    model_path: str,
    source: MessageSource,
    topics: str | None,
    sink: Broker,
    output_topic: str,
    job: StreamJob,
    trace_columns: Sequence[str] = (),
    keep_sent: bool = False,
) -> StreamingQuery:
    """Load the model and start publishing a scored JSON message for each valid input message.

    Invalid messages are quarantined, and each batch's outcomes are counted by origin.
    `trace_columns` lists source metadata columns to include in the payload, so that consumers
    can deduplicate under at-least-once delivery. With `keep_sent`, every scored flight is also
    stored with its published payload.
    """
    model = load_model(source.spark, model_path)
    payload = encode_json([*SCORED_SCHEMA.names, *trace_columns])

    def process_batch(batch_df: DataFrame, batch_id: int) -> BatchCounts:
        with cached(batch_df):
            outcomes = count_by(batch_df, ["origin", "pred_dtree", "reason"])
            received_count = job.store(outcomes, "outcomes", batch_id, n=F.sum("n"))[
                "n"
            ]
            if not received_count:
                return {"received": 0}
            valid_df = batch_df.where("reason IS NULL").withColumn("payload", payload)
            actions = [
                partial(
                    sink.publish,
                    valid_df,
                    output_topic,
                    get_delivery_id(batch_df, batch_id),
                ),
                partial(_write_quarantine, job, batch_df, batch_id),
            ]
            if keep_sent:
                sent_df = valid_df.select(
                    batch_start(), "*", col("payload").alias("sent_payload")
                )
                actions.append(
                    partial(
                        job.store, sent_df.select(SENT_SCHEMA.names), "sent", batch_id
                    )
                )
            published_count, rejected_count, *_ = run_concurrently(
                batch_df.sparkSession, actions
            )
        return {
            "received": received_count,
            "published": published_count,
            "rejected": rejected_count,
        }

    return job.each_batch(
        score_messages(source.subscribe(topics), model), process_batch
    )


def start_quarantine(
    categories: Categories, source: MessageSource, topics: str | None, job: StreamJob
) -> StreamingQuery:
    """Quarantine messages that a model with these categories cannot score, without publishing."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> BatchCounts:
        with cached(batch_df):
            return {
                "received": batch_df.count(),
                "rejected": _write_quarantine(job, batch_df, batch_id),
            }

    screened = _parse_and_validate(source.subscribe(topics), categories)
    return job.each_batch(screened.select(REJECTED_SCHEMA.names), process_batch)


def read_sent(
    spark: SparkSession, job: StreamJob, batch_id: int | None = None
) -> DataFrame:
    """Read the published flights stored with `keep_sent`, optionally for a single batch."""
    return job.read_batches(spark, "sent", SENT_SCHEMA, batch_id)


def read_quarantine(
    spark: SparkSession, job: StreamJob, batch_id: int | None = None
) -> DataFrame:
    """Read the original rejected messages and their reasons, optionally for a single batch."""
    return job.read_batches(spark, "quarantine", REJECTED_SCHEMA, batch_id)


def read_outcomes(
    spark: SparkSession, job: StreamJob, batch_id: int | None = None
) -> DataFrame:
    """Read message counts by batch, origin, prediction and rejection reason."""
    return job.read_batches(spark, "outcomes", OUTCOMES_SCHEMA, batch_id)


def _parse_and_validate(messages: DataFrame, categories: Categories) -> DataFrame:
    """Parse flights and add any rejection reason. Only rejected rows retain their payload."""
    flights = parse_messages(messages, FLIGHT_SCHEMA, messages.columns)
    rejected_payload = when(isnotnull("reason"), col("payload"))
    return with_rejection_reason(flights, categories).withColumn(
        "payload", rejected_payload
    )


def _write_quarantine(job: StreamJob, screened: DataFrame, batch_id: int) -> int:
    rejected_df = screened.where("reason IS NOT NULL").select(REJECTED_SCHEMA.names)
    return job.store(rejected_df, "quarantine", batch_id)["rows"]
