"""Reprocess quarantined messages with a model that supports more airports and carriers.

A retry writes recovered messages alongside the quarantine, publishes them, and writes a completion
marker. An interrupted retry is completed by the next one, and a completed retry is never repeated.
"""

from pyspark.sql import DataFrame, SparkSession

from offblock.functions.text import encode_json
from offblock.model.store import load_model
from offblock.schemas import DOUBLE, SCORED_SCHEMA, TEXT, build_schema
from offblock.sources.folders import exists, qualify_path, make_folder
from offblock.sources.topics import Broker, DeliveryId
from offblock.streaming.consuming import MESSAGE_METADATA_SCHEMA
from offblock.streaming.job import StreamJob
from offblock.streaming.scoring import read_quarantine, score_messages

RECOVERED = build_schema(
    *MESSAGE_METADATA_SCHEMA, label=DOUBLE, pred_dtree=DOUBLE, payload=TEXT
)


def retry_quarantine(
    job: StreamJob, model_path: str, sink: Broker, output_topic: str
) -> int:
    """Publish the job's quarantined messages that the model can score, and return their count."""
    spark = sink.spark
    model = load_model(spark, model_path)
    published_count = _publish_last_retry(job, sink, output_topic)
    scored_df = score_messages(read_unrecovered_messages(spark, job), model).where(
        "reason IS NULL"
    )
    recovered_df = scored_df.withColumn(
        "payload", encode_json(SCORED_SCHEMA.names)
    ).select(RECOVERED.names)
    last_retry_id = job.last_batch(spark, "recovered")
    job.store(
        recovered_df, "recovered", 0 if last_retry_id is None else last_retry_id + 1
    )
    return published_count + _publish_last_retry(job, sink, output_topic)


def read_unrecovered_messages(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the original quarantined messages that no retry has recovered."""
    return read_quarantine(spark, job).join(
        _read_recovered(spark, job), MESSAGE_METADATA_SCHEMA.names, "anti"
    )


def read_retry_outcomes(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return each quarantined message's original `reason` and, if `recovered`, its prediction."""
    recovered_df = _read_recovered(spark, job).drop("payload", "batch_id")
    return (
        read_quarantine(spark, job)
        .join(recovered_df, MESSAGE_METADATA_SCHEMA.names, "left")
        .selectExpr(
            *MESSAGE_METADATA_SCHEMA.names,
            "reason",
            "pred_dtree IS NOT NULL AS recovered",
            "label",
            "pred_dtree",
        )
    )


def _read_recovered(
    spark: SparkSession, job: StreamJob, retry: int | None = None
) -> DataFrame:
    return job.read_batches(spark, "recovered", RECOVERED, retry)


def _publish_last_retry(job: StreamJob, sink: Broker, topic: str) -> int:
    spark, folder = sink.spark, job.path("recovered")
    retry_id = job.last_batch(spark, "recovered")
    marker_path = f"{folder}/published/{retry_id}"
    if retry_id is None or exists(spark, marker_path):
        return 0
    delivery_id = DeliveryId(qualify_path(spark, folder), retry_id)
    published_count = sink.publish(
        _read_recovered(spark, job, retry_id), topic, delivery_id
    )
    make_folder(spark, marker_path)
    return published_count
