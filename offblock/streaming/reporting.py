"""Per-batch reports and running totals for the scored flights topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from offblock.functions.columns import sum_columns
from offblock.operators.evaluation import compute_confusion_metrics
from offblock.operators.rollups import MESSAGE_REPORT_INPUTS, message_reports
from offblock.schemas import (
    DOUBLE,
    LONG,
    SCORED_SCHEMA,
    TEXT,
    build_schema,
    select_fields,
)
from offblock.sources.tables import create_small_dataframe
from offblock.sources.topics import MessageSource
from offblock.streaming.consuming import parse_messages
from offblock.streaming.intervals import batch_start
from offblock.streaming.job import BatchCounts, StreamJob

_REPORT_KEY_SCHEMA = build_schema(
    report=TEXT, group_1=TEXT, group_2=TEXT, label=DOUBLE, pred_dtree=DOUBLE
)
_REPORT_SCHEMA = build_schema(*_REPORT_KEY_SCHEMA, messages=LONG, n=LONG, n_label=LONG)
_REPORT_INPUT_SCHEMA = select_fields(SCORED_SCHEMA, MESSAGE_REPORT_INPUTS)
_EVALUATION_INPUT_SCHEMA = select_fields(SCORED_SCHEMA, ["label", "pred_dtree"])


def start_reporting(
    source: MessageSource, topics: str | None, job: StreamJob
) -> StreamingQuery:
    """Write the eight reports for each batch to the job directory, keyed by batch ID.

    Each batch is parsed once for all eight. Reports are not cumulative, and empty batches
    produce none.
    """
    return _start_report_writer(
        parse_messages(source.subscribe(topics), _REPORT_INPUT_SCHEMA), job, "reports"
    )


def start_interval_reporting(
    source: MessageSource, topics: str | None, job: StreamJob
) -> StreamingQuery:
    """Write the eight reports per 2-second event-time window, without dropping late messages."""
    scored_df = parse_messages(
        source.subscribe(topics), _REPORT_INPUT_SCHEMA, keep=["sent_at"]
    )
    windowed_df = scored_df.select(batch_start(), *_REPORT_INPUT_SCHEMA.names)
    return _start_report_writer(windowed_df, job, "interval_reports", "batch_start")


def read_interval_reports(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Read the reports for each `batch_start` window, summed across micro-batches."""
    schema = build_schema(*_REPORT_SCHEMA, batch_start=TimestampType())
    partial_counts = job.read_batches(spark, "interval_reports", schema)
    grouped = partial_counts.groupBy("batch_start", *_REPORT_KEY_SCHEMA.names)
    return grouped.agg(*sum_columns("messages", "n", "n_label"))


def read_reports(
    spark: SparkSession, job: StreamJob, batch_id: int | None = None
) -> DataFrame:
    """Read the per-batch reports, optionally for a single batch."""
    return job.read_batches(spark, "reports", _REPORT_SCHEMA, batch_id)


def sum_reports(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Sum the stored reports across all batches."""
    grouped = read_reports(spark, job).groupBy(_REPORT_KEY_SCHEMA.names)
    return grouped.agg(*sum_columns("messages", "n", "n_label"))


def start_evaluating(
    source: MessageSource, topics: str | None, job: StreamJob
) -> StreamingQuery:
    """Write and report one row of cumulative confusion matrix metrics after each batch."""
    totals_df = compute_confusion_metrics(
        parse_messages(source.subscribe(topics), _EVALUATION_INPUT_SCHEMA), "pred_dtree"
    )
    metric_exprs = {name: F.sum(name) for name in ("counttotal", "correct", "skipped")}

    def process_batch(batch_df: DataFrame, batch_id: int) -> BatchCounts:
        metrics = job.store(batch_df, "totals", batch_id, **metric_exprs)
        running_totals = {name: metrics[name] for name in metric_exprs}
        return {
            "received": metrics["counttotal"] + metrics["skipped"],
            **running_totals,
        }

    return job.each_batch(totals_df, process_batch, output_mode="complete")


def read_evaluation(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Return the latest totals written by `start_evaluating`, or zeros before the first batch."""
    zero_totals_df = compute_confusion_metrics(
        create_small_dataframe(spark, [], _EVALUATION_INPUT_SCHEMA), "pred_dtree"
    )
    latest_batch_id = job.last_batch(spark, "totals")
    if latest_batch_id is None:
        return zero_totals_df
    return job.read_batches(
        spark, "totals", zero_totals_df.schema, latest_batch_id
    ).drop("batch_id")


def _start_report_writer(
    scored_df: DataFrame, job: StreamJob, output: str, *keys: str
) -> StreamingQuery:
    received_expr = F.sum(when(col("report") == "total", col("messages")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> BatchCounts:
        metrics = job.store(
            message_reports(batch_df, *keys), output, batch_id, received=received_expr
        )
        return {"received": metrics["received"]}

    return job.each_batch(scored_df, process_batch)
