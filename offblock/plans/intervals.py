"""Streaming queries over the archived topics, batched into 2-second windows by send time."""

from pyspark.sql import DataFrame, SparkSession

from offblock.model.scoring import predict
from offblock.model.store import load_model
from offblock.plans import shared_sql as sql
from offblock.plans.streams import open_message_log, create_broker, create_one_shot_job
from offblock.schemas import FEATURES, FLIGHT_SCHEMA, select_fields
from offblock.streaming.consuming import parse_messages
from offblock.streaming.intervals import (
    PREDICTIONS_REPORT,
    PREDICTED_AND_ACTUAL_REPORT,
    RECEIVED_REPORT,
    IntervalReport,
    prediction_report_by,
)
from offblock.streaming.publishing import SCORED_TOPIC
from offblock.streaming.scoring import read_sent, start_scoring


def _run_report(report: IntervalReport, stream: DataFrame) -> DataFrame:
    job = create_one_shot_job(stream.sparkSession, "intervals")
    report.start(stream, job).awaitTermination()
    return report.read(stream.sparkSession, job)


def _run_report_on_scored_topic(
    spark: SparkSession, data_dir: str, report: IntervalReport
) -> DataFrame:
    messages = open_message_log(spark, data_dir, "scored_messages").subscribe()
    return _run_report(
        report, parse_messages(messages, report.fields, keep=["sent_at"])
    )


def _predictions_by_sql(group_cols: str, relation: str = sql.SCORED_MESSAGES) -> str:
    return f"""
        SELECT {sql.BATCH_START}, {group_cols}, pred_dtree, count(pred_dtree) AS n
        FROM {relation} GROUP BY ALL"""


def batch_received_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight messages per batch, regardless of payload."""
    return _run_report(
        RECEIVED_REPORT,
        open_message_log(spark, data_dir, "flight_messages").subscribe(),
    )


BATCH_RECEIVED_COUNTS_SQL = f"""
    SELECT {sql.BATCH_START}, count(*) AS received FROM flight_messages GROUP BY ALL"""


def batch_scores_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flight messages with the deployed model and count predictions per batch and origin."""
    model = load_model(spark, data_dir)
    messages = open_message_log(spark, data_dir, "flight_messages").subscribe()
    flights = parse_messages(
        messages, select_fields(FLIGHT_SCHEMA, FEATURES), keep=["sent_at"]
    )
    return _run_report(
        prediction_report_by("origin"), predict(flights, model, "pred_dtree")
    )


BATCH_SCORES_BY_ORIGIN_SQL = _predictions_by_sql(
    "origin", sql.scored(sql.FLIGHT_MESSAGES)
)


def batch_scored_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights scored in each batch, with their predictions and published payloads."""
    source = open_message_log(spark, data_dir, "flight_messages")
    job = create_one_shot_job(spark, "scoring")
    sink = create_broker(spark)
    query = start_scoring(
        data_dir, source, None, sink, SCORED_TOPIC, job, keep_sent=True
    )
    query.awaitTermination()
    return read_sent(spark, job).drop("batch_id")


BATCH_SCORED_FLIGHTS_SQL = f"""
    SELECT {sql.BATCH_START}, message_id, _id, label, delay_share, pred_dtree,
        CAST(json_merge_patch('{{}}', json_object(
            '_id', _id, 'dofW', dofw, 'carrier', carrier, 'origin', origin, 'dest', dest,
            'crsdephour', crsdephour, 'crsdeptime', crsdeptime, 'crsarrtime', crsarrtime,
            'crselapsedtime', crselapsedtime, 'label', label, 'pred_dtree', pred_dtree
        )) AS VARCHAR) AS sent_payload
    FROM {sql.scored(sql.FLIGHT_MESSAGES)}"""


def batch_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored messages per batch and prediction, grouping malformed messages under null."""
    return _run_report_on_scored_topic(spark, data_dir, PREDICTIONS_REPORT)


BATCH_PREDICTION_COUNTS_SQL = f"""
    SELECT {sql.BATCH_START}, pred_dtree, count(*) AS n FROM {sql.SCORED_MESSAGES} GROUP BY ALL"""


def batch_predicted_and_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions with actual labels per batch and origin."""
    return _run_report_on_scored_topic(spark, data_dir, PREDICTED_AND_ACTUAL_REPORT)


BATCH_PREDICTED_AND_ACTUAL_SQL = f"""
    SELECT {sql.BATCH_START}, origin, label, pred_dtree,
        count(pred_dtree) AS n_pred, count(label) AS n_label
    FROM {sql.SCORED_MESSAGES} GROUP BY ALL"""


def batch_predictions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per batch and scheduled departure hour."""
    return _run_report_on_scored_topic(
        spark, data_dir, prediction_report_by("crsdephour")
    )


BATCH_PREDICTIONS_BY_HOUR_SQL = _predictions_by_sql("crsdephour")


def batch_predictions_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per batch and origin."""
    return _run_report_on_scored_topic(spark, data_dir, prediction_report_by("origin"))


BATCH_PREDICTIONS_BY_ORIGIN_SQL = _predictions_by_sql("origin")


def batch_predictions_by_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per batch and destination."""
    return _run_report_on_scored_topic(spark, data_dir, prediction_report_by("dest"))


BATCH_PREDICTIONS_BY_DEST_SQL = _predictions_by_sql("dest")


def batch_predictions_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per batch and route."""
    return _run_report_on_scored_topic(
        spark, data_dir, prediction_report_by("origin", "dest")
    )


BATCH_PREDICTIONS_BY_ROUTE_SQL = _predictions_by_sql("origin, dest")


def batch_predictions_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per batch and day of the week."""
    return _run_report_on_scored_topic(spark, data_dir, prediction_report_by("dofw"))


BATCH_PREDICTIONS_BY_WEEKDAY_SQL = _predictions_by_sql("dofw")


def batch_predictions_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per batch and carrier."""
    return _run_report_on_scored_topic(spark, data_dir, prediction_report_by("carrier"))


BATCH_PREDICTIONS_BY_CARRIER_SQL = _predictions_by_sql("carrier")
