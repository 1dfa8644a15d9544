"""Plans that run the streaming jobs over archived topics until all available data is processed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object
from pyspark.sql.types import StructType

from offblock.jobs.modelling import train_network_model
from offblock.model.store import load_categories, save_model
from offblock.plans import shared_sql as sql
from offblock.plans.new_model import train_default_model
from offblock.schemas import (
    FLIGHT_SCHEMA,
    MESSAGE_SCHEMA,
    SCORED_SCHEMA,
    build_schema,
    select_fields,
)
from offblock.sources.folders import new_work_dir_path
from offblock.sources.tables import read_table_with_row_key, table_path
from offblock.sources.topics import FolderBroker, MessageLog
from offblock.streaming import consuming, reporting, retrying, scoring
from offblock.streaming.job import StreamJob
from offblock.streaming.publishing import (
    FLIGHTS_TOPIC,
    SCORED_TOPIC,
    publish_flights,
    start_replay,
)


def open_message_log(spark: SparkSession, data_dir: str, table: str) -> MessageLog:
    """Open a message table in the data directory as a source of topics to subscribe to."""
    return MessageLog(spark, table_path(data_dir, table))


def create_one_shot_job(spark: SparkSession, purpose: str) -> StreamJob:
    """Create a job in a new work directory that processes the available data and stops."""
    return StreamJob(new_work_dir_path(spark, purpose), drain=True)


def create_broker(spark: SparkSession) -> FolderBroker:
    return FolderBroker(spark, new_work_dir_path(spark, "topics"))


def _parse_message_log(source: MessageLog, schema: StructType) -> DataFrame:
    job = create_one_shot_job(source.spark, "parsing")
    consuming.start_parsing(source, None, schema, job).awaitTermination()
    return consuming.read_parsed(source.spark, schema, job).drop(
        "topic", "partition_no"
    )


def _score_message_log(
    source: MessageLog, model_path: str, trace: Sequence[str] = ()
) -> DataFrame:
    """Score all messages into a new topic and return the published records."""
    broker = create_broker(source.spark)
    job = create_one_shot_job(source.spark, "scoring")
    query = scoring.start_scoring(
        model_path, source, None, broker, SCORED_TOPIC, job, trace
    )
    query.awaitTermination()
    output_schema = build_schema(*select_fields(MESSAGE_SCHEMA, trace), *SCORED_SCHEMA)
    return consuming.parse_messages(broker.messages(SCORED_TOPIC), output_schema)


def publish_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flight files into the flights topic and return its messages, one per line."""
    broker = create_broker(spark)
    input_path = table_path(data_dir, "flight_lines")
    start_replay(
        input_path, broker, FLIGHTS_TOPIC, create_one_shot_job(spark, "replay")
    ).awaitTermination()
    return broker.messages(FLIGHTS_TOPIC).drop("message_id", "sent_at")


def flights_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the test flights for scoring and return each message's flight ID and payload."""
    broker = create_broker(spark)
    publish_flights(table_path(data_dir, "test_flights"), broker, FLIGHTS_TOPIC)
    flight_id = get_json_object("payload", "$._id").alias("_id")
    return broker.messages(FLIGHTS_TOPIC).select(flight_id, "payload")


FLIGHTS_TO_MESSAGES_SQL = r"""
    SELECT _id, regexp_replace(
        json_merge_patch('{}', json_object(
            '_id', _id, 'dofW', dofw, 'carrier', carrier, 'origin', origin, 'dest', dest,
            'crsdephour', crsdephour, 'crsdeptime', crsdeptime, 'depdelay', depdelay,
            'crsarrtime', crsarrtime, 'arrdelay', arrdelay, 'crselapsedtime', crselapsedtime,
            'dist', dist
        )),
        '":(NaN|-?Infinity)', '":"\1"', 'g'
    ) AS payload
    FROM test_flights"""


def drain_scored_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all messages from the scored topic and return them unparsed."""
    job = create_one_shot_job(spark, "drain")
    consuming.drain_topic(
        open_message_log(spark, data_dir, "scored_messages"), None, job
    )
    return consuming.read_drained(spark, job).select(
        "message_id", "partition_no", "payload"
    )


DRAIN_SCORED_TOPIC_SQL = "SELECT message_id, partition_no, payload FROM scored_messages"


def parse_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the flight messages into typed flight records."""
    return _parse_message_log(
        open_message_log(spark, data_dir, "flight_messages"), FLIGHT_SCHEMA
    )


PARSE_FLIGHT_MESSAGES_SQL = (
    f"SELECT message_id, {sql.FLIGHT_COLUMNS} FROM {sql.FLIGHT_MESSAGES}"
)


def parse_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the scored messages into typed records with predictions and labels."""
    return _parse_message_log(
        open_message_log(spark, data_dir, "scored_messages"), SCORED_SCHEMA
    )


PARSE_SCORED_MESSAGES_SQL = (
    f"SELECT message_id, {sql.SCORED_COLUMNS} FROM {sql.SCORED_MESSAGES}"
)


def subscribed_topic_positions(
    spark: SparkSession, data_dir: str, topics: str = "flights,flights_backfill"
) -> DataFrame:
    """Return the consumer position for each partition of the comma-separated `topics`."""
    source = open_message_log(spark, data_dir, "flight_messages")
    job = create_one_shot_job(spark, "positions")
    consuming.start_position_tracking(source, topics, job).awaitTermination()
    return consuming.read_positions(spark, job)


SUBSCRIBED_TOPIC_POSITIONS_SQL = """
    SELECT topic, partition_no, count(*) AS messages, min(message_id) AS first_message_id,
        max(message_id) AS last_message_id, make_timestamp(epoch_us(max(sent_at))) AS last_sent_at
    FROM flight_messages WHERE topic IN ('flights', 'flights_backfill') GROUP BY ALL"""


def quarantine_flight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages the deployed model cannot score, each with its first rejection reason."""
    source = open_message_log(spark, data_dir, "flight_messages")
    job = create_one_shot_job(spark, "quarantine")
    scoring.start_quarantine(
        load_categories(spark, data_dir), source, None, job
    ).awaitTermination()
    return scoring.read_quarantine(spark, job).drop("topic", "partition_no", "batch_id")


QUARANTINE_FLIGHT_MESSAGES_SQL = f"""
    SELECT message_id,
        CASE WHEN unreadable THEN 'unreadable' WHEN missing IS NOT NULL THEN 'missing_feature'
            ELSE 'unknown_category' END AS reason,
        CASE WHEN NOT unreadable THEN coalesce(missing, unlisted) END AS bad_feature, payload
    FROM (
        SELECT message_id, payload,
            coalesce(_id, carrier, origin, dest) IS NULL AND coalesce(dofw, crsdephour, crsdeptime,
                depdelay, crsarrtime, arrdelay, crselapsedtime, dist) IS NULL AS unreadable,
            CASE WHEN carrier IS NULL THEN 'carrier' WHEN origin IS NULL THEN 'origin'
                WHEN dest IS NULL THEN 'dest' WHEN dofw IS NULL THEN 'dofw'
                WHEN crsdephour IS NULL THEN 'crsdephour'
                WHEN isnan(crselapsedtime) IS NOT FALSE THEN 'crselapsedtime'
                WHEN isnan(crsarrtime) IS NOT FALSE THEN 'crsarrtime'
                WHEN isnan(crsdeptime) IS NOT FALSE THEN 'crsdeptime'
                WHEN isnan(dist) IS NOT FALSE THEN 'dist' END AS missing,
            CASE WHEN NOT {sql.is_saved("carrier")} THEN 'carrier'
                WHEN NOT {sql.is_saved("origin")} THEN 'origin'
                WHEN NOT {sql.is_saved("dest")} THEN 'dest'
                WHEN NOT {sql.is_saved("dofw")} THEN 'dofw' END AS unlisted
        FROM {sql.FLIGHT_MESSAGES}
    )
    WHERE coalesce(missing, unlisted) IS NOT NULL"""


def rescore_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the deployed model's quarantined messages with a model trained on the full network."""
    source = open_message_log(spark, data_dir, "flight_messages")
    job = create_one_shot_job(spark, "quarantine")
    scoring.start_quarantine(
        load_categories(spark, data_dir), source, None, job
    ).awaitTermination()
    network_model = train_network_model(
        read_table_with_row_key(spark, data_dir, "ontime_flights")
    )
    model_path = save_model(spark, network_model, new_work_dir_path(spark, "model"))
    retrying.retry_quarantine(job, model_path, create_broker(spark), SCORED_TOPIC)
    return retrying.read_retry_outcomes(spark, job).drop("topic", "partition_no")


def score_flight_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the flight messages with the deployed model and return the published records."""
    return _score_message_log(
        open_message_log(spark, data_dir, "flight_messages"), model_path=data_dir
    )


SCORE_FLIGHT_STREAM_SQL = (
    f"SELECT {sql.SCORED_COLUMNS} FROM {sql.scored(sql.FLIGHT_MESSAGES)}"
)


def train_then_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, load it in the scoring job, and return each message's prediction."""
    model_path = new_work_dir_path(spark, "model")
    save_model(spark, train_default_model(spark, data_dir), model_path)
    source = open_message_log(spark, data_dir, "flight_messages")
    scored_df = _score_message_log(source, model_path, trace=["message_id"])
    return scored_df.select("message_id", "_id", "label", "pred_dtree")


def report_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight reports for each micro-batch of the scored topic and return their totals."""
    source = open_message_log(spark, data_dir, "scored_messages")
    job = create_one_shot_job(spark, "reporting")
    reporting.start_reporting(source, None, job).awaitTermination()
    return reporting.sum_reports(spark, job).drop("messages")


REPORT_SCORED_STREAM_SQL = sql.message_reports()


def evaluate_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative accuracy and confusion matrix ratios for the entire scored topic."""
    source = open_message_log(spark, data_dir, "scored_messages")
    job = create_one_shot_job(spark, "evaluation")
    reporting.start_evaluating(source, None, job).awaitTermination()
    return reporting.read_evaluation(spark, job)


EVALUATE_SCORED_STREAM_SQL = (
    f"SELECT * FROM {sql.confusion_metrics(sql.SCORED_MESSAGES)}"
)


def replay_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run replay, scoring and reporting, and return counts by origin, label and prediction.

    The three jobs communicate only through the two topics.
    """
    broker = create_broker(spark)
    input_path = table_path(data_dir, "flight_lines")
    replay_job, scoring_job, reporting_job = (
        create_one_shot_job(spark, purpose)
        for purpose in ("replay", "scoring", "reporting")
    )
    start_replay(input_path, broker, FLIGHTS_TOPIC, replay_job).awaitTermination()
    scoring_query = scoring.start_scoring(
        data_dir, broker, FLIGHTS_TOPIC, broker, SCORED_TOPIC, scoring_job
    )
    scoring_query.awaitTermination()
    reporting.start_reporting(broker, SCORED_TOPIC, reporting_job).awaitTermination()
    by_origin_df = reporting.sum_reports(spark, reporting_job).where(
        "report = 'origin_label'"
    )
    return by_origin_df.selectExpr("group_1 AS origin", "label", "pred_dtree", "n")


REPLAY_SCORE_REPORT_SQL = f"""
    SELECT origin, label, pred_dtree, count(*) AS n
    FROM {sql.scored(sql.FLIGHT_LINES)} GROUP BY ALL"""
