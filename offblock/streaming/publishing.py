"""Publish flights to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offblock.functions.text import encode_json
from offblock.schemas import FLIGHT_SCHEMA
from offblock.sources.json_lines import stream_lines
from offblock.sources.tables import read_parquet
from offblock.sources.topics import Broker
from offblock.streaming.job import BatchCounts, StreamJob, get_delivery_id

# Default names of the input and output topics for scoring.
FLIGHTS_TOPIC = "flights"
SCORED_TOPIC = "flightp"


def start_replay(
    path: str, broker: Broker, topic: str, job: StreamJob
) -> StreamingQuery:
    """Publish every line of the files at `path` unchanged, including blank and malformed lines."""

    def process_batch(payloads: DataFrame, batch_id: int) -> BatchCounts:
        published_count = broker.publish(
            payloads, topic, get_delivery_id(payloads, batch_id)
        )
        return {"received": published_count, "published": published_count}

    return job.each_batch(
        stream_lines(broker.spark, path).toDF("payload"), process_batch
    )


def to_messages(flights: DataFrame) -> DataFrame:
    """Serialize each flight to a JSON `payload` for scoring."""
    return flights.select(encode_json(FLIGHT_SCHEMA.names).alias("payload"))


def publish_flights(path: str, broker: Broker, topic: str) -> int:
    """Publish every flight in a Parquet table of model input and return the number published."""
    return broker.publish(
        to_messages(read_parquet(broker.spark, path, FLIGHT_SCHEMA)), topic
    )
