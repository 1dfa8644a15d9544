"""Test the message brokers using synthetic messages and a fake Kafka connector."""

import json
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from offblock.schemas import TEXT, build_schema
from offblock.sources import folders
from offblock.sources.topics import (
    DeliveryId,
    FolderBroker,
    KafkaBroker,
    parse_topic_names,
)
from offblock.streaming.consuming import drain_topic, read_drained
from offblock.streaming.job import StreamJob
from offblock.streaming.publishing import start_replay
from offblock.streaming.scoring import read_quarantine, start_scoring
from tests.helpers import (
    START_TIME,
    as_json,
    flight,
    make_df,
    scored_flight,
    write_text_file,
)


def create_payload_df(spark, *payloads):
    return make_df(
        spark, [{"payload": text} for text in payloads], build_schema(payload=TEXT)
    )


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"))


def test_topic_names_are_split_on_commas_and_deduplicated():
    assert parse_topic_names("flights, flights_backfill,flights") == [
        "flights",
        "flights_backfill",
    ]


@pytest.mark.parametrize("topics", ["", "a,,b", "../a", "flights*"])
def test_folder_broker_rejects_invalid_topic_names(spark, broker, topics):
    with pytest.raises(ValueError, match="not a topic name"):
        broker.subscribe(topics)
    with pytest.raises(ValueError, match="not a topic name"):
        broker.publish(create_payload_df(spark, "a"), topics)


def test_duplicate_delivery_is_dropped_and_message_ids_increase(spark, broker):
    assert broker.messages("flights").count() == 0
    assert (
        broker.publish(
            create_payload_df(spark, "a", "a", "a"), "flights", DeliveryId("job", 1)
        )
        == 3
    )
    assert (
        broker.publish(
            create_payload_df(spark, "again"), "flights", DeliveryId("job", 1)
        )
        == 0
    )
    assert (
        broker.publish(create_payload_df(spark), "flights", DeliveryId("job", 2)) == 0
    )
    assert (
        broker.publish(create_payload_df(spark, "b"), "flights", DeliveryId("job", 11))
        == 1
    )

    messages = broker.messages("flights").orderBy("message_id").collect()
    assert [row.payload for row in messages] == ["a", "a", "a", "b"]
    assert len({row.message_id for row in messages}) == 4
    assert all(
        row.message_key is None and row.partition_no in (0, 1, 2) for row in messages
    )


def test_duplicate_delivery_is_detected_with_interleaved_producers(spark, broker):
    deliveries = [
        DeliveryId("a", 0),
        None,
        DeliveryId("b", 0),
        DeliveryId("a", 0),
        DeliveryId("a", 1),
    ]
    counts = [
        broker.publish(create_payload_df(spark, "x"), "flights", delivery)
        for delivery in deliveries
    ]
    assert counts == [1, 1, 1, 0, 1]


def test_publish_does_not_list_previous_deliveries(spark, broker, monkeypatch):
    broker.publish(create_payload_df(spark, "first"), "flights")
    (receipt_path,) = Path(broker.root).rglob("_receipt.json")
    for sequence_no in range(1, 3000):
        folder = Path(
            broker.root, "flights", f"{sequence_no // 1000:09}", f"{sequence_no:012}"
        )
        folder.mkdir(parents=True)
        (folder / receipt_path.name).write_bytes(receipt_path.read_bytes())

    calls, original_locate = [], folders._locate

    class FileSystemSpy:
        def __init__(self, fs):
            self.system = fs

        def __getattr__(self, name):
            calls.append(name)
            return getattr(self.system, name)

    def locate_with_spy(spark, path):
        fs, hadoop_path = original_locate(spark, path)
        return FileSystemSpy(fs), hadoop_path

    monkeypatch.setattr(folders, "_locate", locate_with_spy)
    assert broker.publish(create_payload_df(spark, "last"), "flights") == 1
    assert not {"globStatus", "listStatus"} & set(calls)
    assert len(calls) < 40
    assert Path(broker.root, "flights", f"{3:09}", f"{3000:012}").exists()


def test_drain_consumes_each_subscribed_message_once_and_unchanged(
    spark, broker, tmp_path
):
    job = StreamJob(str(tmp_path / "job"))
    assert drain_topic(broker, "flights,other", job) == 0
    broker.publish(create_payload_df(spark, None, "", " {"), "flights")
    broker.publish(create_payload_df(spark, "unsubscribed"), "flights_charter")
    assert drain_topic(broker, "flights,other", job) == 3
    broker.publish(create_payload_df(spark, "later"), "other")
    assert drain_topic(broker, "flights,other", job) == 1
    assert drain_topic(broker, "flights,other", job) == 0
    assert {row.payload for row in read_drained(spark, job).collect()} == {
        None,
        "",
        " {",
        "later",
    }
    assert drain_topic(broker, None, StreamJob(str(tmp_path / "second consumer"))) == 5


def test_replay_publishes_each_line_once_across_restarts(broker, tmp_path):
    lines = ["{}", "{}", "", "  ", "plain words 🛫"]
    input_path = write_text_file(tmp_path / "a.json", lines)
    job = StreamJob(str(tmp_path / "job"), drain=True)
    for _ in range(2):
        start_replay(input_path, broker, "flights", job).awaitTermination()
    assert sorted(
        row.payload for row in broker.messages("flights").collect()
    ) == sorted(lines)


def create_fake_kafka_source(capture_dir, values):
    """Return a data source class that serves `values` with the Kafka schema.

    Reader options, writer options and written rows are recorded as JSON in `capture_dir`.
    """

    def write_capture(name, content):
        Path(capture_dir, name).write_text(json.dumps(content))

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            end = {"next": len(values)}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            offsets = range(start["next"], end["next"])
            return iter(
                [
                    (None, values[n].encode(), "flights", 2, n, START_TIME)
                    for n in offsets
                ]
            )

    class Writer(DataSourceWriter):
        def write(self, rows):
            write_capture(f"sent-{uuid4().hex}", [row.asDict() for row in rows])
            return WriterCommitMessage()

    class KafkaDouble(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp"
            )

        def simpleStreamReader(self, schema):
            write_capture("reading", dict(self.options))
            return Reader()

        def writer(self, schema, overwrite):
            write_capture("writing", dict(self.options))
            return Writer()

    return KafkaDouble


def test_kafka_publish_evaluates_input_once(spark, tmp_path):
    spark.dataSource.register(create_fake_kafka_source(str(tmp_path), []))
    kafka = KafkaBroker(spark, "broker.invalid:9092", connector="KafkaDouble")
    df = create_payload_df(spark, "a", "b")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert (
        kafka.publish(df.mapInArrow(count_rows, df.schema), "flights")
        == rows_read.value
        == 2
    )


def test_long_running_scoring_job_reads_and_writes_kafka_topics(
    spark, odd_dir, tmp_path
):
    spark.dataSource.register(
        create_fake_kafka_source(str(tmp_path), [as_json(flight()), "plain words"])
    )
    options = {"kafka.client.id": "a"}
    kafka = KafkaBroker(spark, "broker.invalid:9092", options, connector="KafkaDouble")
    job = StreamJob(str(tmp_path / "job"))

    query = start_scoring(
        odd_dir, kafka, "flights, flights_backfill", kafka, "flightp", job
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()

    def read_capture(name):
        return json.loads((tmp_path / name).read_text())

    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "a",
    }
    read_options = {
        "subscribe": "flights,flights_backfill",
        "startingoffsets": "earliest",
    }
    write_options = {"topic": "flightp", "kafka.acks": "all"}
    assert (common_options | read_options).items() <= read_capture("reading").items()
    assert (common_options | write_options).items() <= read_capture("writing").items()
    published = [
        row for path in tmp_path.glob("sent-*") for row in read_capture(path.name)
    ]
    assert published == [{"value": as_json(scored_flight())}]
    rejected_df = read_quarantine(spark, job).select(
        "topic", "partition_no", "message_id"
    )
    assert rejected_df.collect() == [("flights", 2, 1)]
